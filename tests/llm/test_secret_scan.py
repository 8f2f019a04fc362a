"""Test that the random forest separates secrets from false positives. All credentials are fake."""

from random import Random

import pytest

from dockclock.llm.secret_scan import (
    find_candidate_spans,
    scan_secrets,
    train_secret_model,
)
from tests.llm import samples
from tests.llm.samples import collect_sorted_by_id, corpus, generate_text

FINDINGS_SCHEMA = "text string, path string, start int, end int, is_secret boolean"


def finding(number: int) -> tuple:
    """Build a labelled finding. One in four is a secret; others differ only in name, path or value."""
    rng = Random(number)
    name = "api_token"
    path = "deploy/app.env"
    value = rng.randbytes(rng.randint(10, 20)).hex()
    match number % 4:
        case 1:
            name = "commitHash"
        case 2:
            path = "tests/fixtures.py"
        case 3:
            value = "_".join(rng.sample(["put", "your", "own", "value", "here"], 4))
    prefix = f'{generate_text(number, 12)} {name} = "'
    text = f'{prefix}{value}" {generate_text(-number, 12)}'
    return text, path, len(prefix), len(prefix + value), number % 4 == 0


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, 0, 5, True),
        ("text", "a", None, 2, True),
        ("text", "a", 0, 2, None),
    ]
    rows = [*map(finding, range(400)), *invalid_rows, ("text", None, 9, 12, False)]
    return train_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA), trees=15)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("password: 'pa$$@word1' x=short", ["pa$$@word1"]),
        ("db://admin:madeUp123@host", ["madeUp123"]),
        ("é " + "aB3" * 7 + "==", ["aB3" * 7 + "=="]),
        ("PRIVATE KEY-----\n" + "Qk9" * 8 + "\nQQ==\n-----END", ["Qk9" * 8 + "\nQQ=="]),
        ("Plain words: see https://a.example", []),
    ],
)
def test_finds_candidate_spans(text, expected):
    assert [text[start:end] for start, end in find_candidate_spans(text)] == expected


def test_precision_and_recall_on_held_out_findings(spark, model):
    held_out = [finding(number) for number in range(1000, 1200)]
    docs = corpus(
        spark, [row[0] for row in held_out], source=[row[1] for row in held_out]
    )
    rows = collect_sorted_by_id(scan_secrets(docs, model))
    assert all(row["n_candidates"] == 1 for row in rows)
    detected = {
        (row["doc_id"], s["start"], s["end"])
        for row in rows
        for s in row["secret_spans"]
    }
    expected = {(doc_id, *row[2:4]) for doc_id, row in enumerate(held_out) if row[4]}
    assert detected <= expected and len(detected) >= 0.95 * len(expected)


def test_handles_edge_case_rows(spark, model):
    docs = samples.create_edge_case_corpus(spark, "secret_spans", "path", "features")
    results = samples.collect_edge_case_results(scan_secrets(docs, model))
    assert all(
        (row["n_candidates"], row["secret_spans"]) == (0, [])
        for row in results.values()
    )


def test_duplicate_long_texts_are_scored_with_their_own_paths(spark, model):
    paths = ["deploy/app.env", "deploy/app.env", "tests/fixtures.py"]
    text = f"{samples.LONG_TEXT} {finding(2000)[0]}"
    scanned_df = scan_secrets(
        corpus(spark, [text] * 3, doc_id=[None] * 3, source=paths), model
    )
    counts = sorted(
        (row["source"], len(row["secret_spans"])) for row in samples.records(scanned_df)
    )
    assert counts == list(zip(paths, (1, 1, 0)))


def test_handles_empty_input(spark, model):
    untrained_model = train_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA))
    non_secret_docs = corpus(spark, [finding(1)[0]], source=[None])
    [row] = collect_sorted_by_id(
        scan_secrets(non_secret_docs, untrained_model, threshold=1)
    )
    assert [span["score"] for span in row["secret_spans"]] == [1.0]
    assert collect_sorted_by_id(scan_secrets(corpus(spark, []), model)) == []
