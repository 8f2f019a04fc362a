"""Test quality metrics against a reference implementation and the line model on held-out data."""

import re
from collections import Counter

import pytest

from dockclock.llm import quality
from dockclock.llm.jobs import line_quality, read_table
from tests.llm import samples
from tests.llm.samples import collect_sorted_by_id, corpus, generate_text, records
from tests.support import require_sample_folder

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
UNTRAINED_MODEL = quality.initial_line_model()


def plain_counts(text: str) -> list:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    ]


def assert_counts_match_reference(rows: list[dict], texts: list[str]) -> None:
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, texts)
    )


def test_count_rules_at_threshold_boundaries(spark):
    repeated = " ".join(samples.words("twice", 9))
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        "é😀\xa0#|\r\n \n \né😀\xa0#|\r\nx\x1cy",
    ]
    texts += [
        f"{repeated} {generate_text(2, n_filler)} {repeated}" for n_filler in (41, 42)
    ]
    rows = collect_sorted_by_id(
        quality.assess_quality(corpus(spark, texts), UNTRAINED_MODEL)
    )
    assert_counts_match_reference(rows, texts)
    assert [row["kept"] for row in rows] == [
        False,
        True,
        False,
        False,
        False,
        False,
        True,
    ]


def test_classifies_ambiguous_lines_by_context_and_documents_by_content_share(spark):
    heading = "Late news"
    menu = "Home | Shop | Help | Log in"
    footer = "Copyright 2020 >> top"
    texts = [
        "\n".join([generate_text(1, 30), heading, generate_text(2, 30), "", footer]),
        "\n".join([menu, heading, footer, generate_text(3, 12)]),
    ]
    article, boilerplate = collect_sorted_by_id(
        quality.assess_quality(corpus(spark, texts), UNTRAINED_MODEL)
    )
    assert (article["boilerplate_lines"], article["kept"]) == ([4], True)
    assert (boilerplate["boilerplate_lines"], boilerplate["kept"]) == ([0, 1, 2], False)
    assert (boilerplate["content_share"], boilerplate["base_failed"]) == (
        12 / 26,
        False,
    )


def test_per_class_recall_on_held_out_documents(spark):
    docs, labels = (
        read_table(spark, require_sample_folder("sf0.1"), t)
        for t in ("documents", "labels")
    )
    model = quality.train_line_model(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = records(quality.assess_quality(held_out_df, model).filter("NOT base_failed"))
    for label in (0, 1):
        correct = [
            row["kept"] == bool(label) for row in rows if row["quality"] == label
        ]
        assert sum(correct) / len(correct) > 0.95


def test_training_overrides_initial_weights(spark):
    docs = corpus(spark, [generate_text(seed, 30).upper() for seed in range(100)])
    model = quality.train_line_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert [
        quality.drop_low_quality(docs, m).count() for m in (UNTRAINED_MODEL, model)
    ] == [0, 100]


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(spark, "kept")
    label_rows = [(4, 1), (1, 1), (1, 0), (None, 0), (5, None)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = quality.train_line_model(docs, labels)
    results = samples.collect_edge_case_results(quality.assess_quality(docs, model))
    assert_counts_match_reference(
        list(results.values()), [text or "" for _, text in results]
    )
    retained_counts = samples.count_id_text_pairs(
        records(quality.drop_low_quality(docs, model))
    )
    assert set(retained_counts) == {
        key for key, row in results.items() if row["n_words"]
    }


def test_handles_empty_input(spark):
    docs = corpus(spark, [])
    model = quality.train_line_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert model.unary == pytest.approx(UNTRAINED_MODEL.unary)
    assert records(quality.assess_quality(docs, model)) == []


def test_report_matches_reference_on_sample_data(spark):
    texts = [row["text"] for row in samples.load_sample_table("documents")]
    assert_counts_match_reference(
        collect_sorted_by_id(line_quality(spark, require_sample_folder("sf0.01"))),
        texts,
    )
