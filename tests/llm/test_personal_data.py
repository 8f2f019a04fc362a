"""Tests for PII regexes and the skip-chain tagger. All names, addresses and numbers are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockclock.llm.jobs import personal_data_report
from dockclock.llm.personal_data import (
    find_personal_data,
    find_regex_spans,
    train_tagger,
)
from dockclock.llm.texts import mask_spans
from tests.llm import samples
from tests.llm.samples import collect_sorted_by_id, corpus, generate_text

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_text_with_name(
    seed: object, cue: str, name: str, second_mention: str
) -> str:
    """Generate text with a name after a cue word and a distant second mention without a cue."""
    prefix, middle, suffix = (
        " ".join(samples.words((seed, part), 8)) for part in range(3)
    )
    return f"{prefix} {cue} {name} {middle} {second_mention} {suffix}. {generate_text(seed, 8)}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = []
    for i in range(300):
        name = "".join(samples.words(("name", i), 4)).title()
        cue = Random(i).choice(("doctor", "near"))
        text = generate_text_with_name(
            i, cue, name, name.upper() if i % 4 == 0 else name
        )
        mentions = re.finditer(name, text, re.IGNORECASE) if cue == "doctor" else ()
        rows.append((text, [("person", *mention.span()) for mention in mentions]))
    return spark.createDataFrame(
        [*rows, (None, []), ("Text", None), ("", [None])], EXAMPLES_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(examples):
    return train_tagger(examples)


def extract_tagged_spans(spark, texts: list[str], tagger) -> list[list[str]]:
    rows = collect_sorted_by_id(find_personal_data(corpus(spark, texts), tagger))
    return [
        [row["text"][s["start"] : s["end"]] for s in row["personal_spans"]]
        for row in rows
    ]


@given(
    st.lists(
        st.sampled_from(["a", "@", "b.c", ".", "_", "1.", "0255.", "256", "7", " "])
    )
)
def test_linear_time_regexes_match_reference_regexes(parts):
    text = "".join(parts)
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    expected = [("email", *m.span()) for m in emails]
    expected += [
        ("ip", *m.span()) for m in ips if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in find_regex_spans(text) if span[0] in ("email", "ip")
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111-1111 1111", [("card", 0, 19)]),
        ("4111 1111 1111 1112", []),
        ("4111111111111111 0000", []),
        ("😀 +1 (555) 010-0000.", [("phone", 2, 19)]),
        ("+1234567 +1234567890123456", []),
        pytest.param("9" * 300_000 + "@", [], id="long run"),
        pytest.param("0" * 5000 + ".1.1.1", [("ip", 0, 5006)], id="long octet"),
    ],
)
def test_validates_regex_matches(text, expected):
    assert list(find_regex_spans(text)) == expected


def test_cue_propagates_to_distant_mentions_only_through_skip_edges(spark, tagger):
    texts = [
        generate_text_with_name("new", cue, "Quorvex", "QUORVEX")
        for cue in ("doctor", "near")
    ]
    assert extract_tagged_spans(spark, texts, tagger) == [["Quorvex", "QUORVEX"], []]
    chain_only = tagger.weights._replace(pair=tagger.weights.pair * [[[1]], [[0]]])
    assert (
        "QUORVEX"
        not in extract_tagged_spans(spark, texts, tagger._replace(weights=chain_only))[
            0
        ]
    )


def test_accuracy_on_held_out_texts(spark, tagger):
    names = ["".join(samples.words(("unseen", i), 4)).title() for i in range(100)]
    texts = [
        generate_text_with_name(name, ("near", "doctor")[n % 2], name, name)
        for n, name in enumerate(names)
    ]
    expected = [[name, name] * (n % 2) for n, name in enumerate(names)]
    assert (
        sum(
            a == b
            for a, b in zip(
                extract_tagged_spans(spark, texts, tagger), expected, strict=True
            )
        )
        >= 95
    )


def test_tags_consecutive_mentions_of_a_name(spark, tagger):
    texts = [
        generate_text_with_name("new", "doctor", "Quorvex", f"Quorvex{sep}Quorvex")
        for sep in (" ", " or ")
    ]
    tagged_words = [
        " ".join(spans).split() for spans in extract_tagged_spans(spark, texts, tagger)
    ]
    assert tagged_words == [["Quorvex"] * 3] * 2


def caseless(name: str) -> str:
    return "".join(chr(0x4E00 + ord(letter)) for letter in name)


@pytest.mark.parametrize(
    ("first", "again"),
    [
        pytest.param(str.lower, str.lower, id="lower case"),
        pytest.param(str.title, str.lower, id="lower case later"),
        pytest.param(caseless, caseless, id="script without case"),
        pytest.param("van {}".format, "van {}".format, id="particle"),
        pytest.param("O'{}".format, "O'{}".format, id="apostrophe"),
    ],
)
def test_learns_full_name_spans_regardless_of_format(spark, first, again):
    rows = []
    for i in range(300):
        name = "".join(samples.words(("name", i), 4)).title()
        cue = Random(i).choice(("doctor", "near"))
        text = generate_text_with_name(i, cue, first(name), again(name))
        mentions = (
            re.finditer(f"{first(name)}|{again(name)}", text) if cue == "doctor" else ()
        )
        rows.append((text, [("person", *mention.span()) for mention in mentions]))
    trained_tagger = train_tagger(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    names = [first("Quorvex"), again("Quorvex")]
    texts = [generate_text_with_name("new", cue, *names) for cue in ("doctor", "near")]
    assert extract_tagged_spans(spark, texts, trained_tagger) == [names, []]


def test_can_tag_every_token_of_long_text(spark):
    notes = [
        f"{generate_text(i, 8)} No No No, 12 €\n{caseless('note')}" for i in range(50)
    ]
    rows = [(note, [("note", 0, len(note))]) for note in notes]
    trained_tagger = train_tagger(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    texts = [f"so {samples.LONG_TEXT} Ha Ha Ha Ha, 7 7 {caseless('end')}!", "ok"]
    results = collect_sorted_by_id(
        find_personal_data(corpus(spark, texts), trained_tagger)
    )
    spans = [
        [(span["start"], span["end"]) for span in row["personal_spans"]]
        for row in results
    ]
    assert spans == [[(0, len(text))] for text in texts]


def test_tags_all_repetitions_of_a_name_with_cue(spark, tagger):
    texts = [
        generate_text_with_name(
            "new", "doctor", "Quorvex", ", ".join(["Quorvex"] * 200)
        )
    ]
    assert extract_tagged_spans(spark, texts, tagger) == [["Quorvex"] * 201]


def test_does_not_tag_repeated_tokens_without_cue(spark, tagger):
    assert extract_tagged_spans(
        spark, ["Quorvex " * 200, "Quorvex Blorp " * 200], tagger
    ) == [[], []]


def test_report_separates_regex_spans_from_tagger_spans(spark, examples):
    text = "10.0.0.1 a@b.example " + generate_text_with_name(
        "report", "doctor", "Quorvex", "Quorvex"
    )
    row, null_text_row = collect_sorted_by_id(
        personal_data_report(corpus(spark, [text, None]), examples)
    )
    regex_spans = "email:9:20,ip:0:8"
    tagger_spans = "".join(
        f",person:{m.start()}:{m.end()}" for m in re.finditer("Quorvex", text)
    )
    assert list(row.values()) == [
        0,
        1,
        1,
        0,
        0,
        sha256(regex_spans.encode()).hexdigest(),
        regex_spans + tagger_spans,
    ]
    assert list(null_text_row.values()) == [1, 0, 0, 0, 0, sha256().hexdigest(), ""]


def test_masks_detected_spans(spark, tagger):
    tagged_df = find_personal_data(
        corpus(spark, ["é a@1.2.3.4, 10.0.0.1", None]), tagger
    )
    rows = collect_sorted_by_id(
        tagged_df.withColumn("text", mask_spans(F.col("text"), F.col("personal_spans")))
    )
    assert [row["text"] for row in rows] == ["é [EMAIL], [IP]", None]


def test_handles_edge_case_rows(spark, tagger):
    docs = samples.create_edge_case_corpus(spark, "personal_spans")
    results = samples.collect_edge_case_results(find_personal_data(docs, tagger))
    assert all(row["personal_spans"] == [] for row in results.values())
    assert extract_tagged_spans(
        spark, [f"{samples.LONG_TEXT} a@b.example"], tagger
    ) == [["a@b.example"]]


def test_handles_empty_tables(spark, examples):
    untrained_tagger = train_tagger(examples.limit(0))
    assert extract_tagged_spans(
        spark, ["doctor Quorvex, 10.0.0.1"], untrained_tagger
    ) == [["10.0.0.1"]]
    assert extract_tagged_spans(spark, [], untrained_tagger) == []
