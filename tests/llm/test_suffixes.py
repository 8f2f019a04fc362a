"""Test that the sparse suffix array finds the same repeats as a brute-force n-gram index."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockclock.llm.jobs import repeated_passages
from dockclock.llm.suffixes import find_minimisers, remove_repeated_passages
from tests.llm import samples
from tests.llm.samples import DUPLICATE_TEXT, collect_sorted_by_id, corpus
from tests.support import require_sample_folder, settings_changed


def assert_spans_match_reference(
    rows: list[dict], texts: list[str], min_words: int
) -> None:
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append(
                (doc_id, range(start, start + min_words))
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        postings for postings in ngram_index.values() if len(postings) > 1
    ):
        for rank, (doc_id, span) in enumerate(occurrences):
            repeated[doc_id].update(span)
            removed[doc_id].update(span if rank else ())
    assert any(removed.values())
    for doc_id, (row, text) in enumerate(zip(rows, texts, strict=True)):
        for name, expected in (
            ("repeated", repeated[doc_id]),
            ("removed", removed[doc_id]),
        ):
            positions = [
                i for s in row[f"{name}_spans"] for i in range(s["start"], s["end"])
            ]
            assert (positions, row[f"n_{name}_words"]) == (
                sorted(expected),
                len(expected),
            )
        remaining_words = [
            word for i, word in enumerate(text.split()) if i not in removed[doc_id]
        ]
        assert row["deduplicated_text"].split() == remaining_words


@given(st.lists(st.integers(0, 3), min_size=9, max_size=40), st.integers(1, 9))
def test_minimiser_is_leftmost_minimum_in_window(values, window_size):
    starts = range(len(values) - window_size + 1)
    expected = [
        values.index(min(values[start : start + window_size]), start)
        for start in starts
    ]
    assert find_minimisers(np.array(values) << 40, window_size).tolist() == expected


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_removes_overlapping_partial_and_periodic_repeats(spark, batch_rows):
    rng = Random(3)
    shared_words = samples.words("shared", 30)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(40)]
    for seed in range(60):
        passage = shared_words[rng.randrange(12) : rng.randrange(12, 31)]
        texts.append(
            " ".join(samples.words(seed, 9) + passage + samples.words(-seed, 9))
        )
    texts += ["z " * 70, "x\ny\tw " * 20, texts[50]]
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        rows = collect_sorted_by_id(
            remove_repeated_passages(corpus(spark, texts), min_words=12)
        )
    assert_spans_match_reference(rows, texts, 12)


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(spark, "n_words", "deduplicated_text")
    results = samples.collect_edge_case_results(remove_repeated_passages(docs))
    assert results.pop((None, DUPLICATE_TEXT))["deduplicated_text"] == ""
    assert all(row["deduplicated_text"] == text for (_, text), row in results.items())
    assert [key for key, row in results.items() if row["n_repeated_words"]] == [
        (5, DUPLICATE_TEXT)
    ]


def test_duplicate_rows_with_same_id_are_not_counted_as_repeats(spark):
    rows = collect_sorted_by_id(
        remove_repeated_passages(corpus(spark, [DUPLICATE_TEXT] * 2, doc_id=[1, 1]))
    )
    assert [(row["n_repeated_words"], row["deduplicated_text"]) for row in rows] == [
        (0, DUPLICATE_TEXT)
    ] * 2


def test_handles_empty_input(spark):
    assert samples.records(remove_repeated_passages(corpus(spark, []))) == []


def test_report_matches_reference_on_sample_data(spark):
    texts = [row["text"] for row in samples.load_sample_table("documents")]
    assert_spans_match_reference(
        collect_sorted_by_id(repeated_passages(spark, require_sample_folder("sf0.01"))),
        texts,
        50,
    )
