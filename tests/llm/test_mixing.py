"""Tests that the source mix meets its targets, both overall and throughout the schedule."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockclock.llm.jobs import source_mix
from dockclock.llm.mixing import golden_ratio_stride, plan_mix, compute_source_targets
from tests.llm import samples
from tests.llm.samples import LONG_TEXT, DUPLICATE_TEXT, corpus, records
from tests.support import collect_sorted_rows, require_sample_folder, settings_changed

WEIGHTS = {"a": 1, "b": 2, "c": 3}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        " ".join(f"{doc_id}.{pos}" for pos in range(doc_id % 40))
        for doc_id in range(300)
    ]
    return corpus(
        spark, texts, source=["aaaaaabbbc"[doc_id % 10] for doc_id in range(300)]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = compute_source_targets(
        {"a": 870, "b": 100, "c": 30, "unweighted": 0}, WEIGHTS, 1.0, 3
    )
    assert targets == {"a": 610, "b": 300, "c": 90, "unweighted": 0}
    assert compute_source_targets(dict.fromkeys("abc", 400), WEIGHTS, 0.5, 3) == dict(
        a=100, b=200, c=300
    )


@given(st.integers(0, 10**13))
def test_stride_is_coprime_with_slot_count(num_slots):
    assert math.gcd(golden_ratio_stride(num_slots), num_slots) == 1


def test_blocks_are_fixed_size_interleaved_and_consistent_with_usage(spark, docs):
    mix = plan_mix(docs, WEIGHTS, block_words=16)
    blocks = sorted(records(mix.blocks(docs)), key=lambda block: block["slot"])
    assert [block["slot"] for block in blocks] == list(range(len(blocks)))
    totals = Counter(block["source"] for block in blocks)
    seen = Counter()
    for count, block in enumerate(blocks, 1):
        seen[block["source"]] += 1
        assert (
            len(block["words"]) == 16
            or seen[block["source"]] == totals[block["source"]]
        )
        assert all(abs(seen[s] - count * totals[s] / len(blocks)) < 3.5 for s in totals)
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mix.usage().select("doc_id", "taken")))
    )


def test_schedule_is_independent_of_partitioning(spark, docs):
    expected = collect_sorted_rows(plan_mix(docs, WEIGHTS, block_words=16).pieces)
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            collect_sorted_rows(
                plan_mix(docs.repartition(4), WEIGHTS, block_words=16).pieces
            )
            == expected
        )


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(spark, "size", "taken")
    mixed = plan_mix(docs, {"web": 1, "books": 1, None: 1}).documents(docs)
    assert mixed.columns == docs.columns
    counts = samples.count_id_text_pairs(records(mixed))
    null_source_key = samples.EDGE_CASE_ROWS[7][:2]
    assert (
        counts[5, DUPLICATE_TEXT],
        counts[4, LONG_TEXT],
        counts[null_source_key],
    ) == (6, 1, 3)
    assert all(text and text.split() for _, text in counts)


def test_duplicate_rows_are_reported_individually_and_spread_across_blocks(spark):
    ids = [0] * 1500 + list(range(1, 3001))
    texts = [f"{doc_id} and more" for doc_id in ids]
    docs = corpus(spark, texts, doc_id=ids, source=["a"] * 3000 + ["b"] * 1500)
    mix = plan_mix(docs, {"a": 9, "b": 1}, block_words=30)
    rows = records(mix.usage())
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    assert {row["taken"] for row in rows if row["source"] == "a"} == {3, 6}
    assert sum(row["taken"] for row in rows if row["source"] == "a") == 0.9 * 3 * len(
        ids
    )
    pieces = records(mix.pieces.filter("source = 'a'"))
    blocks_with_duplicate = {
        piece["block"] for piece in pieces if piece["key"]["doc_id"] == 0
    }
    assert len(blocks_with_duplicate) > 0.95 * len({piece["block"] for piece in pieces})


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_usage_is_zero_for_empty_input(spark, texts):
    usage = plan_mix(corpus(spark, texts), {"web": 1}).usage()
    assert collect_sorted_rows(usage.select("target", "taken")) == [(0.0, 0)] * len(
        texts
    )


def test_raises_when_max_sources_is_exceeded(docs):
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(docs, WEIGHTS, max_sources=2)


def test_report_meets_source_targets_on_sample_tables(spark):
    rows = samples.collect_sorted_by_id(
        source_mix(spark, require_sample_folder("sf0.01"))
    )
    sizes = [len(row["text"].split()) for row in samples.load_sample_table("documents")]
    assert [row["size"] for row in rows] == sizes
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    weights = {
        source: rank % 3 + 1 for rank, source in enumerate(sorted(rows_by_source))
    }
    for source, source_rows in rows_by_source.items():
        target = sum(sizes) * weights[source] / sum(weights.values())
        assert source_rows[0]["target"] == pytest.approx(target)
        assert sum(row["taken"] for row in source_rows) == round(target)
