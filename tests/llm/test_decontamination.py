"""Tests that winnowing finds the same overlaps as a brute-force n-gram comparison."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from dockclock.llm.decontamination import drop_contaminated, find_contamination
from dockclock.llm.jobs import benchmark_overlap
from dockclock.operators import keyed, skew
from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    DUPLICATE_TEXT,
    create_edge_case_corpus,
    collect_sorted_by_id,
    corpus,
    load_sample_table,
)
from tests.support import require_sample_folder


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_overlaps_brute_force(
    texts: list, items: list[tuple]
) -> list[tuple[int, set, set]]:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index[words[start : start + 10]].add(item_id)
    sizes, results = set(map(len, ngram_index)), []
    for words in map(split, texts):
        spans = (
            range(s, s + size) for size in sizes for s in range(len(words) - size + 1)
        )
        ids_by_span = {
            span: ngram_index.get(words[span.start : span.stop]) for span in spans
        }
        hits = {span: ids for span, ids in ids_by_span.items() if ids}
        results.append((len(words), set().union(*hits), set().union(*hits.values())))
    return results


def benchmark(spark, items: list[tuple]):
    return corpus(
        spark, [t for _, t in items], doc_id=[i for i, _ in items]
    ).selectExpr("doc_id AS item_id", "text", "lang AS words")


def assert_matches_brute_force(
    spark, texts: list, items: list[tuple], **settings
) -> None:
    actual = collect_sorted_by_id(
        find_contamination(corpus(spark, texts), benchmark(spark, items), **settings)
    )
    for row, (n_words, hit_positions, ids) in zip(
        actual, find_overlaps_brute_force(texts, items), strict=True
    ):
        covered = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], covered) == (
            n_words,
            len(hit_positions),
            sorted(hit_positions),
        )
        assert row["item_ids"] == sorted(ids)


@pytest.mark.parametrize("settings", [{}, {"gram": 2, "filter_bits": 64}, {"gram": 10}])
def test_handles_hash_ties_and_short_items_with_small_vocabulary(spark, settings):
    rng = Random(1)

    def random_text(count: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice((" ", ", ", "_")) for _ in range(count)
        )

    items = [
        *enumerate(map(random_text, (7, 9, 10, 11, 14, 30))),
        (7, "É"),
        (8, "x Y z"),
        (9, "b " * 12),
    ]
    texts = [random_text(rng.randint(0, 150)) for _ in range(60)] + [
        "é É",
        "X y-Z",
        "x y",
        "b " * 40,
    ]
    assert_matches_brute_force(spark, texts, items, **settings)


def test_detects_ten_word_but_not_nine_word_overlap_at_every_offset(spark):
    item_words = samples.words("item", 30)
    texts = [
        " ".join(samples.words(offset, offset) + item_words[offset % 20 :][:size])
        for offset in range(1000, 1030)
        for size in (9, 10)
    ]
    assert_matches_brute_force(spark, texts, [(1, " ".join(item_words))])


def test_handles_skewed_item_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "LEAST_PART_ROWS", 2)
    hot_item = samples.generate_text("quoted", 14)
    texts = [
        f"{samples.generate_text(i, 20)} {hot_item * (i % 3 == 0)}" for i in range(90)
    ]
    assert_matches_brute_force(spark, texts, [(1, hot_item), (2, texts[1])])


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = benchmark(
        spark, [(1, suffix), (1, suffix), (None, DUPLICATE_TEXT), (2, None), (3, "?!")]
    )
    docs = create_edge_case_corpus(spark, "N_HIT")
    results = samples.collect_edge_case_results(find_contamination(docs, items))
    hits = {
        key: (row["n_hit"], row["item_ids"])
        for key, row in results.items()
        if row["n_hit"]
    }
    assert hits == {
        (4, LONG_TEXT): (12, [1]),
        (5, DUPLICATE_TEXT): (60, []),
        (None, DUPLICATE_TEXT): (60, []),
    }
    assert results[1, None]["n_words"] == results[2, ""]["n_words"] == 0
    clean_counts = samples.count_id_text_pairs(
        samples.records(drop_contaminated(docs, items))
    )
    assert set(clean_counts) == set(results) - set(hits)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])).count() == 0
    )
    assert_matches_brute_force(spark, ["a b"], [])


def test_report_matches_brute_force_on_sample_tables(spark):
    items = [(row["item_id"], row["text"]) for row in load_sample_table("benchmark")]
    expected = find_overlaps_brute_force(
        [row["text"] for row in load_sample_table("documents")], items
    )
    actual = collect_sorted_by_id(
        benchmark_overlap(spark, require_sample_folder("sf0.01")).drop("hit_spans")
    )
    for row, (n_words, hit_positions, ids) in zip(actual, expected, strict=True):
        digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert list(row.values())[1:] == [
            n_words,
            len(hit_positions),
            len(ids),
            digest,
            bool(hit_positions),
        ]
    assert any(row["contaminated"] for row in actual)
