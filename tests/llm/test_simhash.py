"""Test that SimHash pigeonhole blocking finds the same groups as an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from dockclock.llm import simhash
from dockclock.llm.components import connected_components
from dockclock.llm.jobs import simhash_groups
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_ROWS, corpus
from tests.support import collect_sorted_rows, require_sample_folder


def compute_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


@given(st.text("abAÉ \n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_bits_are_set_by_strict_majority_of_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a"))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    assert simhash.fingerprint(text) % 2**64 == sum(1 << bit for bit in bits)


@pytest.mark.parametrize("bucket_limit", [40, 2048])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit):
    rng = Random(4)
    centre = rng.getrandbits(63) - 2**63
    cluster = {
        centre ^ sum(1 << b for b in rng.sample(range(40), 4)) for _ in range(300)
    }
    fingerprints = sorted(cluster | {rng.getrandbits(63) for _ in range(300)})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_sorted_rows(
        simhash.link_fingerprints(fingerprints_df, 4, bucket_limit)
    )
    expected = find_near_duplicate_pairs({value: value for value in fingerprints})
    assert compute_connected_components(
        fingerprints, edges
    ) == compute_connected_components(fingerprints, expected)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(150)),
        *((-1, leaf) for leaf in range(200, 350)),
        (500, 501),
    ]
    edges_df = spark.createDataFrame([*edges, (7, 7), (8, None)], "a long, b long")
    components = dict(
        collect_sorted_rows(connected_components(edges_df, links_per_task=60))
    )
    assert compute_connected_components(
        components, components.items()
    ) == compute_connected_components(components, edges)
    assert len(set(components.values())) == 3


def test_heavily_duplicated_text_forms_one_group(spark):
    texts = [
        samples.generate_text(doc_id if doc_id % 3 else "hot", 30)
        for doc_id in range(3600)
    ]
    groups = dict(
        collect_sorted_rows(
            simhash.find_near_duplicate_groups(corpus(spark, texts)).drop("fingerprint")
        )
    )
    assert groups == {doc_id: doc_id if doc_id % 3 else 0 for doc_id in range(3600)}


def test_handles_edge_case_rows(spark):
    docs = samples.create_edge_case_corpus(spark)
    groups = Counter(
        collect_sorted_rows(
            simhash.find_near_duplicate_groups(docs).drop("fingerprint")
        )
    )
    blank_group = [(1, 1), (2, 1), (3, 1), (None, 1)]
    assert groups == Counter(
        [*blank_group, (4, 4), (5, 5), (5, 5), (5, 5), (None, 5), (None, None)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter(EDGE_CASE_ROWS[i][:2] for i in (0, 3, 4, 6, 7))
    assert samples.count_id_text_pairs(samples.records(deduplicated_df)) == expected


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(corpus(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark):
    documents = samples.load_sample_table("documents")
    fingerprints = {
        row["doc_id"]: simhash.fingerprint(row["text"]) for row in documents
    }
    groups = compute_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = {
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", group)
        for doc_id, group in groups.items()
    }
    assert (
        set(collect_sorted_rows(simhash_groups(spark, require_sample_folder("sf0.01"))))
        == expected
    )
