"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints that differ in at most ``d`` bits agree on at least one of any ``d + 1`` disjoint
blocks. They are therefore bucketed once per block, and Hamming distances are only computed within
buckets. Oversized buckets are split recursively in the same way, on the bits where their members
still differ. This misses no pairs, and keeps buckets small for both dense clusters and billions of
documents.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockclock.llm.components import connected_components, union_sets
from dockclock.llm.frames import document_key, filter_by_key, stored
from dockclock.llm.texts import scalar_text_udf, batch_slices
from dockclock.operators.skew import join_salted

HASH_SEED = 42
MAX_BUCKET_SIZE = 2048
_COMPARISON_BATCH_SIZE = 2**16


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def _with_block_masks(buckets: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``masks``: the bucket's ``mask`` ORed with each block of its ``varying`` bits."""
    return buckets.selectExpr(
        "*", "filter(sequence(0, 63), place -> bit_get(varying, place) = 1) AS places"
    ).selectExpr(
        "mask",
        "bits",
        f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
            filter(places, (place, i) -> i % {num_blocks} = block),
            mask, (wider, place) -> wider | shiftleft(1L, place))) AS masks""",
    )


def _explode_into_buckets(members: DataFrame) -> DataFrame:
    exploded = members.selectExpr("fingerprint", "explode(masks) AS mask")
    return exploded.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")


def _build_buckets(
    fingerprints: DataFrame, num_blocks: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of at most ``bucket_limit`` ``members``; every near-duplicate pair shares one."""
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    members = _explode_into_buckets(
        fingerprints.withColumn("masks", F.lit(np.array(masks, "u8").view("i8")))
    )
    small_buckets = []
    while True:
        bucket_stats = members.groupBy("mask", "bits").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = stored(
            _with_block_masks(
                bucket_stats.filter(F.col("size") > bucket_limit), num_blocks
            )
        )
        if oversized.isEmpty():
            break
        with_masks = stored(join_salted(members, oversized, ["mask", "bits"], "left"))
        small_buckets.append(with_masks.filter("masks IS NULL").drop("masks"))
        members = stored(_explode_into_buckets(with_masks).distinct())
    return (
        reduce(DataFrame.unionByName, small_buckets, members)
        .repartition("mask", "bits")
        .groupBy("mask", "bits")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
        # Sort for determinism, so that a retried task emits the same edges.
        .sortWithinPartitions("mask", "bits")
        .select("members")
    )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Union near-duplicates within each bucket, and return one edge per member to its root."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    unique_fingerprints, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        union_sets(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = roots != np.arange(len(unique_fingerprints))
    return pa.record_batch(
        {
            "a": unique_fingerprints[is_non_root],
            "b": unique_fingerprints[roots[is_non_root]],
        }
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints, with the same components as all close pairs."""
    if not 0 <= max_distance < 64 or bucket_limit < 2**max_distance:
        raise ValueError(
            "need 0 <= max_distance < 64 and bucket_limit >= 2 ** max_distance"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in batches):
            for row_slice in batch_slices(
                buckets.value_lengths().to_numpy(), _COMPARISON_BATCH_SIZE
            ):
                yield _find_spanning_edges(buckets[row_slice], max_distance)

    buckets = _build_buckets(
        fingerprints.select("fingerprint"), max_distance + 1, bucket_limit
    )
    return buckets.mapInArrow(find_edges, "a long, b long")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's smallest key as ``first``."""
    fingerprint_col = scalar_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )("text")
    doc_fingerprints = stored(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )
    unique_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = link_fingerprints(
        unique_fingerprints, max_distance, max(MAX_BUCKET_SIZE, 2**max_distance)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_keys = components.join(unique_fingerprints, "fingerprint").groupBy("component")
    min_keys = min_keys.agg(F.min("first").alias("earlier"))
    component_keys = join_salted(components, min_keys, ["component"], "left")
    groups = unique_fingerprints.join(component_keys, "fingerprint", "left")
    groups = groups.selectExpr("fingerprint", "coalesce(earlier, first) AS first")
    return join_salted(doc_fingerprints, groups, ["fingerprint"], "left")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Shingles are
    built from the full text after ASCII lowercasing; a text shorter than ``shingle_words`` is one
    shingle. Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows
    are all returned. ``component_id`` is null only if every id in the group is null. Empty input
    returns an empty DataFrame.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = stored(counts.filter("key != first OR count > 1"))
    exact_duplicates = filter_by_key(docs, duplicate_keys.filter("key = first"), "semi")
    return filter_by_key(docs, duplicate_keys, "anti").union(
        exact_duplicates.dropDuplicates(["doc_id", "text"])
    )
