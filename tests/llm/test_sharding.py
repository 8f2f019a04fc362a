"""Test that shards are balanced key ranges with contiguous slots and round-trip through Parquet."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dockclock.llm.jobs import balanced_shards
from dockclock.llm.sharding import assign_shards, write_shards
from tests.llm import samples
from tests.llm.samples import DUPLICATE_TEXT, collect_sorted_by_id, corpus, records
from tests.support import require_sample_folder


def assert_balanced(rows: list[dict], n_shards: int) -> list[dict]:
    """Assert contiguous slots and balanced boundaries, and return rows sorted by shard and slot."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in rows)
    assert set(counts) <= set(range(n_shards))
    assert [row["slot"] for row in rows] == [
        slot for n in counts.values() for slot in range(n)
    ]
    target_size = sum(row["size"] for row in rows) / n_shards
    tolerance = max(0.001 * target_size, max(row["size"] for row in rows) / 2)
    for shard in range(1, n_shards):
        cumulative_size = sum(row["size"] for row in rows if row["shard"] < shard)
        assert abs(cumulative_size - shard * target_size) <= tolerance
    return rows


def test_skewed_keys_are_split_evenly_and_in_order(spark):
    rng = Random(2)
    keys = [
        rng.choice((7, rng.randrange(50), -(2 ** rng.randrange(63))))
        for _ in range(3000)
    ]
    docs = corpus(spark, ["é" * rng.randrange(40) for _ in keys], k=keys)
    rows = assert_balanced(records(assign_shards(docs, 12, F.col("k"))), 12)
    assert [row["k"] for row in rows] == sorted(keys)
    assert len({row["shard"] for row in rows if row["k"] == 7}) >= 4


def test_splitting_large_shards_across_partitions_preserves_order(spark, tmp_path):
    docs = corpus(spark, [samples.generate_text(seed, 10) for seed in range(600)])
    sharded_df = assign_shards(docs, 2, task_bytes=2000)
    assert sharded_df.select(F.spark_partition_id()).distinct().count() > 15
    rows = assert_balanced(records(assign_shards(docs.repartition(5), 2)), 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [row["text"] for row in rows]


def test_heavily_duplicated_rows_are_split_across_shards(spark):
    ids = [None if i % 3 == 0 else i for i in range(900)]
    texts = [samples.generate_text(doc_id, 10) for doc_id in ids]
    extra_columns = {
        name: ["mine"] * len(ids)
        for name in (*samples.CONFLICTING_COLUMN_NAMES, "position", "row", "copy")
    }
    docs = corpus(spark, texts, doc_id=ids, **extra_columns)
    sharded_df = assign_shards(docs, 12).withColumn("task", F.spark_partition_id())
    rows = assert_balanced(records(sharded_df), 12)
    assert samples.count_id_text_pairs(rows) == Counter(zip(ids, texts, strict=True))
    assert max(Counter(row["task"] for row in rows).values()) < 100
    rerun_rows = assert_balanced(records(assign_shards(docs.repartition(7), 12)), 12)
    assert [(r["doc_id"], r["shard"]) for r in rerun_rows] == [
        (r["doc_id"], r["shard"]) for r in rows
    ]


def test_duplicate_rows_in_one_shard_are_spread_across_partitions(spark):
    docs = corpus(spark, [None] * 400, doc_id=[None] * 400)
    sharded_df = assign_shards(docs, 1, task_bytes=640).withColumn(
        "task", F.spark_partition_id()
    )
    rows = assert_balanced(records(sharded_df), 1)
    assert len(rows) == 400 and max(Counter(row["task"] for row in rows).values()) <= 60


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    docs = spark.read.parquet(f"{require_sample_folder('sf0.001')}/documents.parquet")
    plan = assign_shards(docs, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_edge_case_rows(spark):
    sharded_df = assign_shards(
        samples.create_edge_case_corpus(spark, "shard", "size"), 40, F.col("doc_id")
    )
    results = samples.collect_edge_case_results(sharded_df)
    assert results[1, None]["size"] == results[2, ""]["size"] == 16
    rows = assert_balanced(records(sharded_df), 40)
    assert rows[0]["doc_id"] is None
    assert (
        len(
            {
                row["shard"]
                for row in rows
                if (row["doc_id"], row["text"]) == (5, DUPLICATE_TEXT)
            }
        )
        == 1
    )


def test_handles_empty_input_and_single_shard(spark):
    assert records(assign_shards(corpus(spark, []), 3)) == []
    assert (
        len(assert_balanced(records(assign_shards(corpus(spark, ["a", "b"]), 1)), 1))
        == 2
    )


def test_manifest_matches_sample_data(spark):
    manifest = collect_sorted_by_id(
        balanced_shards(spark, require_sample_folder("sf0.01"))
    )
    assert_balanced(manifest, 40)
    texts = [row["text"].encode() for row in samples.load_sample_table("documents")]
    expected = [(len(text) + 16, zlib.crc32(text)) for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in manifest] == expected
