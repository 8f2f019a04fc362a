"""Tests that hash sampling returns the lowest-hash rows and prunes most others within each task."""

import pytest
from pyspark.sql import functions as F

from dockclock.llm.frames import sample_by_hash


@pytest.mark.parametrize("size", [0, 1, 50, 2500, 5000])
def test_sample_matches_order_by_hash_with_limit(spark, size):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    expected = df.orderBy(F.xxhash64("doc_id")).limit(size).collect()
    assert sample_by_hash(df, size, "doc_id").collect() == expected


def test_prunes_rows_before_top_k_with_many_partitions(spark):
    sample = sample_by_hash(spark.range(20_000, numPartitions=40), 100, "id")
    assert len(sample.collect()) == 100
    top_k_input = sample._jdf.queryExecution().executedPlan().child().child()
    assert top_k_input.metrics().apply("numOutputRows").value() < 400


def test_empty_input_returns_empty_sample(spark):
    assert sample_by_hash(spark.range(0), 10, "id").collect() == []
