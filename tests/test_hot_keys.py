"""Test that a hot key (a third of all rows) is split across partitions without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockclock.cli import jobs
from dockclock.expected_sql import load_expected_sql
from dockclock.operators import skew
from dockclock.operators.families import build_order_families
from dockclock.operators.payment_delays import compute_payment_delays
from dockclock.operators.revenue import revenue_snapshots
from dockclock.sources.store import Store
from dockclock.streaming.shop import activity, consumers, revenue
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    settings_changed,
)

NUM_ROWS = 30_000
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def numbers(spark):
    with settings_changed(spark, NO_BROADCAST_CONF):
        yield spark.range(1, NUM_ROWS + 1).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def assert_no_skew(df, hot_key_condition: str, expected_count: int) -> None:
    partition_ids_df = df.select(F.spark_partition_id(), F.expr(hot_key_condition))
    partition_counts = Counter(
        partition_id
        for partition_id, is_hot in collect_sorted_rows(partition_ids_df)
        if is_hot
    )
    assert (
        partition_counts.total() == expected_count
        and max(partition_counts.values()) < 0.35 * expected_count
    )


@pytest.mark.parametrize("hot_side", ["orders", "payments"])
def test_payment_delays_avoid_skew_on_hot_order_id(numbers, hot_side):
    skewed_df = numbers.selectExpr("key AS order_id", "timestamp_seconds(id) AS time")
    deduplicated_df = skewed_df.groupBy("order_id").agg(F.min("time").alias("time"))
    orders_df, payments_df = (
        (skewed_df, deduplicated_df)
        if hot_side == "orders"
        else (deduplicated_df, skewed_df)
    )
    delays_df = compute_payment_delays(
        orders_df.selectExpr("*", "time AS order_date"),
        payments_df.selectExpr("*", "'p' AS payment_id", "time AS transaction_date"),
    )
    assert_no_skew(delays_df, "order_id = 0", NUM_ROWS // 3)


def test_order_families_avoid_skew_on_hot_root_order(numbers):
    picks_df = numbers.selectExpr(
        "7L AS obr", "id AS ono", "if(key = 0, 1L, NULL) AS parentord"
    )
    hot_key_condition = f"root_order = 1 AND family_size = {NUM_ROWS // 3 + 1}"
    assert_no_skew(build_order_families(picks_df), hot_key_condition, NUM_ROWS // 3 + 1)


def test_revenue_snapshots_avoid_skew_on_hot_customer(numbers):
    orders_df = numbers.selectExpr(
        "key AS customer_id",
        "timestamp_seconds(600 * id) AS order_date",
        "3.00 AS total_amount",
    )
    correct_revenue_condition = (
        "customer_id = 0 AND 600 * total_revenue = unix_seconds(snapshot_ts)"
    )
    assert_no_skew(
        revenue_snapshots(orders_df), correct_revenue_condition, NUM_ROWS // 3
    )


@pytest.mark.parametrize(
    "job",
    [
        "order_event_timeline",
        "order_item_details",
        "payment_delay_by_day",
        "pick_order_roots",
        "revenue_backfill",
    ],
)
def test_results_are_unchanged_with_low_hot_key_threshold(
    spark, odd_folder, monkeypatch, job
):
    monkeypatch.setattr(skew, "LEAST_PART_ROWS", 0.5)
    monkeypatch.setattr(skew, "HOT_PARTS", 0.2)
    assert_results_equal(
        jobs()[job](spark, odd_folder), run_sql(odd_folder, load_expected_sql(job))
    )


@pytest.mark.parametrize(
    "table",
    [
        consumers.CUSTOMERS,
        consumers.ORDER_ITEMS,
        activity.SEEN_PAYMENTS,
        revenue.TOTALS,
    ],
    ids=lambda table: table.name,
)
def test_small_batch_lookup_prunes_files_of_large_table(spark, tmp_path, table):
    df = spark.range(NUM_ROWS).selectExpr(
        *(f"string(id) AS {key}" for key in table.keys)
    )
    store = Store(spark, tmp_path)
    full_df = store.replace(table, df)
    matched_df = store.snapshot().lookup(table, df.select(table.keys[0]).limit(2))
    assert matched_df.count() == 2 and 8 * len(matched_df.inputFiles()) <= len(
        full_df.inputFiles()
    )
