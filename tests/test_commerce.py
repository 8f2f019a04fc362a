"""Tests for the filters and lookups in the commerce reports."""

from decimal import Decimal
from random import Random

import pytest

from dockclock.expected_sql import load_expected_sql
from dockclock.functions.filters import TimeRange
from dockclock.operators import payment_delays
from dockclock.plans.commerce import reports, revenue
from tests import builders as b
from tests.support import assert_results_equal, column, collect_sorted_rows, run_sql

YESTERDAY = TimeRange(b.ago(days=1), b.CLOCK)


@pytest.fixture(scope="module")
def shop(data_folder):
    days_ago = {"o1": 3, "o2": 1, "o3": 0, "o4": -1}
    return data_folder(
        shop_customers=[b.make_customer("c1"), b.make_customer("idle")],
        shop_orders=[
            b.make_shop_order(o, "c1", "10.00", b.ago(days=n))
            for o, n in days_ago.items()
        ],
        shop_order_items=[b.item(order, "2.50", 4) for order in days_ago],
        shop_payments=[
            b.make_payment(f"p{o}", o, "10.00", b.ago(days=n))
            for o, n in days_ago.items()
        ],
    )


@pytest.mark.parametrize(
    ("report", "measure", "expected"),
    [
        (reports.commerce_breakdowns, "row_count", 6),
        (reports.orders_by_day_status, "order_count", 2),
        (reports.daily_revenue, "revenue", 20),
        (reports.daily_order_value, "order_count", 2),
        (reports.daily_orders_vs_payments, "payment_count", 2),
        (reports.payment_delay_by_day, "pair_count", 2),
        (reports.top_customers_by_payments, "total_spent", 20),
        (reports.order_kpis, "total_orders", 2),
        (revenue.revenue_summary, "total_records", 2),
        (revenue.revenue_over_time, "order_count", 4),
    ],
)
def test_time_range_bounds_are_inclusive(spark, shop, report, measure, expected):
    assert (
        sum(row[measure] for row in report(spark, shop, YESTERDAY).collect())
        == expected
    )


def test_cumulative_revenue_includes_orders_before_time_range(spark, shop):
    top_customers_df = revenue.top_revenue_customers(spark, shop, YESTERDAY, count=1)
    assert collect_sorted_rows(
        top_customers_df.select("min_revenue", "max_revenue")
    ) == [(Decimal(20), Decimal(30))]


def test_backfill_overwrites_history_and_logs_counts(spark, shop, tmp_path, caplog):
    first_run_df = revenue.revenue_backfill(spark, shop, tmp_path)
    with caplog.at_level("INFO", "dockclock"):
        assert_results_equal(
            revenue.revenue_backfill(spark, shop, tmp_path), first_run_df
        )
    assert "4 orders read, 1 customers found, 4 snapshots written" in caplog.text


def test_order_history_filters_by_customer_id(spark, shop):
    def get_order_history(customer_id: str) -> dict:
        history_df = reports.customer_order_history(spark, shop, customer_id)
        return column(history_df, "order_id", by="order_seq")

    assert get_order_history("c1") == {1: "o4", 2: "o3", 3: "o2", 4: "o1"}
    assert get_order_history("idle") == {0: None}
    with pytest.raises(LookupError, match="no customer 'C1'"):
        get_order_history("C1")


def test_order_item_details_filters_by_order_id(spark, shop):
    items_df = reports.order_item_details(spark, shop, order_id="o2")
    assert column(items_df, "item_total", by="order_id") == {"o2": 10}


def test_payment_delays_for_hot_keys_match_pairwise_join(spark, data_folder):
    rng = Random(6)
    timestamps = [
        b.ago(minutes=20 * n, microseconds=m) for n in range(150) for m in (-1, 0, 1)
    ]
    timestamps.append(b.ago(days=25_000))
    orders, payments = [], []
    for order_id, num_orders, num_payments in (
        ("", 451, 451),
        ("?", 90, 7),
        ("unpaid", 9, 0),
        ("o1", 2, 30),
    ):
        orders += [
            b.make_shop_order(order_id, "c1", "1", t)
            for t in rng.sample(timestamps, num_orders)
        ]
        payments += [
            b.make_payment(order_id, order_id, "1", t)
            for t in rng.sample(timestamps, num_payments)
        ]
    folder = data_folder(shop_orders=orders, shop_payments=payments)
    expected = run_sql(folder, load_expected_sql("payment_delay_by_day"))
    assert_results_equal(reports.payment_delay_by_day(spark, folder), expected)


def test_daily_payment_delay_avoids_join_explosion_on_hot_key(spark):
    df = spark.range(100_000).selectExpr(
        "'unknown' AS order_id",
        "timestamp_millis(id) AS order_date",
        "id AS payment_id",
        "'completed' AS status",
        "timestamp_millis(id + 3600000) AS transaction_date",
    )
    [daily_row] = payment_delays.compute_daily_payment_delay(df, df).collect()
    assert (daily_row.pair_count, daily_row.avg_delay_hours) == (10**10, 0.500005)


def test_recent_records_skips_orders_with_unmatched_customers(spark, data_folder):
    orders = [
        b.make_shop_order(f"o{n}", f"c{n}", "1.00", b.ago(minutes=n)) for n in range(50)
    ]
    folder = data_folder(
        shop_orders=orders,
        shop_customers=[b.make_customer("c48"), b.make_customer("c49")],
    )
    recent_df = reports.recent_records(spark, folder, record_count=1)
    assert column(recent_df, "record_id", by="list_name") == {"orders": "o48"}
