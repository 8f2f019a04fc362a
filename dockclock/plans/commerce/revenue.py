"""Backfill of the customer revenue history from stored orders, and its dashboard queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import LAST_SIX_MONTHS
from dockclock.functions.filters import ALL_TIME, TimeRange
from dockclock.operators import revenue
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_month
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

logger = logging.getLogger(__name__)

CUSTOMER_REVENUE = Table("customer_revenue", partitioning=by_month("snapshot_ts"))


def _build_snapshots(
    spark: SparkSession, data_dir: Dirs, period: TimeRange
) -> DataFrame:
    """Return a period's snapshots. Totals include earlier orders; later orders are not read."""
    tables = Tables(spark, data_dir)
    cumulative_period = TimeRange(end=period.end)

    def compute_snapshots() -> DataFrame:
        return revenue.revenue_snapshots(
            tables.during("shop_orders", "order_date", cumulative_period)
        )

    return tables.written_or(CUSTOMER_REVENUE, compute_snapshots, period)


def revenue_backfill(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue history with every customer's running total at each order time."""
    orders = Tables(spark, data_dir)["shop_orders"]
    history = Store(spark, out_dir).replace(
        CUSTOMER_REVENUE, revenue.revenue_snapshots(orders)
    )
    counts_df = history.selectExpr("count(DISTINCT customer_id)", "count(*)")
    order_count, history_counts = run_concurrently(spark, orders.count, counts_df.first)
    logger.info(
        "%d orders read, %d customers found, %d snapshots written",
        order_count,
        *history_counts
    )
    return history


def revenue_summary(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Summarize the revenue history: customer and snapshot counts, time range and totals."""
    return revenue.summary(_build_snapshots(spark, data_dir, period))


def top_revenue_customers(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = LAST_SIX_MONTHS,
    count: int = 50,
) -> DataFrame:
    """Return the customers with the highest cumulative revenue in a period."""
    return revenue.get_top_customers(_build_snapshots(spark, data_dir, period), count)


def revenue_over_time(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Build time series of snapshots, orders and completed revenue, per timestamp and per day."""
    orders = Tables(spark, data_dir).during("shop_orders", "order_date", period)
    return revenue.build_time_series(_build_snapshots(spark, data_dir, period), orders)


def recent_revenue_snapshots(
    spark: SparkSession, data_dir: Dirs, count: int = 100
) -> DataFrame:
    """Return the latest revenue snapshots as a quick freshness check."""
    return revenue.get_latest_snapshots(
        _build_snapshots(spark, data_dir, ALL_TIME), count
    )
