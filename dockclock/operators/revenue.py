"""Cumulative revenue snapshots per customer and the reports derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.numbers import cast_money, sum_money
from dockclock.functions.times import DAY, floor_time
from dockclock.operators.commerce import IS_COMPLETED
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.ordered import with_running_total_by_period, get_top_n
from dockclock.operators.skew import build_hot_key_condition

SNAPSHOT_COLUMNS = ["customer_id", "snapshot_ts", "total_revenue"]

_SUM_OF_TOTALS = "CAST(sum(total_revenue) AS DECIMAL(38, 2))"


def revenue_snapshots(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order timestamp, with the cumulative ``total_revenue``.

    The total includes the orders at that timestamp. Hot keys are bucketed by day to mitigate skew.
    """
    day_bucket = f"if({build_hot_key_condition(orders, ['customer_id'])}, {floor_time('order_date', DAY)}, NULL) AS day"
    amounts = aggregate(
        orders,
        ["customer_id", day_bucket, "order_date AS snapshot_ts"],
        f"{sum_money('total_amount')} AS amount",
    )
    running_totals = with_running_total_by_period(
        amounts, ["customer_id"], F.col("day"), ["snapshot_ts"], "amount", "running"
    )
    return running_totals.selectExpr(
        "customer_id", "snapshot_ts", f"{cast_money('running')} AS total_revenue"
    )


def summary(snapshots: DataFrame) -> DataFrame:
    """Summarize all snapshots in one row: customer and snapshot counts, time range and totals."""
    return snapshots.selectExpr(
        "count(DISTINCT customer_id) AS unique_customers",
        "count(*) AS total_records",
        "min(snapshot_ts) AS earliest_revenue",
        "max(snapshot_ts) AS latest_revenue",
        "max(total_revenue) AS max_revenue",
        f"{_SUM_OF_TOTALS} AS total_revenue_sum",
    )


def get_top_customers(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` customers by peak cumulative revenue.

    Because of refunds, the peak may precede the latest snapshot.
    """
    customer_stats = aggregate(
        snapshots,
        ["customer_id"],
        "max(total_revenue) AS max_revenue",
        "min(total_revenue) AS min_revenue",
        "count(*) AS record_count",
        "min(snapshot_ts) AS first_order",
        "max(snapshot_ts) AS last_order",
    )
    top_customers = get_top_n(
        customer_stats, [F.desc("max_revenue"), "customer_id"], limit
    )
    return top_customers.selectExpr("row_no", "* EXCEPT (row_no)")


def get_latest_snapshots(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` snapshots across all customers."""
    latest = get_top_n(snapshots, [F.desc("snapshot_ts"), "customer_id"], limit)
    return latest.select("row_no", *SNAPSHOT_COLUMNS)


def build_time_series(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate snapshot revenue, order count and completed revenue per timestamp and per day."""
    order_amounts = orders.selectExpr(
        "order_date AS snapshot_ts", "status", "total_amount"
    )
    periods = union_all(snapshots, order_amounts).selectExpr(
        "*",
        f"""inline(array(
            struct('instant' AS grain, snapshot_ts AS period_start),
            struct('day' AS grain, {floor_time('snapshot_ts', DAY)} AS period_start)))""",
    )
    return aggregate(
        periods,
        ["grain", "period_start"],
        f"{_SUM_OF_TOTALS} AS snapshot_revenue",
        "count(total_amount) AS order_count",
        f"{sum_money(f'if({IS_COMPLETED}, total_amount, NULL)')} AS completed_revenue",
    )
