"""Web shop dashboard and lookup queries. Dates are in UTC and string comparisons are exact."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import LAST_SIX_MONTHS, SNAPSHOT_TIME
from dockclock.functions.filters import ALL_TIME, TimeRange, equals, matches_like
from dockclock.functions.numbers import sum_money
from dockclock.functions.times import utc_date
from dockclock.operators import commerce, customers
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.ordered import with_row_number
from dockclock.operators.payment_delays import compute_daily_payment_delay
from dockclock.plans.sla.orders import load_order_records
from dockclock.session import run_concurrently
from dockclock.sources.partitions import by_day
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

ORDERS_BY_DAY = Table("shop_orders", partitioning=by_day("order_date"))
PAYMENTS_BY_DAY = Table("shop_payments", partitioning=by_day("transaction_date"))

# Matches the two statuses of an order in progress, 'pending' and 'processing'.
IN_PROGRESS_PATTERN = "p%ing"


def _read_orders(tables: Tables, period: TimeRange) -> DataFrame:
    return tables.during("shop_orders", "order_date", period)


def _read_payments(tables: Tables, period: TimeRange) -> DataFrame:
    return tables.during("shop_payments", "transaction_date", period)


def commerce_statistics(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute record counts, completed revenue, and average payment and order values."""
    tables = Tables(spark, data_dir)
    return commerce.compute_summary_stats(
        tables["shop_customers"],
        tables["shop_orders"],
        tables["shop_order_items"],
        tables["shop_payments"],
    )


def commerce_breakdowns(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Group orders by status, and payments by status and by method, for dashboard pie charts."""
    tables = Tables(spark, data_dir)
    return commerce.compute_breakdowns(
        _read_orders(tables, period), _read_payments(tables, period)
    )


def order_kpis(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = LAST_SIX_MONTHS,
    status_pattern: str | None = IN_PROGRESS_PATTERN,
) -> DataFrame:
    """Compute a period's KPIs: total orders, matching orders, completion rate and revenue."""
    tables = Tables(spark, data_dir)
    return commerce.compute_kpis(
        _read_orders(tables, period), _read_payments(tables, period), status_pattern
    )


def orders_by_day_status(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = ALL_TIME,
    status_pattern: str | None = None,
) -> DataFrame:
    """Count orders by day and status."""
    orders = _read_orders(Tables(spark, data_dir), period)
    return commerce.count_daily_orders_by_status(
        orders.filter(matches_like("status", status_pattern))
    )


def daily_revenue(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute daily revenue from completed payments."""
    return commerce.daily_revenue(_read_payments(Tables(spark, data_dir), period))


def daily_order_value(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the average order value per day."""
    return commerce.daily_order_value(_read_orders(Tables(spark, data_dir), period))


def daily_orders_vs_payments(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Count orders and payments per day, to show whether payments lag behind orders."""
    tables = Tables(spark, data_dir)
    return commerce.count_daily_orders_and_payments(
        _read_orders(tables, period), _read_payments(tables, period)
    )


def payment_delay_by_day(
    spark: SparkSession, data_dir: Dirs, payment_period: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the order-to-payment delay in hours, grouped by order date."""
    tables = Tables(spark, data_dir)
    return compute_daily_payment_delay(
        tables["shop_orders"], _read_payments(tables, payment_period)
    )


def last_hour_by_minute(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    minutes: int = 60,
) -> DataFrame:
    """Aggregate recent orders and completed revenue per minute, including rows after ``clock``."""
    tables = Tables(spark, data_dir)
    period = TimeRange(start=clock - timedelta(minutes=minutes))
    activity = commerce.minute_activity(
        _read_orders(tables, period), _read_payments(tables, period)
    )
    return activity.drop("payment_count")


def distinct_customers_approx(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Estimate the number of distinct customers who ordered per day, per month and overall."""
    return commerce.count_distinct_customers(Tables(spark, data_dir)["shop_orders"])


def dashboard_filter_values(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Return the distinct values of each dashboard drop-down filter, numbered in display order."""
    tables = Tables(spark, data_dir)
    sources = (
        tables["shop_orders"].selectExpr(
            "status AS order_status", "customer_id AS customer"
        ),
        tables["shop_payments"].selectExpr("status AS payment_status"),
        load_order_records(tables).select("order_type", "current_status"),
    )
    values = union_all(
        *(df.unpivot([], df.columns, "filter_name", "filter_value") for df in sources)
    )
    return with_row_number(values.distinct(), ["filter_name"], ["filter_value"])


def top_customers_by_payments(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = ALL_TIME, count: int = 10
) -> DataFrame:
    """Return the customer names with the highest payment totals."""
    tables = Tables(spark, data_dir)
    return customers.get_top_paying_names(
        tables["shop_customers"], _read_payments(tables, period), count
    )


def customer_spend(spark: SparkSession, data_dir: Dirs, top: int = 10) -> DataFrame:
    """Aggregate order count and spend per customer, and flag the top spenders."""
    tables = Tables(spark, data_dir)
    return customers.aggregate_customer_spend(
        tables["shop_customers"], tables["shop_orders"], top
    )


def top_order_places(
    spark: SparkSession, data_dir: Dirs, count: int = 10, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the top countries and cities by order count."""
    tables = Tables(spark, data_dir)
    return customers.get_top_locations(
        tables["shop_customers"], _read_orders(tables, period), count
    )


def country_ranking(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = LAST_SIX_MONTHS
) -> DataFrame:
    """Aggregate a period's orders, completed orders and revenue per country, most active first."""
    tables = Tables(spark, data_dir)
    return customers.aggregate_by_country(
        tables["shop_customers"],
        _read_orders(tables, period),
        _read_payments(tables, period),
    )


def recent_records(
    spark: SparkSession, data_dir: Dirs, record_count: int = 20, customer_count: int = 5
) -> DataFrame:
    """Return the latest orders and payments (cards masked), and the newest and oldest customers."""
    tables = Tables(spark, data_dir)
    return customers.get_recent_records(
        tables["shop_customers"],
        tables["shop_orders"],
        tables["shop_payments"],
        record_count,
        customer_count,
    )


def order_item_details(
    spark: SparkSession, data_dir: Dirs, order_id: str | None = None
) -> DataFrame:
    """Return the line items of one or all orders, with the customer name and line total."""
    tables = Tables(spark, data_dir)
    orders = tables["shop_orders"].filter(equals("order_id", order_id))
    return customers.build_item_details(
        tables["shop_customers"], orders, tables["shop_order_items"]
    )


def customer_order_history(
    spark: SparkSession, data_dir: Dirs, customer_id: str | None = None
) -> DataFrame:
    """Return contact details and orders, newest first, for one or all customers.

    Raises ``LookupError`` if the requested customer does not exist.
    """
    tables = Tables(spark, data_dir)
    customer_filter = equals("customer_id", customer_id)
    selected_customers = tables["shop_customers"].filter(customer_filter)
    if customer_id is not None and selected_customers.isEmpty():
        raise LookupError(f"there is no customer {customer_id!r}")
    return customers.build_order_history(
        selected_customers, tables["shop_orders"].filter(customer_filter)
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Reconcile each order's total against its items and payments.

    Orders and payments are written by independent consumers, so this is the only consistency check.
    """
    tables = Tables(spark, data_dir)
    return commerce.reconcile_orders(
        tables["shop_orders"], tables["shop_order_items"], tables["shop_payments"]
    )


def commerce_day_store(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Write orders and payments partitioned by day, and return daily totals for validation."""
    tables = Tables(spark, data_dir)
    with Store(spark, out_dir).commit() as commit:
        run_concurrently(
            spark,
            partial(commit.replace, ORDERS_BY_DAY, tables["shop_orders"]),
            partial(commit.replace, PAYMENTS_BY_DAY, tables["shop_payments"]),
        )
    written_df = union_all(
        commit.read(ORDERS_BY_DAY).selectExpr(
            "'orders' AS table_name", "order_date AS time", "total_amount AS amount"
        ),
        commit.read(PAYMENTS_BY_DAY).selectExpr(
            "'payments' AS table_name", "transaction_date AS time", "amount"
        ),
    )
    return aggregate(
        written_df,
        ["table_name", f"{utc_date('time')} AS stored_day"],
        "count(*) AS row_count",
        f"{sum_money('amount')} AS total_amount",
        "min(time) AS first_ts",
        "max(time) AS last_ts",
    )
