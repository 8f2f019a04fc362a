"""Summary metrics and time series for the web shop.

Multi-table metrics are computed with unions and aggregations, never with row-level joins.
"""

from pyspark.sql import DataFrame

from dockclock.functions.filters import matches_like
from dockclock.functions.numbers import cast_money, rounded_ratio, sum_money
from dockclock.functions.times import MINUTE, floor_time, utc_date
from dockclock.operators.keyed import aggregate, union_all

IS_COMPLETED = "status = 'completed'"
ORDER_DAY = f"{utc_date('order_date')} AS order_day"

# 2**15 HyperLogLog registers give a distinct count a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def compute_summary_stats(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row with table row counts, completed revenue and two unrounded averages."""
    completed_amount = f"if({IS_COMPLETED}, amount, NULL)"
    table_totals = union_all(
        customers.selectExpr("count(*) AS customer_count"),
        orders.selectExpr("count(*) AS order_count", "sum(total_amount) AS ordered"),
        items.selectExpr("count(*) AS item_count"),
        payments.selectExpr(
            "count(*) AS payment_count",
            f"sum({completed_amount}) AS paid",
            f"count({completed_amount}) AS paid_count",
        ),
    )
    count_columns = ("customer_count", "order_count", "item_count", "payment_count")
    return table_totals.selectExpr(
        *(f"sum({name}) AS {name}" for name in count_columns),
        f"{sum_money('paid')} AS total_revenue",
        "try_divide(double(sum(paid)), sum(paid_count)) AS avg_transaction",
        "coalesce(try_divide(double(sum(ordered)), sum(order_count)), 0) AS avg_order_value",
    )


def compute_breakdowns(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by order status, by payment status and by payment method."""
    categorised = union_all(
        orders.selectExpr(
            "'order_status' AS breakdown",
            "status AS category",
            "total_amount AS amount",
        ),
        payments.selectExpr(
            "amount", "status AS payment_status", "payment_method"
        ).unpivot(
            "amount", ["payment_status", "payment_method"], "breakdown", "category"
        ),
    )
    return aggregate(
        categorised,
        ["breakdown", "category"],
        "count(*) AS row_count",
        f"{sum_money('amount')} AS total_amount",
    )


def compute_kpis(
    orders: DataFrame, payments: DataFrame, status_pattern: str | None = None
) -> DataFrame:
    """Return one row: total orders, orders matching the pattern, completion rate and revenue."""
    table_totals = union_all(
        orders.withColumn("fits", matches_like("status", status_pattern)).selectExpr(
            "count(*) AS placed",
            "count_if(fits) AS fitting",
            f"count_if({IS_COMPLETED}) AS completed",
        ),
        payments.filter(IS_COMPLETED).selectExpr("sum(amount) AS paid"),
    )
    return table_totals.selectExpr(
        "sum(placed) AS total_orders",
        "sum(fitting) AS matching_orders",
        f"{rounded_ratio('100 * sum(completed)', 'sum(placed)', 5, 2)} AS completion_pct",
        f"{sum_money('paid')} AS completed_revenue",
    )


def count_daily_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per day and status."""
    return aggregate(orders, [ORDER_DAY, "status"], "count(*) AS order_count")


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Sum completed payments per day."""
    return aggregate(
        payments.filter(IS_COMPLETED),
        [f"{utc_date('transaction_date')} AS payment_day"],
        f"{sum_money('amount')} AS revenue",
    )


def daily_order_value(orders: DataFrame) -> DataFrame:
    """Return the daily order count and average order value, rounded once to cents."""
    return aggregate(
        orders,
        [ORDER_DAY],
        "count(*) AS order_count",
        f"{rounded_ratio('sum(total_amount)', 'count(*)', 18, 2)} AS avg_order_value",
    )


def count_daily_orders_and_payments(
    orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count orders and payments for each day that has either."""
    records = union_all(
        orders.selectExpr("order_date AS time", "true AS is_order"),
        payments.selectExpr("transaction_date AS time", "false AS is_order"),
    )
    return aggregate(
        records,
        [f"{utc_date('time')} AS calendar_day"],
        "count_if(is_order) AS order_count",
        "count_if(NOT is_order) AS payment_count",
    )


def minute_activity(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate orders, completed payments and revenue for each minute with activity."""
    records = union_all(
        orders.selectExpr("order_date AS time"),
        payments.filter(IS_COMPLETED).selectExpr("transaction_date AS time", "amount"),
    )
    return aggregate(
        records,
        [f"{floor_time('time', MINUTE)} AS minute_start"],
        "count_if(amount IS NULL) AS order_count",
        "count(amount) AS payment_count",
        f"{sum_money('amount')} AS revenue",
    )


def count_distinct_customers(orders: DataFrame) -> DataFrame:
    """Count orders and approximate distinct customers per day, per month and overall.

    Orders are scanned once to build daily HyperLogLog sketches, which are merged for longer periods.
    """
    daily_sketches = aggregate(
        orders,
        [ORDER_DAY],
        "count(*) AS order_count",
        f"hll_sketch_agg(xxhash64(customer_id), {_HLL_LG_CONFIG_K}) AS customers",
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        """explode(map('day', string(order_day), 'month', left(string(order_day), 7), 'all', 'all'))
            AS (grain, period_label)""",
    )
    return aggregate(
        period_sketches,
        ["grain", "period_label"],
        "sum(order_count) AS order_count",
        "hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers",
    )


def reconcile_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order's total with its items and completed payments in a single shuffle."""
    entries = union_all(
        orders.select("order_id", "order_date", "total_amount"),
        items.selectExpr("order_id", "price * quantity AS item_total"),
        payments.selectExpr("order_id", f"if({IS_COMPLETED}, amount, NULL) AS paid"),
    )
    return aggregate(
        entries,
        ["order_id"],
        "max_by(total_amount, order_date) AS order_total",
        "CAST(coalesce(sum(item_total), 0) AS DECIMAL(31, 2)) AS items_total",
        "sum(paid) AS paid",
    ).selectExpr(
        "* EXCEPT (paid)",
        f"{cast_money('coalesce(paid, 0)')} AS paid_total",
        """CASE WHEN order_total IS NULL THEN 'no_order'
            WHEN paid IS NULL THEN 'unpaid'
            WHEN paid < order_total THEN 'underpaid'
            WHEN paid > order_total THEN 'overpaid'
            ELSE 'paid' END AS finding""",
        "coalesce(items_total = order_total, false) AS items_match",
    )
