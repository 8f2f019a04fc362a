"""Payment delays in whole hours between each order and each payment with the same order ID.

An ID normally has one or two order rows and is handled with a join. A placeholder ID can have
millions of orders and payments, so its delays are summed exactly without materializing the pairs.
"""

from pyspark.sql import DataFrame

from dockclock.functions.times import HOUR
from dockclock.operators.commerce import IS_COMPLETED, ORDER_DAY
from dockclock.operators.keyed import aggregate, broadcast_if_small, union_all
from dockclock.operators.ordered import with_running_total
from dockclock.operators.skew import join_salted
from dockclock.session import checkpoint_frame

# An ID with at least this many order rows is a hot key. Below that, join fan-out is acceptable.
HOT_KEY_THRESHOLD = 16

_HOUR_MICROS = HOUR * 1_000_000


def compute_payment_delays(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join payments to their orders and add ``delay_hours``, truncated toward zero."""
    elapsed_micros = "unix_micros(transaction_date) - unix_micros(order_date)"
    joined = join_salted(
        orders.select("order_id", "order_date"),
        payments.select("order_id", "payment_id", "transaction_date"),
        ["order_id"],
    )
    return joined.selectExpr(
        "*", f"({elapsed_micros}) DIV {_HOUR_MICROS} AS delay_hours"
    )


def _with_hour_and_offset(df: DataFrame, ts_col: str) -> DataFrame:
    """Split a timestamp into its epoch ``hour`` and the microsecond offset ``past`` that hour."""
    return df.selectExpr(
        "order_id",
        ts_col,
        f"unix_micros({ts_col}) AS micros",
        f"pmod(micros, {_HOUR_MICROS}) AS past",
        f"(micros - past) DIV {_HOUR_MICROS} AS hour",
    )


def _preaggregate_delays(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return partial aggregates whose ``pairs`` and ``delay_hours`` sum to each order's totals.

    A delay is the difference in epoch hours, minus one if the payment's offset within its hour is
    smaller than the order's. If the delay is negative and not a whole number of hours, truncating
    toward zero adds one. Each order therefore needs three counts of preceding payments, each
    computed as a running total.
    """
    orders = _with_hour_and_offset(orders, "order_date")
    payments = _with_hour_and_offset(payments, "transaction_date")
    payment_totals = aggregate(
        payments, ["order_id"], "count(*) AS pairs", "sum(hour) AS hours"
    )
    hour_diffs = join_salted(orders, payment_totals, ["order_id"]).selectExpr(
        "order_date", "pairs", "hours - pairs * hour AS delay_hours"
    )
    stacked = union_all(orders, payments).selectExpr(
        "order_id",
        "order_date",
        "int(order_date IS NULL) AS is_payment",
        """stack(3,
            'earlier in its hour', NULL, past, -1,
            'earlier', NULL, micros, 1,
            'whole hours earlier', past, micros, -1) AS (kind, among, place, sign)""",
    )
    group_cols = ["order_id", "kind", "among"]
    order_by = ["place", "is_payment"]
    corrections = with_running_total(
        stacked, group_cols, order_by, "sign * is_payment", "delay_hours"
    )
    return union_all(hour_diffs, corrections.filter("is_payment = 0"))


def compute_daily_payment_delay(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the average hours from order to completed payment, per order day."""
    payments, partials = payments.filter(IS_COMPLETED), []
    key_counts = orders.groupBy("order_id").count()
    hot_keys = key_counts.filter(f"count >= {HOT_KEY_THRESHOLD}").select("order_id")
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(checkpoint_frame(hot_keys))
        hot_inputs = (
            df.join(hot_keys, "order_id", "left_semi") for df in (orders, payments)
        )
        partials.append(_preaggregate_delays(*hot_inputs))
        orders = orders.join(hot_keys, "order_id", "left_anti")
    partials.append(
        compute_payment_delays(orders, payments).selectExpr("*", "1L AS pairs")
    )
    return aggregate(
        union_all(*partials),
        [ORDER_DAY],
        "sum(pairs) AS pair_count",
        "try_divide(sum(double(delay_hours)), sum(pairs)) AS avg_delay_hours",
    ).filter("pair_count > 0")
