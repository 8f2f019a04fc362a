"""Filter eligible orders and lines, and classify orders by type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions import rules
from dockclock.functions.filters import equals
from dockclock.functions.text import sql_in_list
from dockclock.operators.keyed import aggregate

# Order numbers are only unique within a branch, so orders need a composite key.
ORDER_KEY = ["branch_id", "order_id"]

_IS_ACTIVE = f"rstat NOT IN {rules.INACTIVE_STATES}"


def filter_active_sales(headers: DataFrame, branch: int | None = None) -> DataFrame:
    """Return active sales order headers, optionally restricted to one branch."""
    return headers.filter(f"otype = {rules.SALE_TYPE_CODE} AND {_IS_ACTIVE}").filter(
        equals("brnch", branch)
    )


def filter_valid_lines(lines: DataFrame, allow_null_flag: bool = True) -> DataFrame:
    """Return active order lines that are not exchanges.

    The SLA rules include lines with a null exchange flag. The fulfilment reports and the legacy
    production rules exclude them.
    """
    is_not_exchange = f"iexch NOT IN {sql_in_list(rules.EXCHANGE_FLAGS)}"
    if allow_null_flag:
        is_not_exchange = f"(iexch IS NULL OR {is_not_exchange})"
    return lines.filter(f"{_IS_ACTIVE} AND {is_not_exchange}")


def summarize_backorders(lines: DataFrame) -> DataFrame:
    """Aggregate lines into a backorder flag and total outstanding quantity per order."""
    return aggregate(
        lines,
        ["lbrnch AS branch_id", "lorder AS order_id"],
        "bool_or(boqty > 0) AS has_backorder",
        "sum(boqty) AS total_backorder_qty",
    )


def find_backordered_orders(lines: DataFrame) -> DataFrame:
    """Return only orders with a backorder. The line filter is pushed down to the scan."""
    return summarize_backorders(lines.filter("boqty > 0")).drop("total_backorder_qty")


def with_base_type(headers: DataFrame, routes: DataFrame) -> DataFrame:
    """Rename header keys to ``ORDER_KEY`` and add ``route_type`` and ``base_order_type``."""
    route_types = routes.selectExpr("branch AS brnch", "dlvrcd", "route_type")
    return headers.join(route_types, ["brnch", "dlvrcd"], "left").selectExpr(
        "brnch AS branch_id",
        "order_no AS order_id",
        "* EXCEPT (brnch, order_no)",
        f"{rules.order_type('cusno', 'route_type')} AS base_order_type",
    )


def classify_orders(
    headers: DataFrame, routes: DataFrame, backorders: DataFrame
) -> DataFrame:
    """Add ``order_type`` to each header. A backorder overrides the base type."""
    return (
        with_base_type(headers, routes)
        .join(backorders, ORDER_KEY, "left")
        .selectExpr(
            "* EXCEPT (has_backorder)",
            "coalesce(has_backorder, false) AS has_backorder",
            f"if(has_backorder, '{rules.BACKORDER}', base_order_type) AS order_type",
        )
    )


def classify_active_orders(
    headers: DataFrame, lines: DataFrame, routes: DataFrame
) -> DataFrame:
    """Classify SLA-eligible orders using the current rules."""
    return classify_orders(
        filter_active_sales(headers),
        routes,
        find_backordered_orders(filter_valid_lines(lines)),
    )


def classify_by_legacy_rules(
    headers: DataFrame, lines: DataFrame, routes: DataFrame
) -> DataFrame:
    """Classify all headers, active or not, using the legacy rules, which have no regular type."""
    orders = classify_orders(
        headers,
        routes,
        find_backordered_orders(filter_valid_lines(lines, allow_null_flag=False)),
    )
    return orders.withColumns(
        {
            name: F.expr(rules.map_order_type(name, rules.LEGACY_TYPE_NAMES))
            for name in ("base_order_type", "order_type")
        }
    )
