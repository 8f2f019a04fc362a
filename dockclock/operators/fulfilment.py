"""Fulfilment reports that compare warehouse orders with the company's standard SLA targets.

Unlike the service-level rules, these use the latest event for each milestone. Events must also
match the header's order date, which excludes those of an earlier order with the same number.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions import rules
from dockclock.functions.text import sql_in_list
from dockclock.functions.times import (
    MINUTE,
    parse_date_int,
    header_date,
    timestamp_literal,
    add_seconds,
    format_utc,
)
from dockclock.operators.classification import (
    ORDER_KEY,
    summarize_backorders,
    filter_active_sales,
    filter_valid_lines,
    with_base_type,
)
from dockclock.operators.keyed import aggregate, broadcast_if_small, get_latest_per_key
from dockclock.operators.milestones import LOG_ORDER_KEY, HAS_ORDER_KEY, with_event_time

REPORT_KEY = ("location", "order_number")
PROGRESS_KEY = (*ORDER_KEY, "olodat")
ALL_TARGET_COLUMNS = ["pick_sla", "stage_sla", "stage_cmp_sla", "pack_sla", "ship_sla"]
MAIN_TARGET_COLUMNS = ["pick_sla", "stage_sla", "pack_sla", "ship_sla"]

# Maps report timestamp columns to milestones. Packing and invoicing have no events of their own.
METRIC_MILESTONES = {
    "order_dt": rules.CREATED,
    "pick_strt_dt": rules.PICK_START,
    "pick_cmp_dt": rules.PICK_COMPLETE,
    "stage_strt_dt": rules.STAGE_START,
    "stage_cmp_dt": rules.STAGE_COMPLETE,
    "ship_dt": rules.SHIP,
}
REPORT_MILESTONES = {
    name: m for name, m in METRIC_MILESTONES.items() if m != rules.SHIP
} | {
    "pack_strt_dt": rules.STAGE_COMPLETE,
    "pack_cmp_dt": rules.STAGE_COMPLETE,
    "ship_dt": rules.SHIP,
    "invoice_dt": rules.SHIP,
}

_LEADING_COLUMNS = ["branch_id AS location", "order_id AS order_number", "order_type"]
_WORK_STEPS = dict(enumerate(rules.MILESTONES[1:], start=1))
_NO_STATUS = " "


class PickFilter(NamedTuple):
    """The branch join column and predicate for picks showing an order reached the warehouse."""

    branch_column: str
    condition: str


OWN_WAREHOUSE = PickFilter("obr", "oco = 1 AND owhse = obr")
ANY_WAREHOUSE = PickFilter("obr", "oco = 1")
ANY_COMPANY = PickFilter("owhse", "true")


def get_warehouse_orders(
    headers: DataFrame,
    lines: DataFrame,
    picks: DataFrame,
    routes: DataFrame,
    pick_filter: PickFilter = OWN_WAREHOUSE,
    branch: int | None = None,
) -> DataFrame:
    """Return active sales with a valid line and a pick, adding report type and standard targets.

    Lines and picks are reduced to one row per order first, so the joins never fan out.
    """
    picked_orders = (
        picks.filter(pick_filter.condition)
        .selectExpr(f"{pick_filter.branch_column} AS branch_id", "ono AS order_id")
        .distinct()
    )
    return (
        with_base_type(filter_active_sales(headers, branch), routes)
        .join(
            summarize_backorders(filter_valid_lines(lines, allow_null_flag=False)),
            ORDER_KEY,
        )
        .join(picked_orders, ORDER_KEY)
        .selectExpr(
            "* EXCEPT (has_backorder)",
            "coalesce(has_backorder, false) AS has_backorder",
            f"{rules.map_order_type('base_order_type', rules.REPORT_TYPE_NAMES)} AS order_type",
            *(
                f"{rules.standard_minutes('base_order_type', step)} AS {name}"
                for step, name in zip(
                    rules.SlaTargets._fields, ALL_TARGET_COLUMNS, strict=True
                )
            ),
        )
    )


def _status_with_backorder_expr(default_status: str) -> str:
    return f"if(has_backorder, '{rules.BACKORDER}', '{default_status}')"


def _aggregate_progress(event_log: DataFrame, time_column: str) -> DataFrame:
    """Return latest milestone times, first pick start and furthest step per order and order date."""
    event_codes = sql_in_list(
        code for milestone in rules.MILESTONES for code in milestone.codes
    )
    step_cases = " ".join(
        f"WHEN {m.is_event} THEN {step}" for step, m in _WORK_STEPS.items()
    )
    return aggregate(
        event_log.filter(f"{HAS_ORDER_KEY} AND oltran IN {event_codes}"),
        [*LOG_ORDER_KEY, "olodat"],
        *(
            f"max(if({m.is_event}, {time_column}, NULL)) AS {m.column}"
            for m in rules.MILESTONES
        ),
        f"min(if({rules.PICK_START.is_event}, {time_column}, NULL)) AS first_pick_start",
        f"max(if(oltdat IS NOT NULL, CASE {step_cases} END, NULL)) AS furthest_step",
    )


def event_progress(event_log: DataFrame) -> DataFrame:
    """Aggregate the event log to one row of report progress per order and order date."""
    return _aggregate_progress(with_event_time(event_log), "event_ts").drop(
        "first_pick_start"
    )


def combine_progress(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`event_progress` aggregates into the result for the whole event log."""
    max_exprs = (
        f"max({name}) AS {name}" for name in parts.columns if name not in PROGRESS_KEY
    )
    return aggregate(parts, PROGRESS_KEY, *max_exprs)


def _with_progress(orders: DataFrame, progress: DataFrame) -> DataFrame:
    """Left-join progress on the order key and the header's order date, and derive ``status``."""
    order_date = parse_date_int(f"CAST({header_date('fdate')} AS STRING)")
    status_cases = " ".join(
        f"WHEN {step} THEN '{m.status}'" for step, m in _WORK_STEPS.items()
    )
    status_expr = f"CASE furthest_step {status_cases} ELSE {_status_with_backorder_expr(_NO_STATUS)} END"
    return (
        orders.withColumn("olodat", F.expr(order_date))
        .join(progress, [*ORDER_KEY, "olodat"], "left")
        .withColumn("status", F.expr(status_expr))
    )


def build_target_rows(orders: DataFrame) -> DataFrame:
    """Project the output of :func:`get_warehouse_orders` to the report schema."""
    return orders.selectExpr(*_LEADING_COLUMNS, "has_backorder", *ALL_TARGET_COLUMNS)


def build_report_rows(
    orders: DataFrame, progress: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each order's status and formatted milestone times from :func:`event_progress`."""
    timestamp_exprs = (
        f"{format_utc(m.column)} AS {name}" for name, m in REPORT_MILESTONES.items()
    )
    order_progress = _with_progress(orders, progress)
    return order_progress.selectExpr(
        *_LEADING_COLUMNS,
        "status",
        *timestamp_exprs,
        *ALL_TARGET_COLUMNS,
        *extra_columns,
    )


def _with_carrier(headers: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier`` and ``service`` from the latest message for each trimmed carrier code."""
    trimmed_carriers = carriers.selectExpr(
        "trim(ship_meth) AS code",
        *(f"nullif(trim({name}), '') AS {name}" for name in ("carrier", "service")),
        "struct(kafka_offset, kafka_partition) AS position",
    )
    latest_carriers = broadcast_if_small(
        get_latest_per_key(trimmed_carriers, ["code"], "position").drop("position")
    )
    return headers.join(latest_carriers, F.expr("trim(dlvrcd) = code"), "left").drop(
        "code"
    )


def build_feed_report_rows(
    headers: DataFrame,
    lines: DataFrame,
    picks: DataFrame,
    progress: DataFrame,
    routes: DataFrame,
    carriers: DataFrame,
    branch: int | None = None,
) -> DataFrame:
    """Run :func:`build_report_rows` with the routes and carriers from the ERP feeds.

    An order's delivery code may match several routes. In that case, the order type and each target
    independently take their maximum across those routes.
    """
    route_types = routes.selectExpr(
        "branch", "ship_meth AS dlvrcd", "rte_type AS route_type"
    ).distinct()
    orders = get_warehouse_orders(
        _with_carrier(headers, carriers),
        lines,
        picks,
        broadcast_if_small(route_types),
        branch=branch,
    )
    group_columns = [*ORDER_KEY, "fdate", "has_backorder", "carrier", "service"]
    max_exprs = (
        f"max({name}) AS {name}" for name in ("order_type", *ALL_TARGET_COLUMNS)
    )
    return build_report_rows(
        aggregate(orders, group_columns, *max_exprs), progress, "carrier", "service"
    )


def build_metric_rows(orders: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return each order's milestones by ingestion time, pick SLA breach flag and Kafka offset.

    At least one pick breached the SLA if and only if the latest completion is past the deadline for
    the earliest start.
    """
    pick_deadline = add_seconds("first_pick_start", f"{MINUTE}L * pick_sla")
    return _with_progress(
        orders, _aggregate_progress(event_log, "received_at")
    ).selectExpr(
        *_LEADING_COLUMNS,
        "status",
        *(
            f"{milestone.column} AS {name}"
            for name, milestone in METRIC_MILESTONES.items()
        ),
        *MAIN_TARGET_COLUMNS,
        f"coalesce(pick_complete_ts > {pick_deadline}, false) AS pick_sla_breached",
        "kafka_offset AS latest_offset",
        "received_at AS last_updated",
    )


def build_model_rows(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Build incremental model rows, with ``last_updated`` set to ``run_time``. Needs no events."""
    return orders.selectExpr(
        *_LEADING_COLUMNS,
        f"{_status_with_backorder_expr('Processing')} AS status",
        "received_at AS order_dt",
        *MAIN_TARGET_COLUMNS,
        "kafka_offset",
        f"{timestamp_literal(run_time)} AS last_updated",
    )


def build_current_rows(orders: DataFrame) -> DataFrame:
    """Build change-driven table rows, using only columns derived from headers, lines and picks."""
    return orders.selectExpr(
        *_LEADING_COLUMNS,
        f"{_status_with_backorder_expr(_NO_STATUS)} AS status",
        *MAIN_TARGET_COLUMNS,
    )
