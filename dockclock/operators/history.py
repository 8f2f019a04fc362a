"""Status history, SLA events and dashboard panels derived from completed stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.filters import ALL_TIME, TimeRange
from dockclock.functions.numbers import PERCENTILE_ACCURACY, divide_half_up
from dockclock.functions.rules import history_status, severity_rank
from dockclock.functions.times import FIVE_MINUTES, MINUTE, floor_time, seconds_between
from dockclock.operators.breaches import BREACH_STAGES
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.ordered import with_row_number, get_top_n_per_group
from dockclock.operators.targets import (
    PACKING,
    PICK,
    SHIPPING,
    STAGING,
    Stage,
    explode_stages,
)
from dockclock.session import checkpoint_frame

# The status history measures 'staged' and 'shipped' from the order's creation.
HISTORY_STAGES = (
    PICK.called("picked"),
    Stage("staged", "order_created_ts", "stage_complete_ts", "stage_sla_minutes"),
    STAGING,
    PACKING.called("packed"),
    Stage("shipped", "order_created_ts", "ship_ts", "ship_sla_minutes"),
)
WORK_STEPS = (
    PICK.called("Picking"),
    STAGING.called("Staging"),
    PACKING.called("Packing"),
    SHIPPING.called("Shipping"),
)


def get_finished_stages(evaluation: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return one row per order and completed stage, with its duration and SLA result."""
    duration_expr = seconds_between("start_ts", "end_ts")
    return (
        explode_stages(evaluation, stages)
        .filter("end_ts IS NOT NULL")
        .selectExpr(
            "*",
            f"{duration_expr} AS duration_seconds",
            "target AS sla_target_minutes",
            f"{duration_expr} <= {MINUTE}L * target AS sla_met",
        )
    )


def build_status_history(evaluation: DataFrame) -> DataFrame:
    """Build up to five history rows per order, timestamped when each status was entered."""
    return get_finished_stages(evaluation, HISTORY_STAGES).selectExpr(
        *ORDER_KEY,
        "stage",
        "order_type",
        "end_ts AS entered_date",
        "duration_seconds",
        "sla_target_minutes",
        "sla_met",
        f"{history_status('duration_seconds', 'target')} AS sla_status",
        f"target - {divide_half_up('duration_seconds', str(MINUTE))} AS time_remaining",
    )


def work_step_history(evaluation: DataFrame) -> DataFrame:
    """Return up to four rows per order, one for each completed warehouse work step."""
    return get_finished_stages(evaluation, WORK_STEPS).selectExpr(
        *ORDER_KEY,
        "stage",
        "order_type",
        "start_ts AS entered_date",
        "end_ts AS completed_date",
        "duration_seconds",
        "sla_target_minutes",
        "sla_met",
    )


def build_sla_events(work_steps: DataFrame) -> DataFrame:
    """Build one event per completed work step, with its completion time and an SLA breach flag."""
    return work_steps.selectExpr(
        *ORDER_KEY,
        "stage",
        "entered_date",
        "completed_date AS detected_date",
        "duration_seconds",
        "sla_target_minutes",
        "sla_met",
        "NOT sla_met AS breach",
    )


def compute_status_trend(history: DataFrame, period: TimeRange = ALL_TIME) -> DataFrame:
    """Count history rows per stage, status and five-minute bucket starting within ``period``."""
    bucketed = history.selectExpr(
        "*", f"{floor_time('entered_date', FIVE_MINUTES)} AS bucket"
    )
    return aggregate(
        bucketed.filter(period.contains("bucket")),
        ["stage", "bucket", "sla_status"],
        "count(*) AS order_count",
    )


def summarize_statuses(history: DataFrame) -> DataFrame:
    """Count history rows per stage, order type and SLA status."""
    return aggregate(
        history, ["stage", "order_type", "sla_status"], "count(*) AS order_count"
    )


def build_summary_and_detail(
    history: DataFrame, detail_period: TimeRange = ALL_TIME
) -> DataFrame:
    """Build a numbered list per stage: summary rows, then detail rows, by type and severity."""
    detail_cols = ["stage", "order_type", "sla_status", *ORDER_KEY, "time_remaining"]
    # Checkpoint to avoid recomputing for the summaries, details and range-partition sampling.
    base_df = checkpoint_frame(
        history.selectExpr(
            *detail_cols, f"{detail_period.contains('entered_date')} AS listed"
        )
    )
    summaries = summarize_statuses(base_df).selectExpr("*", "'SUMMARY' AS row_type")
    details = base_df.filter("listed").selectExpr(*detail_cols, "'DETAIL' AS row_type")
    order_by = [
        F.expr("row_type = 'DETAIL'"),
        "order_type",
        F.expr(severity_rank("sla_status")),
        "time_remaining",
        *ORDER_KEY,
    ]
    return with_row_number(
        union_all(summaries, details), ["stage"], order_by
    ).selectExpr(
        "stage",
        "row_no",
        "row_type",
        "order_type",
        "sla_status",
        "order_count",
        *ORDER_KEY,
        "time_remaining",
    )


def get_latest_per_status(history: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` history rows for each stage and SLA status."""
    latest = get_top_n_per_group(
        history, ["stage", "sla_status"], [F.desc("entered_date"), *ORDER_KEY], limit
    )
    return latest.selectExpr(
        "stage",
        "sla_status",
        "row_no",
        *ORDER_KEY,
        "order_type",
        "time_remaining",
        "duration_seconds",
        "entered_date",
    )


def compute_duration_percentiles(evaluation: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 durations per order type and stage using mergeable sketches.

    Negative durations are caused by clock errors and are excluded.
    """
    percentiles = "array(0.5, 0.9, 0.99)"
    return aggregate(
        get_finished_stages(evaluation, BREACH_STAGES).filter("duration_seconds >= 0"),
        ["order_type", "stage"],
        "count(*) AS duration_count",
        "max(duration_seconds) AS max_seconds",
        f"percentile_approx(duration_seconds, {percentiles}, {PERCENTILE_ACCURACY}) AS p",
    ).selectExpr(
        "* EXCEPT (p)",
        "p[0] AS p50_seconds",
        "p[1] AS p90_seconds",
        "p[2] AS p99_seconds",
    )
