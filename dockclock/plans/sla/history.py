"""History tables for completed stages, and the workflow dashboard queries built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import LAST_30_DAYS, LAST_SIX_HOURS
from dockclock.functions.filters import ALL_TIME, TimeRange, is_one_of, matches_regex
from dockclock.operators import history
from dockclock.operators.keyed import aggregate
from dockclock.plans.sla.orders import load_evaluated_orders
from dockclock.sources.partitions import by_day
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

STATUS_HISTORY = Table("order_status_history", partitioning=by_day("entered_date"))
WORK_STEP_HISTORY = Table("work_step_history")
SLA_EVENTS = Table("sla_events")
TREND_PERIOD = LAST_30_DAYS.without_end()


def _load_history(
    spark: SparkSession,
    data_dir: Dirs,
    type_pattern: str | None,
    period: TimeRange = ALL_TIME,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    history_df = tables.written_or(
        STATUS_HISTORY,
        lambda: history.build_status_history(load_evaluated_orders(tables)),
        period,
    )
    return history_df.filter(matches_regex("order_type", type_pattern))


def stage_history(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Write up to five status rows per order, rated by the legacy rule with its 25% threshold."""
    history_df = history.build_status_history(
        load_evaluated_orders(Tables(spark, data_dir))
    )
    return Store(spark, out_dir).replace(STATUS_HISTORY, history_df)


def sla_events(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Write each completed work step and an SLA event recording whether it met its target."""
    evaluation_df = load_evaluated_orders(Tables(spark, data_dir))
    with Store(spark, out_dir).commit() as commit:
        commit.replace(WORK_STEP_HISTORY, history.work_step_history(evaluation_df))
        commit.replace(
            SLA_EVENTS, history.build_sla_events(commit.read(WORK_STEP_HISTORY))
        )
    return commit.read(SLA_EVENTS)


def stage_status_trend(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = TREND_PERIOD,
    type_pattern: str | None = None,
    stages: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    order_types: Sequence[str] | None = None,
) -> DataFrame:
    """Count met, slow and delayed stages per five-minute bucket for the five workflow charts.

    Only completed stages count. The drill-down chart also filters by stage, status and order type.
    """
    history_df = _load_history(spark, data_dir, type_pattern, TimeRange(period.start))
    for column, allowed_values in (
        ("stage", stages),
        ("sla_status", statuses),
        ("order_type", order_types),
    ):
        history_df = history_df.filter(is_one_of(column, allowed_values))
    return history.compute_status_trend(history_df, period)


def stage_filter_values(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """List the distinct values of the drill-down's stage, status and type filters, with counts."""
    filter_columns = ["stage", "sla_status", "order_type"]
    values_df = _load_history(spark, data_dir, None).unpivot(
        [], filter_columns, "filter_name", "filter_value"
    )
    return aggregate(
        values_df, ["filter_name", "filter_value"], "count(*) AS row_count"
    )


def stage_summary_detail(
    spark: SparkSession,
    data_dir: Dirs,
    detail_period: TimeRange = ALL_TIME,
    type_pattern: str | None = None,
) -> DataFrame:
    """Return each stage's panel rows in display order: counts by type and status, then orders."""
    return history.build_summary_and_detail(
        _load_history(spark, data_dir, type_pattern), detail_period
    )


def stage_drilldown(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = LAST_SIX_HOURS,
    order_types: Sequence[str] | None = None,
    count: int = 500,
) -> DataFrame:
    """Return the latest completed stages in a period for each stage and status selection."""
    history_df = _load_history(spark, data_dir, None, period)
    return history.get_latest_per_status(
        history_df.filter(is_one_of("order_type", order_types)), count
    )


def stage_duration_percentiles(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute duration percentiles by stage and order type, to help set realistic targets."""
    return history.compute_duration_percentiles(
        load_evaluated_orders(Tables(spark, data_dir))
    )


def stage_status_summary(
    spark: SparkSession, data_dir: Dirs, type_pattern: str | None = None
) -> DataFrame:
    """Summarize completed stages by stage, type and status for the workflow dashboard's tiles."""
    return history.summarize_statuses(_load_history(spark, data_dir, type_pattern))
