"""SLA breach jobs: slow and delayed order lists, five-minute aggregates and dashboard queries."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import LAST_30_DAYS, SNAPSHOT_TIME
from dockclock.functions.filters import TimeRange, matches_regex
from dockclock.operators import backlog, breaches, live_monitor, targets
from dockclock.operators.breaches import BREACH_STAGES, COUNT_KEY, STATE_COLUMNS
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate, find_duplicate_keys, union_all, upsert
from dockclock.plans.sla.orders import (
    load_current_evaluation,
    load_evaluated_orders,
    load_order_lifecycles,
)
from dockclock.session import cached, run_concurrently
from dockclock.sources.store import Commit, Snapshot, Store, Table
from dockclock.sources.tables import Dirs, Tables

BREACH_TABLES = {
    stage.name: Table(f"{stage.name}_breaches_5min") for stage in BREACH_STAGES
}
SLA_CONFIG = Table("sla_config", ("order_type",))

# Default order type filter for the trend panel.
TREND_TYPE_PATTERN = "Hot|Store|Route|commerce"


def write_breach_tables(commit: Commit, counts_df: DataFrame) -> None:
    """Overwrite the four five-minute breach tables. A duplicate key fails the whole commit."""

    def write_stage_table(stage: str) -> None:
        commit.replace(
            BREACH_TABLES[stage], counts_df.filter(f"stage = '{stage}'").drop("stage")
        )

    with cached(counts_df):
        if not find_duplicate_keys(counts_df, COUNT_KEY).isEmpty():
            raise ValueError(
                f"the breach counts are not unique by {', '.join(COUNT_KEY)}"
            )
        run_concurrently(
            commit.spark,
            *(partial(write_stage_table, stage) for stage in BREACH_TABLES),
        )


def read_breach_tables(snapshot: Snapshot) -> DataFrame:
    """Union the four five-minute breach tables of a snapshot, adding a ``stage`` column."""
    return union_all(
        *(
            snapshot.read(table).selectExpr(f"'{stage}' AS stage", "*")
            for stage, table in BREACH_TABLES.items()
        )
    )


def sla_breach_5min_refresh(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Rebuild the four five-minute tables of slow and delayed orders that the dashboards read.

    The tables are committed atomically, and only if the whole refresh succeeds.
    """
    counts_df = breaches.count_breaches_per_bucket(
        load_current_evaluation(Tables(spark, data_dir)), clock
    )
    with Store(spark, out_dir).commit() as commit:
        write_breach_tables(commit, counts_df)
    return read_breach_tables(commit)


def sla_breach_realtime(
    spark: SparkSession, data_dir: Dirs, clock: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Flag each evaluated order's open stages that are slow or delayed as of ``clock``."""
    states_df = breaches.with_realtime_states(
        load_current_evaluation(Tables(spark, data_dir)), clock
    )
    return states_df.selectExpr(*ORDER_KEY, "order_type", *STATE_COLUMNS)


def sla_breach_history(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Flag each shipped order's completed stages that were slow or delayed."""
    states_df = breaches.with_historical_states(
        load_current_evaluation(Tables(spark, data_dir))
    )
    return states_df.selectExpr(*ORDER_KEY, "order_type", *STATE_COLUMNS)


def sla_breach_reporting(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    shipped_stay_open: bool = True,
) -> DataFrame:
    """Return orders with a slow or delayed stage, open or completed, for breach reporting."""
    evaluation_df = load_current_evaluation(Tables(spark, data_dir))
    return breaches.build_breach_report(evaluation_df, clock, shipped_stay_open)


def sla_breach_summary(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    scopes: Sequence[str] | None = None,
    type_pattern: str | None = None,
) -> DataFrame:
    """Summarize slow and delayed orders by stage and order type for the breach dashboard."""
    evaluation_df = load_current_evaluation(Tables(spark, data_dir))
    return breaches.summary(evaluation_df, clock, scopes, type_pattern)


def sla_breach_trend(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    period: TimeRange = LAST_30_DAYS,
    scopes: Sequence[str] | None = (breaches.REALTIME, breaches.HISTORICAL),
    type_pattern: str | None = TREND_TYPE_PATTERN,
) -> DataFrame:
    """Return the five-minute breach trend, filtered by period, scope and order type.

    If ``data_dir`` includes a refresh's output, read those tables, as of that refresh's ``clock``.
    """
    tables = Tables(spark, data_dir)
    if snapshot := tables.outputs.get(BREACH_TABLES["pick"].name):
        counts_df = read_breach_tables(snapshot)
    else:
        counts_df = breaches.count_breaches_per_bucket(
            load_current_evaluation(tables), clock
        )
    return breaches.compute_breach_trend(counts_df, period, scopes, type_pattern)


def sla_config_rollout(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the standard targets into a copy of the SLA config and compare breach counts.

    Orders are joined to both config versions at once, so the event log is scanned only once.
    """
    tables = Tables(spark, data_dir)
    old_config_df = tables["sla_config"]
    new_config_df = Store(spark, out_dir).replace(
        SLA_CONFIG,
        upsert(old_config_df, targets.build_standard_config(spark), SLA_CONFIG.keys),
    )
    config_versions_df = union_all(
        old_config_df.selectExpr("*", "false AS is_new"),
        new_config_df.selectExpr("*", "true AS is_new"),
    )
    return aggregate(
        breaches.unpivot_breached_stages(
            targets.evaluate(load_order_lifecycles(tables), config_versions_df), clock
        ),
        ["stage", "order_type", "sla_status"],
        "count_if(NOT is_new) AS count_before",
        "count_if(is_new) AS count_after",
    )


def live_breach_counts(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    type_pattern: str | None = None,
) -> DataFrame:
    """Count overdue and at-risk orders by type as of ``clock``, for the live monitor's tiles."""
    evaluation_df = load_current_evaluation(Tables(spark, data_dir))
    filtered_df = evaluation_df.filter(matches_regex("order_type", type_pattern))
    return live_monitor.count_at_risk_orders(filtered_df, clock)


def live_breach_orders(
    spark: SparkSession,
    data_dir: Dirs,
    clock: datetime = SNAPSHOT_TIME,
    type_pattern: str | None = None,
) -> DataFrame:
    """List open stages near or past their SLA target, most urgent first, for the live monitor."""
    evaluation_df = load_current_evaluation(Tables(spark, data_dir))
    filtered_df = evaluation_df.filter(matches_regex("order_type", type_pattern))
    return live_monitor.get_stages_at_risk(filtered_df, clock)


def sla_backlog_replay(
    spark: SparkSession, data_dir: Dirs, period: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Count open, slow and delayed orders per stage at five-minute intervals over a period."""
    return backlog.compute_backlog_history(
        load_current_evaluation(Tables(spark, data_dir)), period
    )


def branch_sla_scorecard(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Report on-time shipping performance and delayed order value by branch, type and day."""
    return breaches.build_branch_scorecard(
        load_evaluated_orders(Tables(spark, data_dir))
    )
