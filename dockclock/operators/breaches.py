"""SLA breaches under the current rules: a stage is slow at 80% of its target and delayed at 100%.

Open stages are evaluated by their age as of ``clock`` (REALTIME scope). Finished stages of shipped
orders are evaluated by their duration (HISTORICAL scope). Functions take evaluated orders and scan
them only once, even when reporting both scopes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dockclock.functions.filters import ALL_TIME, TimeRange, is_one_of, matches_regex
from dockclock.functions.numbers import rounded_ratio
from dockclock.functions.rules import (
    DELAYED,
    THRESHOLD_SECONDS_PER_TARGET_MINUTE,
    SLOW,
    breach_state,
)
from dockclock.functions.times import (
    FIVE_MINUTES,
    MINUTE,
    floor_time,
    timestamp_literal,
    add_seconds,
    seconds_between,
    utc_date,
)
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate
from dockclock.operators.targets import (
    PICK,
    SHIPPING,
    STAGE_WAIT,
    STAGING,
    Stage,
    explode_stages,
)

REALTIME = "REALTIME"
HISTORICAL = "HISTORICAL"

BREACH_STAGES = (PICK, STAGE_WAIT, STAGING, SHIPPING)
STATE_COLUMNS = [f"{stage.name}_breach_state" for stage in BREACH_STAGES]
COUNT_KEY = ["stage", "bucket", "order_type", "breach_scope", "sla_status"]

CREATION_BUCKET = f"{floor_time('order_created_ts', FIVE_MINUTES)} AS bucket"

_GENERIC_STAGE = Stage("stage", "start_ts", "end_ts", "target")


def _open_breach_state(stage: Stage, clock: datetime) -> str:
    age = seconds_between(stage.start, timestamp_literal(clock))
    return f"if({stage.end} IS NULL, {breach_state(age, stage.target)}, NULL)"


def _finished_breach_state(stage: Stage) -> str:
    return f"if(ship_ts IS NOT NULL, {breach_state(stage.seconds, stage.target)}, NULL)"


def _open_state_columns(clock: datetime) -> list[str]:
    return [
        f"{_open_breach_state(s, clock)} AS {s.name}_breach_state"
        for s in BREACH_STAGES
    ]


def _finished_state_columns() -> list[str]:
    return [
        f"{_finished_breach_state(s)} AS {s.name}_breach_state" for s in BREACH_STAGES
    ]


def can_escalate(clock: datetime) -> str:
    """Return a SQL predicate for orders with an open stage not yet delayed as of ``clock``."""
    predicates = (
        f"{s.start} IS NOT NULL AND {s.end} IS NULL AND NOT {_open_breach_state(s, clock)} <=> '{DELAYED}'"
        for s in BREACH_STAGES
    )
    return f"({' OR '.join(predicates)})"


def is_delayed(clock: datetime) -> str:
    """Return a non-null SQL predicate for orders with a delayed stage in either scope."""
    states = (
        f"{_open_breach_state(stage, clock)}, {_finished_breach_state(stage)}"
        for stage in BREACH_STAGES
    )
    return f"coalesce('{DELAYED}' IN ({', '.join(states)}), false)"


def with_realtime_states(evaluation: DataFrame, clock: datetime) -> DataFrame:
    """Return all orders with the breach state of each stage that has started but not ended."""
    return evaluation.selectExpr("*", *_open_state_columns(clock))


def with_historical_states(evaluation: DataFrame) -> DataFrame:
    """Return shipped orders with the breach state of each finished stage."""
    return evaluation.filter("ship_ts IS NOT NULL").selectExpr(
        "*", *_finished_state_columns()
    )


def build_breach_report(
    evaluation: DataFrame, clock: datetime, include_shipped_in_realtime: bool = True
) -> DataFrame:
    """Return one row per order and scope with at least one slow or delayed stage.

    A shipped order that skipped a scan has a stage that never ends, so it can appear in both
    scopes. Disable ``include_shipped_in_realtime`` to exclude it from the realtime scope.
    """
    realtime = (
        f"struct('{REALTIME}' AS breach_scope, {', '.join(_open_state_columns(clock))})"
    )
    historical = f"struct('{HISTORICAL}' AS breach_scope, {', '.join(_finished_state_columns())})"
    scoped_df = evaluation.selectExpr("*", f"inline(array({realtime}, {historical}))")
    if not include_shipped_in_realtime:
        scoped_df = scoped_df.filter(
            f"breach_scope = '{HISTORICAL}' OR ship_ts IS NULL"
        )
    return scoped_df.filter(
        f"coalesce({', '.join(STATE_COLUMNS)}) IS NOT NULL"
    ).selectExpr(
        *ORDER_KEY, "breach_scope", "order_type", "order_created_ts", *STATE_COLUMNS
    )


def unpivot_breached_stages(evaluation: DataFrame, clock: datetime) -> DataFrame:
    """Return :func:`build_breach_report` in long format: one row per order and breached stage."""
    state = f"coalesce({_open_breach_state(_GENERIC_STAGE, clock)}, {_finished_breach_state(_GENERIC_STAGE)})"
    return (
        explode_stages(evaluation, BREACH_STAGES)
        .selectExpr(
            "*",
            CREATION_BUCKET,
            f"if(end_ts IS NULL, '{REALTIME}', '{HISTORICAL}') AS breach_scope",
            f"{state} AS sla_status",
        )
        .filter("sla_status IS NOT NULL")
    )


def count_breaches_per_bucket(
    evaluation: DataFrame, clock: datetime, *extra_aggs: str
) -> DataFrame:
    """Count slow and delayed orders per stage, type, scope and five-minute creation bucket."""
    stages = unpivot_breached_stages(evaluation, clock)
    return aggregate(stages, COUNT_KEY, "count(*) AS order_count", *extra_aggs)


def _filter_by_scope_and_type(
    df: DataFrame, scopes: Sequence[str] | None, type_pattern: str | None
) -> DataFrame:
    in_scope = df.filter(is_one_of("breach_scope", scopes))
    return in_scope.filter(matches_regex("order_type", type_pattern))


def summary(
    evaluation: DataFrame,
    clock: datetime,
    scopes: Sequence[str] | None = None,
    type_pattern: str | None = None,
) -> DataFrame:
    """Count slow and delayed orders per stage and type, over all time."""
    stages = _filter_by_scope_and_type(
        unpivot_breached_stages(evaluation, clock), scopes, type_pattern
    )
    return aggregate(
        stages, ["stage", "order_type", "sla_status"], "count(*) AS order_count"
    )


def compute_breach_trend(
    counts: DataFrame,
    period: TimeRange = ALL_TIME,
    scopes: Sequence[str] | None = None,
    type_pattern: str | None = None,
) -> DataFrame:
    """Sum the output of :func:`count_breaches_per_bucket` over the selected scopes and types."""
    filtered_counts = _filter_by_scope_and_type(
        counts.filter(period.contains("bucket")), scopes, type_pattern
    )
    return aggregate(
        filtered_counts,
        ["stage", "bucket", "sla_status"],
        "sum(order_count) AS order_count",
    )


def due_times(evaluation: DataFrame) -> DataFrame:
    """Return the times each started stage becomes slow and delayed, unless it ended earlier."""
    thresholds = ", ".join(
        f"""struct('{status}' AS sla_status,
            {add_seconds('start_ts', f'{seconds}L * target')} AS due_ts)"""
        for status, seconds in THRESHOLD_SECONDS_PER_TARGET_MINUTE.items()
    )
    return (
        explode_stages(evaluation, BREACH_STAGES)
        .selectExpr("*", f"inline(array({thresholds}))")
        .filter("end_ts IS NULL OR end_ts >= due_ts")
        .selectExpr(
            *ORDER_KEY,
            "stage",
            "sla_status",
            "order_type",
            "due_ts",
            "end_ts AS resolved_ts",
        )
    )


def build_branch_scorecard(evaluation: DataFrame) -> DataFrame:
    """Aggregate shipped orders per branch, ship day and type, classifying each by its worst stage."""
    states = ", ".join(STATE_COLUMNS)
    shipped = with_historical_states(evaluation).selectExpr(
        "*",
        f"coalesce('{DELAYED}' IN ({states}), false) AS is_delayed",
        f"coalesce('{SLOW}' IN ({states}), false) AS is_slow",
    )
    return aggregate(
        shipped,
        ["branch_id", f"{utc_date('ship_ts')} AS ship_day", "order_type"],
        "count(*) AS shipped_orders",
        "count_if(is_delayed) AS delayed_orders",
        "count_if(is_slow AND NOT is_delayed) AS slow_orders",
        f"{rounded_ratio('100 * count_if(NOT is_delayed)', 'count(*)', 5, 2)} AS on_time_pct",
        f"avg({seconds_between('order_created_ts', 'ship_ts')}) / {MINUTE} AS avg_cycle_minutes",
        "coalesce(sum(if(is_delayed, torval, NULL)), 0) AS delayed_value",
    )
