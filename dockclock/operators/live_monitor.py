"""SLA status of open stages for the live monitor.

The rules intentionally differ from those of the breach tables: packing and shipping share one
target, and a stage is delayed only when it strictly exceeds its target.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.numbers import divide_half_up, rounded_ratio
from dockclock.functions.rules import (
    DELAYED,
    THRESHOLD_SECONDS_PER_TARGET_MINUTE,
    SLOW,
    severity_rank,
)
from dockclock.functions.times import MINUTE, timestamp_literal, seconds_between
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate
from dockclock.operators.ordered import with_row_number
from dockclock.operators.targets import PACK_AND_SHIP, PICK, STAGING, explode_stages

LIVE_STAGES = (
    PICK.called("Pick"),
    STAGING.called("Stage"),
    PACK_AND_SHIP.called("Ship"),
)


def _is_overdue(seconds: str, target_minutes: str) -> str:
    return f"({seconds} > {THRESHOLD_SECONDS_PER_TARGET_MINUTE[DELAYED]}L * {target_minutes})"


def _is_near_target(seconds: str, target_minutes: str) -> str:
    return f"({seconds} >= {THRESHOLD_SECONDS_PER_TARGET_MINUTE[SLOW]}L * {target_minutes})"


def count_at_risk_orders(evaluation: DataFrame, as_of: datetime) -> DataFrame:
    """Count orders with an overdue open stage and orders with one near its target, per type."""
    delayed_conditions, slow_conditions = [], []
    for stage in LIVE_STAGES:
        elapsed = f"if({stage.end} IS NULL, {seconds_between(stage.start, timestamp_literal(as_of))}, NULL)"
        is_overdue = _is_overdue(elapsed, stage.target)
        delayed_conditions.append(is_overdue)
        slow_conditions.append(
            f"{_is_near_target(elapsed, stage.target)} AND NOT {is_overdue}"
        )
    return aggregate(
        evaluation,
        ["order_type"],
        f"count_if({' OR '.join(delayed_conditions)}) AS delayed_orders",
        f"count_if({' OR '.join(slow_conditions)}) AS slow_orders",
    )


def get_stages_at_risk(evaluation: DataFrame, as_of: datetime) -> DataFrame:
    """Rank by severity the open stages whose rounded elapsed minutes reach 80% of the target."""
    elapsed = seconds_between("start_ts", timestamp_literal(as_of))
    at_risk = (
        explode_stages(evaluation, LIVE_STAGES)
        .filter("end_ts IS NULL")
        .selectExpr(
            *ORDER_KEY,
            "stage",
            "order_type",
            f"if({_is_overdue(elapsed, 'target')}, '{DELAYED}', '{SLOW}') AS breach_status",
            f"{divide_half_up(elapsed, str(MINUTE))} AS elapsed_minutes",
            "target AS sla_minutes",
        )
        .filter(_is_near_target(f"{MINUTE} * elapsed_minutes", "sla_minutes"))
        .selectExpr(
            "*",
            "sla_minutes - elapsed_minutes AS time_remaining",
            f"{rounded_ratio('100 * elapsed_minutes', 'sla_minutes', 18, 1)} AS sla_used_pct",
        )
    )
    severity_order = [
        F.expr(severity_rank("breach_status")),
        F.desc_nulls_last("sla_used_pct"),
    ]
    return with_row_number(at_risk, [], [*severity_order, *ORDER_KEY, "stage"])
