"""SLA target lookups and definitions of the stages they apply to."""

import json
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from dockclock.functions.filters import equals, is_one_of
from dockclock.functions.json_values import fields, with_json_object
from dockclock.functions.rules import STANDARD_HOUR_RULES, STANDARD_TARGETS, SlaTargets
from dockclock.functions.text import quoted_text
from dockclock.functions.times import (
    MINUTE,
    timestamp_literal,
    add_seconds,
    seconds_between,
    utc_hour,
)
from dockclock.operators.classification import ORDER_KEY

TARGET_COLUMNS = [f"{step}_sla_minutes" for step in SlaTargets._fields]

# The steps whose target may depend on the hour at which the order was placed.
_STEP_TARGETS_SCHEMA = fields(pick=IntegerType(), stage=IntegerType())
HOUR_RULE_SCHEMA = (
    fields(order_time_before_hour=LongType())
    .add("then", _STEP_TARGETS_SCHEMA)
    .add("else", _STEP_TARGETS_SCHEMA)
)


class Stage(NamedTuple):
    """An interval between two milestone columns, with its SLA target in minutes."""

    name: str
    start: str
    end: str
    target: str

    @property
    def seconds(self) -> str:
        """SQL for the stage duration in seconds; null unless both milestones are set."""
        return seconds_between(self.start, self.end)

    def called(self, name: str) -> "Stage":
        """Return a renamed copy of this stage, for reports that label it differently."""
        return self._replace(name=name)


PICK = Stage("pick", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes")
STAGE_WAIT = Stage(
    "stage_started", "pick_complete_ts", "stage_start_ts", "stage_sla_minutes"
)
STAGING = Stage(
    "stage_complete",
    "stage_start_ts",
    "stage_complete_ts",
    "stage_complete_sla_minutes",
)
SHIPPING = Stage("ship", "stage_complete_ts", "ship_ts", "ship_sla_minutes")
# The log has no packing event code, so packing is either zero-length or combined with shipping.
PACKING = Stage("pack", "stage_complete_ts", "stage_complete_ts", "pack_sla_minutes")
PACK_AND_SHIP = Stage(
    "pack_ship",
    "stage_complete_ts",
    "ship_ts",
    "(bigint(pack_sla_minutes) + ship_sla_minutes)",
)


def explode_stages(evaluation: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Return one row per order and started stage, with ``start_ts``, ``end_ts`` and ``target``."""
    stage_structs = ", ".join(
        f"struct('{name}' AS stage, {start} AS start_ts, {end} AS end_ts, {target} AS target)"
        for name, start, end, target in stages
    )
    return evaluation.selectExpr("*", f"inline(array({stage_structs}))").filter(
        "start_ts IS NOT NULL"
    )


def _with_hour_rules(config: DataFrame) -> DataFrame:
    """Parse the JSON rules once per order type to avoid parsing them for every order."""
    return with_json_object(config, "rules", HOUR_RULE_SCHEMA, "rule").selectExpr(
        "* EXCEPT (rules, rule, rule_mistyped)",
        "rule.order_time_before_hour AS _cutoff",
        "rule.`then` AS _before",
        "rule.`else` AS _after",
    )


def _apply_hour_rules(df: DataFrame, hour_expr: str) -> DataFrame:
    """Override each row's targets using the parsed rules and the hour the order was placed."""
    targets = {
        f"{step}_sla_minutes": F.expr(
            f"""coalesce(CASE WHEN {hour_expr} < _cutoff THEN _before.{step}
                WHEN {hour_expr} >= _cutoff THEN _after.{step} END, {step}_sla_minutes)"""
        )
        for step in _STEP_TARGETS_SCHEMA.names
    }
    return df.withColumns(targets).drop("_cutoff", "_before", "_after")


def with_targets(orders: DataFrame, config: DataFrame, how: str = "inner") -> DataFrame:
    """Add the five SLA targets that apply to each order's type and creation time.

    Orders whose type is not configured have no targets and are dropped, unless ``how`` is "left".
    """
    # There are only eight order types, so the filtered config is always small enough to broadcast.
    filtered_config = config.filter(is_one_of("order_type", list(STANDARD_TARGETS)))
    joined = orders.join(
        F.broadcast(_with_hour_rules(filtered_config)), "order_type", how
    )
    return _apply_hour_rules(joined, utc_hour("order_created_ts"))


def evaluate(lifecycles: DataFrame, config: DataFrame) -> DataFrame:
    """Filter to orders with a creation time and no backorder, and add their SLA targets."""
    eligible_orders = lifecycles.filter(
        "order_created_ts IS NOT NULL AND NOT has_backorder"
    )
    return with_targets(eligible_orders, config)


def get_targets_by_hour(config: DataFrame) -> DataFrame:
    """Return the five SLA targets for each order type and ``order_hour`` of the day."""
    hourly_config = _with_hour_rules(config).selectExpr(
        "*", "explode(sequence(0, 23)) AS order_hour"
    )
    return _apply_hour_rules(hourly_config, "order_hour")


def lookup_targets(
    config: DataFrame, order_type: str, order_time: datetime
) -> DataFrame:
    """Return the five SLA targets for an order type and time; empty if the type is unconfigured."""
    hourly_targets = get_targets_by_hour(
        config.filter(equals("order_type", order_type))
    )
    return hourly_targets.filter(
        f"order_hour = {utc_hour(timestamp_literal(order_time))}"
    ).select(*TARGET_COLUMNS)


def compute_deadlines(evaluation: DataFrame) -> DataFrame:
    """Compute the pick, stage, pack and ship deadlines, each relative to order creation."""
    deadline_exprs = (
        f"{add_seconds('order_created_ts', f'{MINUTE}L * {step}_sla_minutes')} AS {step}_deadline"
        for step in ("pick", "stage", "pack", "ship")
    )
    return evaluation.selectExpr(
        *ORDER_KEY, "order_type", "order_created_ts AS order_time", *deadline_exprs
    )


def build_standard_config(spark: SparkSession) -> DataFrame:
    """Build a configuration table from the company's standard SLA targets."""
    rows = []
    for order_type, targets in STANDARD_TARGETS.items():
        rule = STANDARD_HOUR_RULES.get(order_type)
        values = [quoted_text(order_type), *map(str, targets)]
        values.append(quoted_text(json.dumps(rule)) if rule else "NULL")
        rows.append(f"({', '.join(values)})")
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(
        "order_type", *TARGET_COLUMNS, "rules"
    )
