"""Per-order evaluation records and the dashboard tables derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.rules import DELAYED, MILESTONES, sla_status
from dockclock.functions.times import MINUTE, seconds_between
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate
from dockclock.operators.ordered import get_top_n_per_group
from dockclock.operators.targets import PACK_AND_SHIP, PICK, STAGING

RATED_STAGES = {"pick": PICK, "stage": STAGING, "ship": PACK_AND_SHIP}
DURATION_SECONDS = {
    "pick_duration_minutes": PICK.seconds,
    "stage_duration_minutes": STAGING.seconds,
    "pack_ship_duration_minutes": PACK_AND_SHIP.seconds,
    "total_cycle_time_minutes": seconds_between("order_created_ts", "ship_ts"),
}


def build_order_records(evaluation: DataFrame) -> DataFrame:
    """Return each order's current status, completed stage durations and SLA statuses."""
    status_cases = " ".join(
        f"WHEN {m.column} IS NOT NULL THEN '{m.status}'" for m in reversed(MILESTONES)
    )
    return evaluation.selectExpr(
        *ORDER_KEY,
        "order_type",
        "order_created_ts",
        f"CASE {status_cases} END AS current_status",
        *(
            f"floor({seconds} / {MINUTE}) AS {name}"
            for name, seconds in DURATION_SECONDS.items()
        ),
        *(
            f"{sla_status(stage.seconds, stage.target)} AS {name}_sla_status"
            for name, stage in RATED_STAGES.items()
        ),
    )


def summarize_workflow(records: DataFrame) -> DataFrame:
    """Count orders per type and current status, including the number delayed in each stage."""
    return aggregate(
        records,
        ["order_type", "current_status"],
        "count(*) AS order_count",
        *(
            f"count_if({name}_sla_status = '{DELAYED}') AS {name}_delayed"
            for name in RATED_STAGES
        ),
    )


def get_latest_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently created orders for each type and current status."""
    group_cols = ["order_type", "current_status"]
    latest = get_top_n_per_group(
        records, group_cols, [F.desc("order_created_ts"), *ORDER_KEY], limit
    )
    status_cols = [f"{name}_sla_status" for name in RATED_STAGES]
    return latest.selectExpr(
        *group_cols,
        "row_no",
        *ORDER_KEY,
        "order_created_ts",
        *status_cols,
        *DURATION_SECONDS,
    )
