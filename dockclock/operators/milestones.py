"""Aggregate the event log into one row of milestone timestamps per order.

The log is the largest table and can be heavily skewed by a single standing order. It is therefore
always partially aggregated first, so only one row per order is shuffled and joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.rules import CREATED, MILESTONES
from dockclock.functions.times import HOUR, event_time, floor_time, seconds_between
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate
from dockclock.operators.ordered import with_running_total_by_period
from dockclock.operators.skew import build_hot_key_condition

MILESTONE_COLUMNS = [milestone.column for milestone in MILESTONES]
LOG_ORDER_KEY = ["olbran AS branch_id", "olord AS order_id"]
HAS_ORDER_KEY = "olbran IS NOT NULL AND olord IS NOT NULL"


def with_event_time(log: DataFrame) -> DataFrame:
    """Derive ``event_ts`` from the date and time fields where it is missing or null."""
    event_ts_expr = event_time("oltdat", "olttim")
    if "event_ts" in log.columns:
        event_ts_expr = f"coalesce(event_ts, {event_ts_expr})"
    return log.withColumn("event_ts", F.expr(event_ts_expr))


def aggregate_first_events(log: DataFrame) -> DataFrame:
    """Return the earliest timestamp of each milestone and ``first_event_ts`` per order.

    Orders with no timestamped events are excluded.
    """
    return aggregate(
        with_event_time(log.filter(HAS_ORDER_KEY)),
        LOG_ORDER_KEY,
        *(f"min(if({m.is_event}, event_ts, NULL)) AS {m.column}" for m in MILESTONES),
        "min(event_ts) AS first_event_ts",
    ).filter("first_event_ts IS NOT NULL")


def combine_first_events(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_first_events` results into the result for the whole log."""
    ts_cols = [*MILESTONE_COLUMNS, "first_event_ts"]
    return aggregate(parts, ORDER_KEY, *(f"min({name}) AS {name}" for name in ts_cols))


def derive_milestone_times(first_events: DataFrame) -> DataFrame:
    """Return the six milestone timestamps, defaulting a missing creation to the first event."""
    created_ts = F.expr(f"coalesce({CREATED.column}, first_event_ts)")
    return first_events.withColumn(CREATED.column, created_ts).drop("first_event_ts")


def build_lifecycles(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Join every order to its six milestone timestamps, which are null where nothing was logged."""
    return orders.join(
        derive_milestone_times(aggregate_first_events(log)), ORDER_KEY, "left"
    )


def build_timelines(log: DataFrame) -> DataFrame:
    """Deduplicate each order's timestamped events and number them chronologically.

    ``deliveries`` counts the occurrences of each event. Hot keys (standing orders) are bucketed by
    hour for numbering to mitigate skew.
    """
    log = log.filter(HAS_ORDER_KEY)
    is_hot_key = build_hot_key_condition(log, ["olbran", "olord"])
    hour_bucket = f"if({is_hot_key}, {floor_time('event_ts', HOUR)}, NULL) AS hour"
    events = aggregate(
        with_event_time(log),
        [*LOG_ORDER_KEY, hour_bucket, "event_ts", "oltran AS event_code"],
        "count(event_ts) AS deliveries",
    ).filter("deliveries > 0")
    order_by = ["event_ts", "event_code"]
    numbered = with_running_total_by_period(
        events, ORDER_KEY, F.col("hour"), order_by, "1", "event_no"
    )
    return numbered.selectExpr(
        *ORDER_KEY, "event_no", "event_ts", "event_code", "deliveries"
    )


def find_out_of_order_milestones(log: DataFrame) -> DataFrame:
    """Find milestones timestamped before their order's nearest preceding non-null milestone."""
    milestone_structs = []
    for index, milestone in enumerate(MILESTONES[1:], start=1):
        previous_cases = " ".join(
            f"WHEN {m.column} IS NOT NULL THEN struct('{m.name}' AS name, {m.column} AS ts)"
            for m in reversed(MILESTONES[:index])
        )
        milestone_structs.append(
            f"""struct('{milestone.name}' AS milestone, {milestone.column} AS milestone_ts,
                CASE {previous_cases} END AS previous)"""
        )
    return (
        aggregate_first_events(log)
        .selectExpr(*ORDER_KEY, f"inline(array({', '.join(milestone_structs)}))")
        .filter("milestone_ts < previous.ts")
        .selectExpr(
            "branch_id AS olbran",
            "order_id AS olord",
            "milestone",
            "milestone_ts",
            "previous.name AS previous_milestone",
            "previous.ts AS previous_ts",
            f"{seconds_between('milestone_ts', 'previous.ts')} AS seconds_early",
        )
    )
