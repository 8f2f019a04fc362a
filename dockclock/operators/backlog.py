"""Reconstruct the backlog at every five-minute refresh, which the live view does not retain.

To avoid joining orders to refreshes, each stage emits a +1 delta at the first refresh where it is
open, slow or delayed, and a -1 delta at the first refresh where it no longer is. Deltas are
pre-aggregated before any shuffle, so a window partition holds at most one row per refresh.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockclock.functions.filters import TimeRange
from dockclock.functions.rules import DELAYED, THRESHOLD_SECONDS_PER_TARGET_MINUTE, SLOW
from dockclock.functions.times import FIVE_MINUTES, epoch_micros
from dockclock.operators.breaches import BREACH_STAGES
from dockclock.operators.keyed import aggregate
from dockclock.operators.targets import explode_stages

_TICK_MICROS = FIVE_MINUTES * 1_000_000
_SERIES_KEY = ["stage", "order_type"]
_COUNT_COLUMNS = ["open_orders", "slow_orders", "delayed_orders"]


def _compute_deltas(evaluation: DataFrame, ticks: range) -> DataFrame:
    """Return count deltas per series and ``tick``, with the earliest start of stages ending then."""

    def first_tick(seconds: str) -> str:
        return f"greatest(ceil(({seconds}) / {FIVE_MINUTES}), {ticks.start}L)"

    def threshold_tick(status: str) -> str:
        due_seconds = f"unix_seconds(start_ts) + {THRESHOLD_SECONDS_PER_TARGET_MINUTE[status]}L * greatest(target, 0)"
        return f"least({first_tick(due_seconds)}, ended)"

    end_tick = f"nvl2(end_ts, {first_tick('unix_seconds(end_ts)')}, NULL)"
    deltas = (
        explode_stages(evaluation, BREACH_STAGES)
        .selectExpr(
            "*",
            f"{first_tick('unix_seconds(start_ts)')} AS opened",
            f"least({end_tick}, {ticks.stop}L) AS ended",
        )
        .filter("opened < ended")
        .selectExpr(
            *_SERIES_KEY,
            f"""stack(4,
                opened, 1, 0, 0, NULL,
                {threshold_tick(SLOW)}, 0, 1, 0, NULL,
                {threshold_tick(DELAYED)}, 0, -1, 1, NULL,
                ended, -1, 0, -1, start_ts) AS (tick, {', '.join(_COUNT_COLUMNS)}, since)""",
        )
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    return aggregate(deltas, [*_SERIES_KEY, "tick"], *sum_exprs, "min(since) AS since")


def compute_backlog_history(evaluation: DataFrame, period: TimeRange) -> DataFrame:
    """Count open, slow and delayed orders per refresh, stage and type, with the oldest open start."""
    if period.start is None or period.end is None:
        raise ValueError("a replay needs a period with a start and an end")
    end_micros = epoch_micros(period.end) - (not period.includes_end)
    ticks = range(
        -(-epoch_micros(period.start) // _TICK_MICROS), end_micros // _TICK_MICROS + 1
    )
    cumulative_window = Window.partitionBy(*_SERIES_KEY).orderBy("tick")
    # If any stage is open, the earliest-starting stage that ends after this tick is the oldest one.
    lookahead_window = cumulative_window.orderBy(F.desc("tick")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        _compute_deltas(evaluation, ticks)
        .select(
            *_SERIES_KEY,
            "tick",
            F.lead("tick").over(cumulative_window).alias("next_tick"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in _COUNT_COLUMNS
            ),
            F.min("since").over(lookahead_window).alias("oldest_start_ts"),
        )
        .filter("open_orders > 0")
        .selectExpr("*", "explode(sequence(tick, next_tick - 1)) AS refresh")
        .selectExpr(
            f"timestamp_seconds(refresh * {FIVE_MINUTES}) AS clock_ts",
            *_SERIES_KEY,
            *_COUNT_COLUMNS,
            "oldest_start_ts",
        )
    )
