"""Data quality checks on the landed tables: completeness, duplicates and arrival lag."""

from pyspark.sql import DataFrame

from dockclock.functions.numbers import PERCENTILE_ACCURACY, rounded_ratio
from dockclock.functions.text import quoted_name
from dockclock.functions.times import FIVE_MINUTES
from dockclock.operators.keyed import aggregate
from dockclock.operators.milestones import with_event_time


def audit_table(
    table: DataFrame, branch_col: str, order_col: str, headers: DataFrame
) -> DataFrame:
    """Summarize a landed table in one row: row count, duplicates, orphan rows and freshness.

    ``branch_col`` and ``order_col`` form its order key. Rows are aggregated per order before the
    join to ``headers``, so a hot key or a large number of null keys joins as a single row.
    """
    distinct_rows = aggregate(
        table, list(map(quoted_name, table.columns)), "count(*) AS _copies"
    )
    order_stats = aggregate(
        distinct_rows,
        [f"{branch_col} AS brnch", f"{order_col} AS order_no"],
        "sum(_copies) AS row_count",
        "sum(_copies - 1) AS surplus_rows",
        "sum(if(received_at IS NULL, _copies, 0)) AS unstamped_rows",
        "max(received_at) AS received_at",
    )
    header_keys = headers.selectExpr(
        "brnch", "order_no", "true AS has_header"
    ).distinct()
    return order_stats.join(header_keys, ["brnch", "order_no"], "left").selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(surplus_rows), 0) AS surplus_rows",
        "coalesce(sum(if(has_header, 0, row_count)), 0) AS orphan_rows",
        "coalesce(sum(unstamped_rows), 0) AS unstamped_rows",
        "max(received_at) AS latest_received_at",
    )


def compute_arrival_lag(
    log: DataFrame, late_after_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute the late event count and approximate arrival lag percentiles per branch."""
    lags = with_event_time(log.filter("olbran IS NOT NULL")).selectExpr(
        "olbran", "unix_millis(received_at) - unix_millis(event_ts) AS lag_ms"
    )
    branch_stats = aggregate(
        lags,
        ["olbran"],
        "count(lag_ms) AS event_count",
        f"count_if(lag_ms > {late_after_seconds * 1000:d}) AS late_count",
        f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS p",
    )
    return branch_stats.filter("event_count > 0").selectExpr(
        "* EXCEPT (p)", "p[0] AS p50_lag_ms", "p[1] AS p95_lag_ms", "p[2] AS p99_lag_ms"
    )


def summarize_partitions(messages: DataFrame) -> DataFrame:
    """Return each Kafka partition's message count, offset range, latest arrival and topic share."""
    partition_stats = aggregate(
        messages,
        ["kafka_topic", "kafka_partition"],
        "count(*) AS message_count",
        "min(kafka_offset) AS first_offset",
        "max(kafka_offset) AS last_offset",
        "max(received_at) AS latest_received_at",
    ).selectExpr(
        "*", "sum(message_count) OVER (PARTITION BY kafka_topic) AS topic_count"
    )
    share_pct = rounded_ratio("100 * message_count", "topic_count", 5, 2)
    return partition_stats.selectExpr(
        "* EXCEPT (topic_count)", f"{share_pct} AS topic_share_pct"
    )
