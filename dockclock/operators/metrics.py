"""Decoding and per-minute rollups of operational metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from dockclock.functions.json_values import (
    AnyAsText,
    fields,
    parse_numeric_string,
    with_json_object,
)
from dockclock.functions.times import (
    MINUTE,
    floor_time,
    parse_iso_timestamp,
    round_to_millisecond,
    parse_unix_timestamp,
)
from dockclock.operators.keyed import aggregate

SAMPLE_MESSAGE_SCHEMA = fields(
    timestamp=AnyAsText(), metric=StringType(), value=AnyAsText(), region=StringType()
)
SAMPLE_COLUMNS = ("metric_ts", "metric", "region", "metric_value")

_IS_COUNTER = "endswith(metric, '_total')"
_IS_COMPLETE = "region IS NOT NULL AND metric_value IS NOT NULL"
_MINUTE_START = f"{floor_time('metric_ts', MINUTE)} AS minute_start"


def decode_samples(messages: DataFrame) -> DataFrame:
    """Parse metric messages into sample columns, with a rejection ``reason`` for invalid ones.

    The timestamp may be ISO-8601, UNIX seconds or UNIX milliseconds. A missing or unparseable
    timestamp falls back to ``received_at``.
    """
    iso_timestamp = round_to_millisecond(parse_iso_timestamp("body.timestamp"))
    return (
        with_json_object(messages, "payload", SAMPLE_MESSAGE_SCHEMA, "body")
        .selectExpr(
            "*",
            f"{parse_numeric_string('body.timestamp', 'DECIMAL(30, 12)')} AS _count",
            "body.metric",
            "body.region",
            f"{parse_numeric_string('body.value', 'DOUBLE')} AS metric_value",
        )
        .selectExpr(
            "* EXCEPT (_count, body, body_mistyped)",
            f"coalesce({parse_unix_timestamp('_count')}, {iso_timestamp}, received_at) AS metric_ts",
            """CASE WHEN payload IS NULL THEN 'empty' WHEN body IS NULL THEN 'malformed'
                WHEN metric_value IS NULL AND body.value IS NOT NULL THEN 'bad value'
                END AS reason""",
        )
    )


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase and rate per minute, treating a decrease as a reset to zero.

    Samples are first deduplicated by timestamp, so a window partition holds at most one minute of
    distinct timestamps regardless of the series' volume.
    """
    group_cols = ["metric", "region", "minute_start"]
    readings = aggregate(
        samples.filter(f"{_IS_COUNTER} AND {_IS_COMPLETE}"),
        ["metric", "region", "metric_ts"],
        "max(metric_value) AS value",
    ).selectExpr("*", _MINUTE_START)
    with_previous = readings.selectExpr(
        "*",
        f"lag(value) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY metric_ts) AS previous",
    )
    per_minute = aggregate(
        with_previous,
        group_cols,
        "count(*) AS sample_count",
        "sum(if(value < previous, value, value - previous)) AS increase",
        "(unix_micros(max(metric_ts)) - unix_micros(min(metric_ts))) / 1000000 AS seconds",
    )
    return per_minute.filter("sample_count > 1").selectExpr(
        "* EXCEPT (seconds)", "increase / seconds AS rate_per_second"
    )


def compute_gauge_averages(samples: DataFrame) -> DataFrame:
    """Average each gauge across regions per minute, using each region's latest reading."""
    readings = aggregate(
        samples.filter(f"NOT {_IS_COUNTER} AND {_IS_COMPLETE}"),
        ["metric", "region", _MINUTE_START],
        "max(struct(metric_ts, metric_value)).metric_value AS reading",
    )
    return aggregate(
        readings,
        ["metric", "minute_start"],
        "count(*) AS region_count",
        "avg(reading) AS avg_value",
    )
