"""Partitioning schemes for output tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from dockclock.functions.filters import TimeRange
from dockclock.functions.times import epoch_micros, from_epoch_micros, utc_date

UNKNOWN_PARTITION = "unknown"

# Each branch assigns order numbers sequentially, so in-progress orders fall into a few blocks.
# Blocks start at this size and grow with the order number, to suit both small and large sites.
# Block IDs wrap around, which bounds the number of partition directories.
ORDERS_PER_BLOCK = 256
NUM_ORDER_BLOCKS = 256

NUM_KEY_BUCKETS = 16


@dataclass(frozen=True)
class Partitioning:
    """A partition column name and the SQL expression that computes its value."""

    name: str
    value: str

    @property
    def expression(self) -> str:
        """SQL expression for the partition value as a non-null string."""
        return f"coalesce(CAST({self.value} AS STRING), '{UNKNOWN_PARTITION}')"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if partitioned, rebalance for well-sized output files.

        Rebalancing coalesces small partitions and splits skewed ones across tasks.
        """
        df = df.selectExpr("*", f"{self.expression} AS {self.name}")
        return df if self == UNPARTITIONED else df.hint("rebalance", self.name)


UNPARTITIONED = Partitioning("table_part", "'all'")


@dataclass(frozen=True)
class TimePartitioning(Partitioning):
    """Partitioning by a prefix of a timestamp's ISO date."""

    time: str

    def overlaps(self, partition: str, period: TimeRange) -> bool:
        """Return whether a partition can contain rows in the period."""

        def to_partition_value(timestamp: datetime) -> str:
            return (
                from_epoch_micros(epoch_micros(timestamp))
                .date()
                .isoformat()[: len(partition)]
            )

        return (
            period.start is None or partition >= to_partition_value(period.start)
        ) and (period.end is None or partition <= to_partition_value(period.end))


def _by_time(name: str, timestamp_col: str, prefix_length: int) -> TimePartitioning:
    return TimePartitioning(
        name,
        f"left(CAST({utc_date(timestamp_col)} AS STRING), {prefix_length})",
        timestamp_col,
    )


def by_day(timestamp_col: str) -> TimePartitioning:
    """Partition by UTC day."""
    return _by_time("utc_day", timestamp_col, len("YYYY-MM-DD"))


def by_month(timestamp_col: str) -> TimePartitioning:
    """Partition by UTC month."""
    return _by_time("utc_month", timestamp_col, len("YYYY-MM"))


def by_key_hash(key_col: str) -> Partitioning:
    """Hash-partition non-sequential IDs, so that small key lookups can prune partitions."""
    return Partitioning("key_bucket", f"pmod(xxhash64({key_col}), {NUM_KEY_BUCKETS})")


def by_order_block(order_number_col: str) -> Partitioning:
    """Partition by order number range, so that lookups of recent orders can prune partitions."""
    log_scaled_expr = f"log1p(abs(double({order_number_col})) / {ORDERS_PER_BLOCK * NUM_ORDER_BLOCKS})"
    block_expr = (
        f"pmod(floor({NUM_ORDER_BLOCKS} * {log_scaled_expr}), {NUM_ORDER_BLOCKS})"
    )
    return Partitioning("order_block", block_expr)


BY_TOPIC = Partitioning("topic", "kafka_topic")
