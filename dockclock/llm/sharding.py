"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993).

Splitters are computed on a narrow table of keys and sizes: each pass counts the exact bytes
between candidate boundaries, and the next pass probes only where a splitter is outside tolerance.
The texts then need a single shuffle. Only duplicate rows that straddle a splitter are numbered
beforehand. Everything uses native Spark expressions.
"""

import bisect
import math
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    bisect_right,
    array_literal,
    get_shuffle_partitions,
    unique_column_name,
    stored,
)
from dockclock.llm.texts import text_or_empty
from dockclock.operators.ordered import with_row_number
from dockclock.session import checkpoint_frame

RECORD_OVERHEAD = 16

# A position is the key followed by a 60-bit tiebreaker, so that hot keys can be split too. A hash
# fills 59 of those bits, which leaves room to give duplicate rows distinct positions.
_POSITION_TYPE = "decimal(38, 0)"
_TIEBREAKER_RANGE = 2**60
_NUM_PROBES = 4096


class _HistogramBin(NamedTuple):
    first: int
    last: int
    size: int
    rows: int


class _Splitter(NamedTuple):
    position: int
    rows_below: int


class _ShardLayout(NamedTuple):
    between_shards: list[_Splitter]
    between_pieces: list[_Splitter]
    crowds: set[int]


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def _position(key: Column) -> Column:
    prefix = F.coalesce(key.cast("bigint"), F.lit(-(2**63))).cast("decimal(19, 0)")
    tiebreaker = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_TIEBREAKER_RANGE // 2))
    return (prefix * F.lit(_TIEBREAKER_RANGE).cast("decimal(19, 0)") + tiebreaker).cast(
        _POSITION_TYPE
    )


def _probe_positions(first: int, last: int, count: int) -> set[int]:
    return {first + 1 + (last - first) * step // count for step in range(count)}


def _compute_histogram(sizes: DataFrame, boundaries: set[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between ``boundaries``, sorted by position."""
    bin_index = bisect_right(sorted(boundaries), F.col("position"), _POSITION_TYPE)
    grouped = sizes.groupBy(bin_index.alias("bin"))
    bins = grouped.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.count("*")
    ).collect()
    return sorted(_HistogramBin(*map(int, row[1:])) for row in bins)


def _find_splitters(
    sizes: DataFrame, bins: list[_HistogramBin], targets: list[float], tolerance: float
) -> tuple[list[_Splitter], set[int]]:
    """Find a splitter for each target byte offset, refining ``bins`` as needed.

    A splitter has converged when it is within ``tolerance`` bytes or its target falls inside a
    single position. If several rows share that position, it is also returned as a *hot position*.
    """
    while bins:
        bytes_below = list(accumulate((bin_.size for bin_ in bins), initial=0))
        rows_below = list(accumulate((bin_.rows for bin_ in bins), initial=0))
        splitters = []
        hot_positions = set()
        boundaries = set()
        unresolved = Counter()
        for target in targets:
            idx = bisect.bisect_right(bytes_below, target) - 1
            first, last = bins[idx].first, bins[idx].last
            undershoot = target - bytes_below[idx]
            overshoot = bytes_below[idx + 1] - target
            nearest = (
                (first, rows_below[idx])
                if undershoot <= overshoot
                else (last + 1, rows_below[idx + 1])
            )
            splitters.append(_Splitter(*nearest))
            boundaries |= {first, last + 1}
            if min(undershoot, overshoot) <= tolerance:
                continue
            if first < last:
                unresolved[first, last] += 1
            elif bins[idx].rows > 1:
                hot_positions.add(first)
        if not unresolved:
            return splitters, hot_positions
        for (first, last), count in unresolved.items():
            boundaries |= _probe_positions(
                first, last, max(_NUM_PROBES // len(unresolved), 3 * count)
            )
        bins = _compute_histogram(sizes, boundaries)
    return [], set()


def _plan_layout(
    sizes: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> _ShardLayout:
    """Compute the splitters between shards, and between the partitions used to sort them."""
    bins = _compute_histogram(
        sizes,
        _probe_positions(
            -(2**63) * _TIEBREAKER_RANGE, 2**63 * _TIEBREAKER_RANGE, _NUM_PROBES
        ),
    )
    shard_size = sum(bin_.size for bin_ in bins) / shards
    targets = [i * shard_size for i in range(1, shards)]
    shard_splitters, hot_positions = _find_splitters(
        sizes, bins, targets, tolerance * shard_size
    )

    # Find partition splitters separately, so shard boundaries do not depend on the session config.
    parts_per_shard = math.ceil(
        max(shard_size / task_bytes, get_shuffle_partitions(sizes) / shards)
    )
    targets = [
        i * shard_size / parts_per_shard
        for i in range(shards * parts_per_shard)
        if i % parts_per_shard
    ]
    inner_splitters, inner_hot_positions = _find_splitters(
        sizes, bins, targets, shard_size / parts_per_shard / 4
    )
    return _ShardLayout(
        shard_splitters,
        sorted({*shard_splitters, *inner_splitters}),
        hot_positions | inner_hot_positions,
    )


def _break_position_ties(df: DataFrame, position_col: str) -> DataFrame:
    """Assign consecutive positions to tied rows. Large groups are numbered across many tasks."""
    packed = df.select(
        F.col(position_col).alias("position"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct("*").alias("row"),
    )
    numbered = with_row_number(
        checkpoint_frame(packed), ["position"], ["arrival"], "copy"
    )
    updated_row = F.col("row").withField(
        position_col, F.expr("position + copy").cast(_POSITION_TYPE)
    )
    return numbered.select(updated_row.alias("row")).select("row.*")


def _partition_index(splitters: list[_Splitter], position_col: str) -> Column:
    return bisect_right(
        [splitter.position for splitter in splitters],
        F.col(position_col),
        _POSITION_TYPE,
    )


def _partition_row_offset(splitters: list[_Splitter], partition_col: str) -> Column:
    offsets = [0, *(splitter.rows_below for splitter in splitters)]
    return F.get(array_literal(offsets, "bigint"), F.col(partition_col))


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 2**30,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` by range-partitioning on an integer ``key``.

    The default key is a hash of the id, which gives a reproducible random order. Every boundary is
    within ``tolerance`` times the shard size of its target, or as close as whole rows allow. ``slot``
    is the zero-based row index within a shard. Shards are sorted in partitions of up to about
    ``task_bytes``, whose row offsets come from the histogram, so no shard has to fit in one task.

    Null texts count as zero bytes, and null keys sort first. Rows with equal keys are ordered by a
    hash of id and text. Rows equal in all three are adjacent in arbitrary order, and span as many
    shards and tasks as their size requires. With fewer rows than shards, or a text larger than a
    shard, some shards are empty. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("need at least one shard")
    position_col, partition_col, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("position", "piece", "rank")
    )
    positioned = docs.withColumn(
        position_col, _position(F.xxhash64("doc_id") if key is None else key)
    )
    size_cols = F.col(position_col).alias("position"), record_size().alias("size")
    sizes = stored(positioned.select(*size_cols))
    shard_splitters, partition_splitters, hot_positions = _plan_layout(
        sizes, shards, tolerance, task_bytes
    )
    if hot_positions:
        hot_array = array_literal(sorted(hot_positions), _POSITION_TYPE)
        is_hot = F.array_contains(hot_array, F.col(position_col))
        repositioned = _break_position_ties(positioned.filter(is_hot), position_col)
        positioned = positioned.filter(~is_hot).union(repositioned)
        sizes = sizes.filter(~F.array_contains(hot_array, F.col("position")))
        sizes = stored(sizes.union(repositioned.select(*size_cols)))
        shard_splitters, partition_splitters, _ = _plan_layout(
            sizes, shards, tolerance, task_bytes
        )

    slot_offset = _partition_row_offset(
        partition_splitters, partition_col
    ) - _partition_row_offset(shard_splitters, "shard")
    return (
        positioned.withColumn(
            partition_col, _partition_index(partition_splitters, position_col)
        )
        .repartitionById(len(partition_splitters) + 1, partition_col)
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(partition_col).orderBy(position_col)
            ),
        )
        .withColumns(
            {
                "size": record_size(),
                "shard": _partition_index(shard_splitters, position_col),
            }
        )
        .withColumn("slot", slot_offset + F.col(rank_col) - 1)
        .drop(position_col, partition_col, rank_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory without another shuffle.

    Each shard gets a ``shard=N`` directory. Reading its files in name order yields rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
