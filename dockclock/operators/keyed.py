"""Operations on rows by key: lookups, upserts and key checks. Null keys equal each other."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.text import quoted_name

# The most that a measured set of keys may weigh and still be broadcast.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 24


def estimate_key_bytes(columns: Sequence[str]) -> Column:
    """An upper estimate of the room that a row's keys take in a join's hash table."""
    texts = ", ".join(f"CAST({quoted_name(name)} AS STRING)" for name in columns)
    return F.expr(
        f"{_BYTES_PER_FIELD * len(columns)}L + octet_length(concat_ws('', {texts}))"
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Measure a frame now, and tell whether it is within ``BROADCAST_BYTES``."""
    return (
        frame.select(F.sum(estimate_key_bytes(frame.columns))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """A join's side, marked for broadcast if it fits, and otherwise left to be shuffled."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def aggregate(frame: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """``groupBy`` and ``agg`` with SQL expressions on both sides."""
    return frame.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of all frames. A column that a frame lacks is null in its rows."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), frames
    )


def _join(
    frame: DataFrame, other: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    other = other.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    equal = [f"{quoted_name(key)} <=> {quoted_name(f'_other_{key}')}" for key in keys]
    return frame.join(other, F.expr(" AND ".join([*equal, condition])), how)


def semi_join(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``frame`` that equal some row of ``keys`` in all of its columns."""
    return _join(frame, keys, keys.columns, "true", "left_semi")


def anti_join(
    frame: DataFrame, other: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """The rows of ``frame`` for which no row of ``other`` has the same keys and the condition."""
    return _join(frame, other, keys, condition, "left_anti")


def get_latest_per_key(
    frame: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """For each key, the whole row with the greatest ``position``.

    An aggregate rather than a window: every task reduces its share of a hot key to one row.
    """
    others = ", ".join(quoted_name(name) for name in frame.columns if name not in keys)
    latest = aggregate(frame, keys, f"max_by(struct({others}), {position}) AS _row")
    return latest.selectExpr(*keys, "_row.*")


def merge_row_versions(
    frame: DataFrame, keys: Sequence[str], updated: Sequence[str]
) -> DataFrame:
    """For each key, the row seen first, but with the ``updated`` columns of the row seen last.

    Rows carry bus positions in ``first_seen`` and ``last_seen``; rows without them were there
    before any message. The result keeps both, so it can be combined again in any order.
    """
    never = "struct(bigint(NULL) AS kafka_offset, bigint(NULL) AS kafka_partition)"
    last = [*updated, "last_seen"]
    first = [name for name in frame.columns if name not in (*keys, *last)]
    return aggregate(
        frame,
        keys,
        f"min_by(struct({', '.join(first)}), coalesce(first_seen, {never})) AS _first",
        f"max_by(struct({', '.join(last)}), coalesce(last_seen, {never})) AS _last",
    ).selectExpr(*keys, "_first.*", "_last.*")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with all rows of the keys in ``changes`` replaced by those changes."""
    return union_all(anti_join(target, changes.select(*keys).distinct(), keys), changes)


def find_duplicate_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their ``row_count``."""
    return aggregate(frame, keys, "count(*) AS row_count").filter("row_count > 1")
