"""Hot key detection and salted joins for skewed data.

Rows are counted per hash bucket of their key, so each task shuffles at most one row per bucket and
the keys themselves are never shuffled. A hot key shows up as a bucket count far above the mean. The
few other keys in that bucket are also treated as hot, which does not affect results.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.text import quoted_name
from dockclock.session import run_concurrently

NUM_BUCKETS = 2**14
LEAST_PART_ROWS = 250
# Each salt covers an eighth of a task's rows. A bucket is hot once it fills this many salts.
HOT_PARTS = 4

_SINGLE_SALT = "1"


def hot_parts(frame: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for the number of salts to use for a row's key, which is 1 unless it is hot."""
    bucket = f"pmod(xxhash64({', '.join(keys)}), {NUM_BUCKETS})"
    counts = dict(frame.groupBy(F.expr(bucket)).count().collect())
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        sum(counts.values()) / min(8 * num_partitions, NUM_BUCKETS), LEAST_PART_ROWS
    )
    hot_buckets = [
        f"{bucket_id}L, {math.ceil(row_count / rows_per_salt)}"
        for bucket_id, row_count in sorted(counts.items())
        if row_count >= HOT_PARTS * rows_per_salt
    ]
    return (
        f"coalesce(map({', '.join(hot_buckets)})[{bucket}], 1)"
        if hot_buckets
        else _SINGLE_SALT
    )


def build_hot_key_condition(frame: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate that matches rows whose key has too many rows for a single task."""
    return f"({hot_parts(frame, keys)} > 1)"


def _add_salt(
    frame: DataFrame, hashed: tuple[str, str], copied: tuple[str, str]
) -> DataFrame:
    """Assign each row one ``hashed`` salt value and replicate it for every ``copied`` salt value.

    Both arguments are (salt column name, salt count expression) pairs.
    """
    columns = ", ".join(map(quoted_name, frame.columns))
    return frame.selectExpr(
        "*",
        f"if({hashed[1]} > 1, int(pmod(xxhash64({columns}), {hashed[1]})), 0) AS {hashed[0]}",
        f"explode(sequence(0, {copied[1]} - 1)) AS {copied[0]}",
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread them across tasks.

    Join keys must have the same types on both sides. Each side's hot keys are split by salt and
    replicated for the other side's salts, so every pair of splits is joined. A left join splits
    only the left side. Row counts are computed eagerly when this function is called.
    """
    if how == "left":
        salt_counts = [hot_parts(left, keys), _SINGLE_SALT]
    else:
        count_jobs = (partial(hot_parts, side, keys) for side in (left, right))
        salt_counts = run_concurrently(left.sparkSession, *count_jobs)
    if set(salt_counts) == {_SINGLE_SALT}:
        return left.join(right, list(keys), how)
    salt_columns = ["_left_salt", "_right_salt"]
    left_salt, right_salt = zip(salt_columns, salt_counts, strict=True)
    left, right = _add_salt(left, left_salt, right_salt), _add_salt(
        right, right_salt, left_salt
    )
    return left.join(right, [*keys, *salt_columns], how).drop(*salt_columns)
