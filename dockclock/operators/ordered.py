"""Skew-resistant running totals, row numbers and top-N queries that split groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.operators.keyed import broadcast_if_small
from dockclock.session import checkpoint_frame

SortOrder = Sequence[Column | str]


def _checkpoint_slices(partitioned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Checkpoint range-partitioned rows with their partition ID (``_slice``) and ``_group`` key."""
    group_struct = f"struct({', '.join(group_cols) or 0}) AS _group"
    return checkpoint_frame(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", group_struct)
    )


def _sum_preceding_slices(column: str) -> Column:
    window = Window.partitionBy("_group").orderBy("_slice")
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_expr``, which must not be null, within each group.

    A plain window would sort a hot group in a single task. Instead, rows are range-partitioned
    evenly by ``group_cols`` and ``order_by``. Each partition computes a local running total and
    adds an offset: the group's total from preceding partitions. Only a group that spans a
    partition boundary has an offset, so there is at most one per partition and they are safe to
    broadcast.

    Range boundaries are sampled, so the partitioned rows are checkpointed eagerly.
    """
    checkpointed = _checkpoint_slices(
        df.repartitionByRange(*group_cols, *order_by), group_cols
    )
    offsets = (
        checkpointed.groupBy("_group", "_slice")
        .agg(F.expr(f"sum({value_expr}) AS _subtotal"))
        .select(
            "_group", "_slice", _sum_preceding_slices("_subtotal").alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        # Keep one task per range partition. Hash partitioning would put several in one task and
        # spread others across all tasks.
        checkpointed.repartitionById(
            max(checkpointed.rdd.getNumPartitions(), 1), "_slice"
        )
        .withColumn("_within", F.sum(F.expr(value_expr)).over(running_window))
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .selectExpr(
            "* EXCEPT (_group, _slice, _within, _carried)",
            f"_within + coalesce(_carried, 0) AS {output_col}",
        )
    )


def with_running_total_by_period(
    df: DataFrame,
    group_cols: Sequence[str],
    period: Column,
    order_by: SortOrder,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add a running total like :func:`with_running_total`, splitting each group by ``period``.

    ``period`` must be non-decreasing along ``order_by``. Each period computes a local running
    total and adds the totals of the group's preceding periods. Rows are shuffled once, with no
    sampling or checkpointing. A group known to be small can use null as its only period, which
    costs no more than a plain window.
    """
    bucketed = df.withColumn("_period", F.struct(*group_cols, period.alias("_step")))
    preceding_window = (
        Window.partitionBy(*(f"_period.{column}" for column in group_cols))
        .orderBy("_period._step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.filter(period.isNotNull())
        .groupBy("_period")
        .agg(F.expr(f"sum({value_expr}) AS _subtotal"))
        .select("_period", F.sum("_subtotal").over(preceding_window).alias("_carried"))
    )
    running_window = (
        Window.partitionBy("_period")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn("_within", F.sum(F.expr(value_expr)).over(running_window))
        .join(offsets.filter("_carried IS NOT NULL"), "_period", "left")
        .selectExpr(
            "* EXCEPT (_period, _within, _carried)",
            f"_within + coalesce(_carried, 0) AS {output_col}",
        )
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if ``group_cols`` is empty.

    Rows are range-partitioned and checkpointed as in :func:`with_running_total`. A row's number is
    its position in the sorted partition plus an offset per group and partition. Rows are therefore
    shuffled only once, unless there are too many groups to broadcast the offsets.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    checkpointed = _checkpoint_slices(
        partitioned.withColumn("_place", F.monotonically_increasing_id()), group_cols
    )
    offset = F.coalesce(_sum_preceding_slices("_rows"), F.lit(0)) - F.col("_first") + 1
    offsets = (
        checkpointed.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_group", "_slice", offset.alias("_offset"))
    )
    offsets = broadcast_if_small(offsets) if group_cols else F.broadcast(offsets)
    return checkpointed.join(offsets, ["_group", "_slice"]).selectExpr(
        "* EXCEPT (_group, _slice, _place, _offset)",
        f"_place + _offset AS {output_col}",
    )


def get_top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``row_no``. Each task emits at most that many."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``row_no``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    Larger limits fall back to :func:`with_row_number`.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        numbered = df.withColumn("row_no", F.row_number().over(window))
    else:
        numbered = with_row_number(df, group_cols, order_by)
    return numbered.filter(f"row_no <= {limit:d}").withColumn(
        "row_no", F.expr("int(row_no)")
    )
