"""Shared DataFrame helpers for the corpus operators: row keys, materialization and array literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.session import new_work_dir, materialize_to_parquet

MAX_BROADCAST_KEYS = 500_000
_DUPLICATES_PER_BATCH = 1024


def document_key() -> Column:
    """Build a document key that tolerates null and duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared work directory and read it back."""
    return materialize_to_parquet(df, new_work_dir(df.sparkSession))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(docs: DataFrame, results: DataFrame, **defaults: Column) -> DataFrame:
    """Left join the columns named in ``defaults`` from ``results`` onto the documents.

    ``results`` must have at most one row per document ``key``. Unmatched documents get the defaults.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    packed = results.select(
        F.col("key").alias(key_col), F.struct(*defaults).alias(result_col)
    )
    columns = {
        name: F.coalesce(F.col(result_col)[name], default)
        for name, default in defaults.items()
    }
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return joined.withColumns(columns).drop(key_col, result_col)


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a "semi" or "anti" join on the ``key`` of a materialized table.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the document text.
    """
    key_col = unique_column_name(docs, "key")
    lookup = keys.select(F.col("key").alias(key_col))
    if lookup.count() <= MAX_BROADCAST_KEYS:
        lookup = F.broadcast(lookup)
    return (
        docs.withColumn(key_col, document_key())
        .join(lookup, key_col, how)
        .drop(key_col)
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among identical rows.

    Large groups of duplicates are split into batches and repartitioned to avoid skew.
    """
    batches = stored(df.groupBy(*df.columns).count())
    batches = batches.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_DUPLICATES_PER_BATCH})) AS first"
    )
    is_skewed = F.col("count") > _DUPLICATES_PER_BATCH
    repartitioned = batches.filter(is_skewed).repartition(
        get_shuffle_partitions(df), *batches.columns
    )
    indices_sql = f"sequence(first, least(first + {_DUPLICATES_PER_BATCH}, count) - 1)"
    return (
        batches.filter(~is_skewed)
        .union(repartitioned)
        .selectExpr(*df.columns, f"explode({indices_sql}) AS copy")
    )


def sample_by_hash(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of ``columns``, regardless of partitioning.

    A plain top-k would collect ``size`` rows from every task. Instead, the hashes are first counted
    in log-scale buckets, and the scan is filtered to the lowest buckets needed to fill the sample.
    """
    row_hash = F.xxhash64(*columns)
    bucket = F.floor(F.log2(F.shiftright(row_hash, 2) + 2**61 + 1))
    histogram = df.groupBy(bucket).agg(F.count("*"), F.max(row_hash)).collect()
    remaining = size
    for _, row_count, max_hash in sorted(histogram):
        remaining -= row_count
        if remaining <= 0:
            df = df.filter(row_hash <= max_hash)
            break
    return df.orderBy(row_hash).limit(size)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bisect_right(
    bounds: Sequence[int], value: Column, element_type: str = "bigint"
) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
