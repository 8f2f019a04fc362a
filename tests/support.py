"""Shared test helpers for local Spark sessions, DuckDB queries and result comparison."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockclock.sources.tables import SCHEMAS

_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC"
)


def create_local_session(tmp_dir: Path) -> SparkSession:
    """Create a local SparkSession in a non-UTC time zone, which must not affect any job's output."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def require_sample_folder(scale: str) -> str:
    """One of the folders of sample tables. A test that needs it is skipped where there is none."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    folder = Path(os.environ["TEST_DATA_DIR"]) / scale
    if not folder.is_dir():
        pytest.skip(f"TEST_DATA_DIR has no folder {scale}")
    return str(folder)


def run_sql(folder: str | Path, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query on the tables in ``folder``. ``overrides`` replaces or adds tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in {*SCHEMAS, *overrides}:
            path = Path(folder) / f"{name}.parquet"
            if name in overrides:
                conn.register(name, overrides[name])
            elif path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(rows, key=sort_key)


def column(df: DataFrame, name: str, by: str) -> dict:
    """Collect column ``name`` into a dict keyed by column ``by``, which must be unique."""
    rows = collect_sorted_rows(df.select(by, name))
    assert len(rows) == len(dict(rows)), f"{by} is not unique"
    return dict(rows)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual_table, expected_table = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert list(map(str, actual_table.schema.types)) == list(
        map(str, expected_table.schema.types)
    )
    actual_rows = collect_sorted_rows(actual_table)
    expected_rows = collect_sorted_rows(expected_table)
    rows_match = len(actual_rows) == len(expected_rows) and all(
        all(map(_is_close, left, right))
        for left, right in zip(actual_rows, expected_rows, strict=True)
    )
    assert rows_match, (
        f"surplus: {list(Counter(actual_rows) - Counter(expected_rows))[:5]}, "
        f"missing: {list(Counter(expected_rows) - Counter(actual_rows))[:5]}"
    )
