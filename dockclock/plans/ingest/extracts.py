"""Bulk loading of CSV extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.erp_messages import column_name
from dockclock.operators.keyed import aggregate, union_all
from dockclock.session import run_concurrently
from dockclock.sources.extracts import EXTRACT_FIELDS, read_extract
from dockclock.sources.landed import HEADERS, LINES, PICKS
from dockclock.sources.store import Store
from dockclock.sources.tables import SCHEMAS

EXTRACT_TABLES = {"headers": HEADERS, "lines": LINES, "picks": PICKS}


def count_order_lines_and_picks(
    headers: DataFrame, lines: DataFrame, picks: DataFrame
) -> DataFrame:
    """Add counts of lines, unflagged lines and picks to each order header."""
    line_counts = aggregate(
        lines,
        ["lbrnch AS brnch", "lorder AS order_no"],
        "count(*) AS line_count",
        "count_if(iexch = ' ') AS blank_flag_lines",
        "count_if(iexch IS NULL) AS null_flag_lines",
    )
    pick_counts = aggregate(
        picks, ["obr AS brnch", "ono AS order_no"], "count(*) AS pick_count"
    )
    return (
        headers.join(line_counts, ["brnch", "order_no"], "left")
        .join(pick_counts, ["brnch", "order_no"], "left")
        .fillna(0, ["line_count", "blank_flag_lines", "null_flag_lines", "pick_count"])
    )


def load_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the headers, lines and picks CSV directories into the landed tables.

    Returns the headers with their line and pick counts. Columns missing from the extracts are null.
    """

    def load_extract(kind: str) -> None:
        table = EXTRACT_TABLES[kind]
        empty_df = spark.createDataFrame([], SCHEMAS[table.name]).limit(0)
        commit.replace(
            table, union_all(empty_df, read_extract(spark, kind, f"{data_dir}/{kind}"))
        )

    with Store(spark, out_dir).commit() as commit:
        run_concurrently(
            spark, *(partial(load_extract, kind) for kind in EXTRACT_TABLES)
        )
    headers = commit.read(HEADERS).select(*map(column_name, EXTRACT_FIELDS["headers"]))
    return count_order_lines_and_picks(headers, commit.read(LINES), commit.read(PICKS))
