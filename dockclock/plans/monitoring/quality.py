"""Data quality checks for the raw ERP tables and feeds."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators import milestones, quality
from dockclock.operators.erp_messages import ERP_TOPICS, compute_field_conformance
from dockclock.operators.keyed import union_all
from dockclock.operators.setup_files import parse_declared_fields
from dockclock.session import run_concurrently
from dockclock.sources.folders import Folder
from dockclock.sources.tables import SCHEMAS, Dirs, Tables

logger = logging.getLogger(__name__)

# The branch and order number columns of each landed table.
LANDED_TABLE_ORDER_COLUMNS = {
    "raw_oeordh": ("brnch", "order_no"),
    "raw_oeordl": ("lbrnch", "lorder"),
    "raw_wmopckh": ("obr", "ono"),
    "raw_otslog": ("olbran", "olord"),
}


def _read_with_actual_schema(tables: Tables, name: str) -> DataFrame:
    """Read a table with its stored schema. If it is missing, warn and return an empty DataFrame."""
    if name in tables.outputs:
        df = tables[name]
    elif Folder(tables.spark, tables.path(name)).exists():
        df = tables.spark.read.parquet(tables.path(name))
    else:
        logger.warning("expected table %s is missing", name)
        return tables.spark.createDataFrame([], SCHEMAS[name])
    logger.info("%s: %s", name, ", ".join(" ".join(column) for column in df.dtypes))
    return df


def landed_table_audit(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Report each landed table's size, duplicates, orphans and freshness, and log its schema."""
    tables = Tables(spark, data_dir)
    dfs = run_concurrently(
        spark,
        *(
            partial(_read_with_actual_schema, tables, name)
            for name in LANDED_TABLE_ORDER_COLUMNS
        ),
    )
    dfs_by_name = dict(zip(LANDED_TABLE_ORDER_COLUMNS, dfs, strict=True))
    return union_all(
        *(
            quality.audit_table(
                dfs_by_name[name], *order_columns, dfs_by_name["raw_oeordh"]
            ).selectExpr(f"'{name}' AS table_name", "*")
            for name, order_columns in LANDED_TABLE_ORDER_COLUMNS.items()
        )
    )


def event_order_check(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Find out-of-order milestones, which indicate clock skew or an incorrect scan."""
    return milestones.find_out_of_order_milestones(
        Tables(spark, data_dir)["raw_otslog"]
    )


def event_arrival_lag(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute event arrival lag per branch. Late-arriving events cause false SLA breaches."""
    return quality.compute_arrival_lag(Tables(spark, data_dir)["raw_otslog"])


def erp_field_conformance(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compare ERP messages with their declared schemas to find unused, invalid and new fields."""
    tables = Tables(spark, data_dir)
    return compute_field_conformance(
        tables.messages(*ERP_TOPICS), parse_declared_fields(tables["setup_files"])
    )


def bus_topic_status(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Summarize progress per topic partition to detect stalled or overloaded partitions."""
    return quality.summarize_partitions(Tables(spark, data_dir)["bus_messages"])
