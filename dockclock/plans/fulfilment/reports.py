"""Fulfilment reports that are fully recomputed from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators import fulfilment
from dockclock.operators.families import build_order_families
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

FULFILMENT_METRICS = Table("fulfilment_metrics")


def _load_warehouse_orders(tables: Tables, branch: int | None) -> DataFrame:
    return fulfilment.get_warehouse_orders(
        tables["raw_oeordh"],
        tables["raw_oeordl"],
        tables["raw_wmopckh"],
        tables.lookup_table("ship_meth"),
        branch=branch,
    )


def fulfilment_targets(
    spark: SparkSession, data_dir: Dirs, branch: int | None = None
) -> DataFrame:
    """Return orders that reached their branch warehouse, with report type and standard targets."""
    return fulfilment.build_target_rows(
        _load_warehouse_orders(Tables(spark, data_dir), branch)
    )


def fulfilment_report(
    spark: SparkSession, data_dir: Dirs, branch: int | None = None
) -> DataFrame:
    """Report each warehouse order's progress, milestone timestamps and SLA targets."""
    tables = Tables(spark, data_dir)
    progress = fulfilment.event_progress(tables["raw_otslog"])
    return fulfilment.build_report_rows(
        _load_warehouse_orders(tables, branch), progress
    )


def fulfilment_metrics(tables: Tables, branch: int | None = None) -> DataFrame:
    """Compute the rows of the fulfilment metrics table."""
    return fulfilment.build_metric_rows(
        _load_warehouse_orders(tables, branch), tables["raw_otslog"]
    )


def fulfilment_metrics_refresh(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Overwrite the fulfilment metrics table, which uses arrival time for each milestone.

    Readers see the previous version until the new one is complete.
    """
    metrics_df = fulfilment_metrics(Tables(spark, data_dir), branch)
    return Store(spark, out_dir).replace(FULFILMENT_METRICS, metrics_df)


def pick_order_roots(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Resolve every split order to its root order, at any hierarchy depth."""
    return build_order_families(Tables(spark, data_dir)["raw_wmopckh"])
