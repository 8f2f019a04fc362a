"""Impact analysis of a new route file version on existing orders."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import SNAPSHOT_TIME
from dockclock.functions import rules
from dockclock.operators import breaches, targets
from dockclock.operators.classification import ORDER_KEY
from dockclock.plans.ingest.lookups import ROUTES, route_file_load
from dockclock.plans.sla.orders import load_order_lifecycles
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

logger = logging.getLogger(__name__)

ROUTE_IMPACT = Table("route_reload_impact")


def _evaluate_route_version(
    orders_df: DataFrame, config_df: DataFrame, clock: datetime, suffix: str
) -> DataFrame:
    """Append ``suffix`` to the route and order type column names and add a matching delay flag."""
    is_sla_eligible = "order_created_ts IS NOT NULL AND NOT has_backorder"
    return targets.with_targets(orders_df, config_df, "left").selectExpr(
        f"* EXCEPT (route_type, order_type, {', '.join(targets.TARGET_COLUMNS)})",
        f"route_type AS route_type_{suffix}",
        f"order_type AS order_type_{suffix}",
        f"{is_sla_eligible} AND {breaches.is_delayed(clock)} AS delayed_{suffix}",
    )


def route_reload_impact(
    spark: SparkSession,
    data_dir: Dirs,
    out_dir: str | None = None,
    clock: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the route file and compare each active order's type and delay flag before and after.

    Routes do not affect milestones, so the event log is scanned once for both versions.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    route_file_load(spark, data_dir, store.folder.path)
    new_routes_df = Tables(spark, [tables.folder, store.folder.path]).lookup_table(
        ROUTES.name
    )
    new_type_expr = f"if(has_backorder, '{rules.BACKORDER}', {rules.order_type('cusno', 'route_type')})"
    reclassified_df = (
        _evaluate_route_version(
            load_order_lifecycles(tables), tables["sla_config"], clock, "before"
        )
        .join(
            new_routes_df.withColumnRenamed("branch", "branch_id"),
            ["branch_id", "dlvrcd"],
            "left",
        )
        .selectExpr("*", f"{new_type_expr} AS order_type")
    )
    impact_df = _evaluate_route_version(
        reclassified_df, tables["sla_config"], clock, "after"
    ).selectExpr(
        *ORDER_KEY,
        *(
            "route_type_before",
            "route_type_after",
            "order_type_before",
            "order_type_after",
        ),
        "order_type_before != order_type_after AS type_changed",
        *("delayed_before", "delayed_after"),
    )
    impact_df = store.replace(ROUTE_IMPACT, impact_df)
    logger.info("%d orders changed type", impact_df.filter("type_changed").count())
    return impact_df
