"""Jobs that load feed schemas, routes and carriers from the setup files."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators import setup_files
from dockclock.operators.classification import filter_active_sales
from dockclock.operators.keyed import aggregate
from dockclock.session import run_concurrently
from dockclock.sources.registry import SchemaRegistry, collect_declared_schemas
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

logger = logging.getLogger(__name__)

ROUTES = Table("ship_meth", setup_files.ROUTE_KEY)
REJECTED_ROUTE_LINES = Table("rejected_route_lines")


def register_schemas(tables: Tables, store: Store) -> SchemaRegistry:
    """Update the output directory's schema registry from the field lists in the setup files."""
    declared_fields = setup_files.parse_declared_fields(tables["setup_files"])
    return SchemaRegistry(store.folder).register(
        collect_declared_schemas(declared_fields)
    )


def field_spec_schemas(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Register each ERP feed's declared key and value schemas for the sinks; return the fields."""
    tables = Tables(spark, data_dir)
    register_schemas(tables, Store(spark, out_dir))
    return setup_files.parse_declared_fields(tables["setup_files"])


def _log_route_load(lines: DataFrame, routes: DataFrame) -> None:
    num_read, num_rejected = lines.selectExpr("count(*)", "count(reason)").first()
    logger.info(
        "%d lines read, %d loaded, %d rejected",
        num_read,
        num_read - num_rejected,
        num_rejected,
    )
    # Route types are single characters, so the cardinality is low enough to collect.
    logger.info(
        "routes per type: %s", dict(routes.groupBy("route_type").count().collect())
    )


def route_file_load(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the route table from the route file, for all reports that read from ``out_dir``.

    Invalid lines do not fail the load. They are written to a reject table with their line number
    and rejection reason.
    """
    with Store(spark, out_dir).commit() as commit:
        lines = commit.hold(
            setup_files.parse_route_lines(Tables(spark, data_dir)["setup_files"])
        )
        routes = setup_files.get_latest_routes(lines)
        rejected = lines.filter("reason IS NOT NULL").select(
            "line_no", "line_text", "reason"
        )
        run_concurrently(
            spark,
            partial(commit.replace, ROUTES, routes),
            partial(commit.replace, REJECTED_ROUTE_LINES, rejected),
            partial(_log_route_load, lines, routes),
        )
    return commit.read(ROUTES)


def missing_routes_insert(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Insert a route for each branch and delivery code used by orders but missing from the table.

    The table in ``out_dir`` is initialized from the stored routes. ``is_new`` flags inserted rows.
    """
    tables = Tables(spark, data_dir)
    file_routes = setup_files.get_latest_routes(
        setup_files.parse_route_lines(tables["setup_files"])
    )
    with Store(spark, out_dir).commit() as commit:
        if ROUTES not in commit:
            commit.replace(ROUTES, tables["ship_meth"])
        missing_routes = setup_files.derive_missing_routes(
            tables["raw_oeordh"], commit.read(ROUTES), file_routes
        )
        commit.append(ROUTES, missing_routes.selectExpr("*", "true AS is_new"))
    return commit.read(ROUTES).fillna({"is_new": False})


def carrier_order_counts(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Count active orders by branch, carrier and service. Unmatched codes get a null carrier."""
    tables = Tables(spark, data_dir)
    counts_by_code = aggregate(
        filter_active_sales(tables["raw_oeordh"]),
        ["brnch", "trim(dlvrcd) AS code"],
        "count(*) AS orders",
    )
    return aggregate(
        counts_by_code.join(
            setup_files.parse_carriers(tables["setup_files"]), "code", "left"
        ),
        ["brnch", "carrier", "service"],
        "sum(orders) AS order_count",
    )


def route_type_summary(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Count routes, unused routes and active orders per route type, including the null type."""
    tables = Tables(spark, data_dir)
    route_usage = aggregate(
        filter_active_sales(tables["raw_oeordh"]),
        ["brnch AS branch", "dlvrcd"],
        "count(*) AS orders",
    )
    return aggregate(
        tables["ship_meth"].join(route_usage, list(ROUTES.keys), "left"),
        ["route_type"],
        "count(*) AS route_count",
        "count_if(orders IS NULL) AS unused_routes",
        "coalesce(sum(orders), 0) AS live_orders",
    )
