"""Order classification, milestone timestamps and SLA evaluation from the landed ERP tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import LAST_SIX_HOURS, SNAPSHOT_TIME
from dockclock.functions.filters import ALL_TIME, TimeRange, equals
from dockclock.operators import classification, milestones, records, targets
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import union_all
from dockclock.operators.milestones import MILESTONE_COLUMNS
from dockclock.operators.targets import TARGET_COLUMNS
from dockclock.sources.partitions import by_day, by_order_block
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

EVALUATION_COLUMNS = [*ORDER_KEY, "order_type", *MILESTONE_COLUMNS, *TARGET_COLUMNS]
EVALUATION = Table("order_evaluation", tuple(ORDER_KEY), by_order_block("order_id"))
ORDER_RECORDS = Table("order_sla_records", partitioning=by_day("order_created_ts"))
DETAIL_PERIOD = LAST_SIX_HOURS.without_end()

_SOURCE_FIELDS = {
    "raw_oeordh": "brnch AS branch_id, order_no AS order_id, cusno AS customer_no, "
    "otype AS order_kind, rstat AS record_state, dlvrcd AS ship_method",
    "raw_oeordl": "lbrnch AS branch_id, lorder AS order_id, lline AS line_no, "
    "rstat AS record_state, iexch AS exchange_flag, boqty AS backorder_qty",
    "raw_wmopckh": "obr AS branch_id, ono AS order_id, oco AS company, owhse AS warehouse",
    "raw_otslog": "olbran AS branch_id, olord AS order_id, oltran AS event_code, "
    "oltdat AS event_date, olttim AS event_time",
}


def load_classified_orders(tables: Tables) -> DataFrame:
    """Load active sales orders with all header columns and their order type."""
    return classification.classify_active_orders(
        tables["raw_oeordh"], tables["raw_oeordl"], tables.lookup_table("ship_meth")
    )


def load_order_lifecycles(tables: Tables) -> DataFrame:
    """Load the orders from :func:`load_classified_orders` with their milestone timestamps."""
    return milestones.build_lifecycles(
        load_classified_orders(tables), tables["raw_otslog"]
    )


def load_evaluated_orders(tables: Tables) -> DataFrame:
    """Load SLA-eligible order lifecycles with their targets. This is the base of all SLA jobs."""
    return targets.evaluate(load_order_lifecycles(tables), tables["sla_config"])


def load_current_evaluation(tables: Tables) -> DataFrame:
    """Read ``EVALUATION_COLUMNS`` from the feed's table, or else derive them from the event log."""
    if EVALUATION.name in tables.outputs:
        return tables[EVALUATION.name]
    return load_evaluated_orders(tables).selectExpr(*EVALUATION_COLUMNS)


def load_order_records(tables: Tables, period: TimeRange = ALL_TIME) -> DataFrame:
    """Load the SLA records of orders created in a period."""
    return tables.written_or(
        ORDER_RECORDS,
        lambda: records.build_order_records(load_evaluated_orders(tables)),
        period,
    )


def order_backorders(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Return the backorder flag and backordered quantity of each order with a valid line."""
    lines_df = Tables(spark, data_dir)["raw_oeordl"]
    return classification.summarize_backorders(
        classification.filter_valid_lines(lines_df)
    )


def order_classification(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Assign each active sales order the order type that determines its SLA."""
    tables = Tables(spark, data_dir)
    orders_df = classification.classify_orders(
        classification.filter_active_sales(tables["raw_oeordh"]),
        tables.lookup_table("ship_meth"),
        order_backorders(spark, data_dir),
    )
    return orders_df.selectExpr(
        *ORDER_KEY,
        "dlvrcd AS ship_method",
        "route_type",
        "base_order_type",
        "has_backorder",
        "total_backorder_qty",
        "order_type",
    )


def order_source_rows(
    spark: SparkSession,
    data_dir: Dirs,
    branch: int | None = None,
    order: int | None = None,
) -> DataFrame:
    """Return the raw fields the rules use, with readable aliases, to trace an order's result."""
    tables = Tables(spark, data_dir)
    source_df = union_all(
        *(
            tables[name].selectExpr(f"'{name}' AS table_name", *fields.split(", "))
            for name, fields in _SOURCE_FIELDS.items()
        )
    )
    return source_df.filter(equals("branch_id", branch) & equals("order_id", order))


def order_lifecycle(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Derive each active order's created, picked, staged and shipped times from the event log."""
    lifecycles_df = load_order_lifecycles(Tables(spark, data_dir))
    return lifecycles_df.selectExpr(
        *ORDER_KEY, "order_type", "has_backorder", *MILESTONE_COLUMNS
    )


def order_lifecycle_legacy(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Derive types and milestones for all headers using the legacy rules, for older reports.

    Under those rules, an order with no creation event has a null creation time.
    """
    tables = Tables(spark, data_dir)
    orders_df = classification.classify_by_legacy_rules(
        tables["raw_oeordh"], tables["raw_oeordl"], tables.lookup_table("ship_meth")
    )
    return orders_df.join(
        milestones.aggregate_first_events(tables["raw_otslog"]), ORDER_KEY, "left"
    ).selectExpr(
        *ORDER_KEY, "base_order_type", "has_backorder", "order_type", *MILESTONE_COLUMNS
    )


def sla_targets_legacy(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Return legacy lifecycles with their four targets, including backorders and undated orders."""
    lifecycles_df = order_lifecycle_legacy(spark, data_dir)
    with_targets_df = targets.with_targets(
        lifecycles_df, Tables(spark, data_dir)["sla_config"]
    )
    return with_targets_df.selectExpr(*EVALUATION_COLUMNS).drop(
        "stage_complete_sla_minutes"
    )


def order_event_timeline(
    spark: SparkSession,
    data_dir: Dirs,
    branch: int | None = None,
    order_id: int | None = None,
) -> DataFrame:
    """List events chronologically for one order or all orders, to debug unexpected lifecycles."""
    events_df = Tables(spark, data_dir)["raw_otslog"]
    return milestones.build_timelines(
        events_df.filter(equals("olbran", branch) & equals("olord", order_id))
    )


def sla_evaluation(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Return each SLA-eligible order with its milestones and its five effective targets."""
    return load_evaluated_orders(Tables(spark, data_dir)).selectExpr(
        *EVALUATION_COLUMNS
    )


def sla_target_lookup(
    spark: SparkSession,
    data_dir: Dirs,
    order_type: str,
    order_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Look up the SLA targets for an order of ``order_type`` placed at ``order_time``."""
    return targets.lookup_targets(
        Tables(spark, data_dir)["sla_config"], order_type, order_time
    )


def sla_deadlines(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Compute the pick, stage, pack and ship deadlines of each evaluated order."""
    return targets.compute_deadlines(load_evaluated_orders(Tables(spark, data_dir)))


def order_sla_record(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Write each order's current status, durations and SLA ratings, partitioned by order date."""
    records_df = records.build_order_records(
        load_evaluated_orders(Tables(spark, data_dir))
    )
    return Store(spark, out_dir).replace(ORDER_RECORDS, records_df)


def sla_dashboard_summary(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Summarize workflow status and delayed order counts by order type."""
    return records.summarize_workflow(load_order_records(Tables(spark, data_dir)))


def sla_order_details(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = DETAIL_PERIOD,
    count: int = 500,
) -> DataFrame:
    """Return the latest orders in a period for each order type and current status selection."""
    return records.get_latest_records(
        load_order_records(Tables(spark, data_dir), period), count
    )


def order_status_series(
    spark: SparkSession,
    data_dir: Dirs,
    period: TimeRange = ALL_TIME,
    order_type: str | None = None,
    current_status: str | None = None,
) -> DataFrame:
    """Return each order's three SLA ratings by creation time, for the order-level trend chart."""
    condition = equals("order_type", order_type) & equals(
        "current_status", current_status
    )
    records_df = load_order_records(Tables(spark, data_dir), period).filter(condition)
    return records_df.drop(*records.DURATION_SECONDS)
