"""SQL catalog for dashboards and analysts: tables, derived views and business rule functions."""

from datetime import datetime

from pyspark.sql import SparkSession

from dockclock.defaults import SNAPSHOT_TIME
from dockclock.functions import rules, times
from dockclock.operators import breaches, history, records, targets
from dockclock.operators.milestones import with_event_time
from dockclock.plans.fulfilment.reports import fulfilment_report
from dockclock.plans.sla import orders
from dockclock.sources.tables import OPTIONAL_TABLES, SCHEMAS, Dirs, Tables

_STANDARD_MINUTES_CASES = " ".join(
    f"WHEN '{step}' THEN {rules.standard_minutes('type_name', step)}"
    for step in rules.SlaTargets._fields
)

# SQL UDF signatures and bodies. Spark inlines them, so there is no per-row call overhead.
SQL_FUNCTIONS = {
    "event_time(day INT, time STRING)": times.event_time("day", "time"),
    "header_date(number INT)": times.header_date("number"),
    "time_bucket(seconds INT, time TIMESTAMP)": times.floor_time("time", "seconds"),
    "base_order_type(cusno BIGINT, route_type STRING)": rules.order_type(
        "cusno", "route_type"
    ),
    "route_label(route_type STRING)": rules.route_label("route_type"),
    "standard_minutes(type_name STRING, step STRING)": f"CASE step {_STANDARD_MINUTES_CASES} END",
    "sla_status(seconds BIGINT, minutes INT)": rules.sla_status("seconds", "minutes"),
    "history_status(seconds BIGINT, minutes INT)": rules.history_status(
        "seconds", "minutes"
    ),
    "sla_targets(type_name STRING, order_time TIMESTAMP) RETURNS TABLE": f"""
        SELECT {', '.join(targets.TARGET_COLUMNS)} FROM sla_targets_by_hour
        WHERE order_type = type_name AND order_hour = {times.utc_hour('order_time')}""",
}


def register(
    spark: SparkSession, data_dir: Dirs, as_of: datetime = SNAPSHOT_TIME
) -> None:
    """Register temporary views over ``data_dir`` and the SQL UDFs. Views are evaluated lazily."""
    tables = Tables(spark, data_dir)
    evaluation_df = orders.sla_evaluation(spark, data_dir)
    required_tables = (name for name in SCHEMAS if name not in OPTIONAL_TABLES)
    views = {name: tables[name] for name in (*required_tables, *tables.outputs)} | {
        "order_events": with_event_time(tables["raw_otslog"]),
        "order_backorders": orders.order_backorders(spark, data_dir),
        "order_classification": orders.order_classification(spark, data_dir),
        "order_lifecycle": orders.order_lifecycle(spark, data_dir),
        "sla_targets_by_hour": targets.get_targets_by_hour(tables["sla_config"]),
        "sla_evaluation": evaluation_df,
        "sla_breach_realtime": breaches.with_realtime_states(evaluation_df, as_of),
        "sla_breach_history": breaches.with_historical_states(evaluation_df),
        "sla_breach_reporting": breaches.build_breach_report(evaluation_df, as_of),
        "sla_breaches_5min": breaches.count_breaches_per_bucket(evaluation_df, as_of),
        "order_sla_record": records.build_order_records(evaluation_df),
        "stage_history": history.build_status_history(evaluation_df),
        "fulfilment_report": fulfilment_report(spark, data_dir),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
