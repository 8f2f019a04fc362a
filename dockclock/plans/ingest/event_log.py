"""Maintenance jobs for the order event log."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.functions.rules import CREATED
from dockclock.operators.erp_messages import EVENT_FIELDS, EVENT_TOPIC, decode_events
from dockclock.operators.keyed import semi_join
from dockclock.operators.milestones import HAS_ORDER_KEY, with_event_time
from dockclock.plans.ingest.lookups import register_schemas
from dockclock.sources.landed import EVENT_LOG
from dockclock.sources.partitions import by_day
from dockclock.sources.store import Store, Table
from dockclock.sources.tables import Dirs, Tables

TIMED_EVENT_LOG = Table(EVENT_LOG.name, partitioning=by_day("event_ts"))


def event_time_backfill(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Write the full event log with a parsed ``event_ts`` timestamp, partitioned by event date.

    Rows whose date or time cannot be parsed are kept in a separate partition.
    """
    events = with_event_time(Tables(spark, data_dir)["raw_otslog"])
    written_df = Store(spark, out_dir).replace(TIMED_EVENT_LOG, events)
    return written_df.select(
        "olbran", "olord", "oltran", "oltdat", "olttim", "event_ts"
    )


def filter_complete_histories(events: DataFrame) -> DataFrame:
    """Keep the events of orders whose creation event is present, implying a complete history."""
    creation_events = events.filter(f"{HAS_ORDER_KEY} AND {CREATED.is_event}")
    return semi_join(events, creation_events.select(*EVENT_LOG.keys).distinct())


def order_log_reload(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Replace the stored events of every order that the feed replayed from its creation event.

    The log in ``out_dir`` is initialized from the stored log. The delete and insert are applied as
    a single atomic upsert that writes only the new events.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    schema = register_schemas(tables, store).feed(EVENT_TOPIC)
    decoded = decode_events(tables.messages(EVENT_TOPIC), schema).drop(
        "msg_key", "payload"
    )
    with store.commit() as commit:
        if EVENT_LOG not in commit:
            commit.replace(EVENT_LOG, with_event_time(tables["raw_otslog"]))
        events = commit.hold(decoded).filter("reason IS NULL").drop("reason")
        commit.upsert(
            EVENT_LOG,
            filter_complete_histories(events).selectExpr("*", "true AS reloaded"),
        )
    return commit.read(EVENT_LOG).selectExpr(
        *EVENT_FIELDS, "received_at", "coalesce(reloaded, false) AS reloaded"
    )
