"""Streaming sinks that write the ERP change feeds to tables.

Records are upserted as full rows by message key, and events are appended. Every row includes its
Kafka metadata columns, and a table's schema evolves when its feed declares a new field.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.functions.text import quoted_name
from dockclock.operators import erp_messages
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.erp_messages import ERP_TOPICS, EVENT_TOPIC, RECORD_TOPICS
from dockclock.operators.keyed import get_latest_per_key, union_all
from dockclock.operators.milestones import with_event_time
from dockclock.plans.ingest.lookups import register_schemas
from dockclock.session import run_concurrently
from dockclock.sources.landed import (
    EVENT_LOG,
    FEED_CARRIERS,
    FEED_ROUTES,
    LOOKUP_COLUMNS,
    TOPIC_TABLES,
)
from dockclock.sources.partitions import by_day
from dockclock.sources.registry import SchemaRegistry
from dockclock.sources.store import Commit, Table
from dockclock.sources.tables import KAFKA_METADATA_COLUMNS, Dirs, Tables
from dockclock.streaming.incremental import lookup_stored_rows
from dockclock.streaming.job import MessageJob

VALID_MESSAGES = Table("valid_messages")
RAW_RECORDS = Table("raw_erp_records", partitioning=by_day("received_at"))

_KAFKA_POSITION = "struct(kafka_offset, kafka_partition)"

# Order key columns for each feed. Picks are attributed to the warehouse that performs them.
_ORDER_COLUMNS = {
    "oeordh": ("brnch", "order_no"),
    "oeordl": ("lbrnch", "lorder"),
    "wmopckh": ("owhse", "ono"),
    "otslog": ("olbran", "olord"),
}


def _copy_marker_key(table: Table) -> str:
    return f"{table.name} copied in commit"


def get_affected_order_keys(
    accepted: dict[str, DataFrame], commit: Commit
) -> DataFrame:
    """Return the distinct order keys referenced by a micro-batch's messages."""
    key_dfs = (
        accepted[topic].select(*columns).toDF(*ORDER_KEY)
        for topic, columns in _ORDER_COLUMNS.items()
        if topic in accepted
    )
    return commit.hold(union_all(*key_dfs).dropna().distinct())


def landed_rows(
    orders: DataFrame, topics: Sequence[str], commit: Commit
) -> list[DataFrame]:
    """Look up the rows for the given order keys in each topic's table."""
    lookups = (
        partial(commit.lookup, TOPIC_TABLES[topic], orders.toDF(*_ORDER_COLUMNS[topic]))
        for topic in topics
    )
    return run_concurrently(commit.spark, *lookups)


class ErpJob(MessageJob):
    """Base class for jobs that consume ERP topics. Loads the declared schemas once per run."""

    @cached_property
    def registry(self) -> SchemaRegistry:
        """The registry of feed schemas, stored alongside the job's tables."""
        return register_schemas(self.tables, self.store)

    def data_columns(self, topic: str) -> dict[str, str]:
        """Return the data column names and types of a topic's table before schema evolution."""
        table = TOPIC_TABLES[topic]
        return LOOKUP_COLUMNS.get(table) or {
            field.name: field.dataType.simpleString()
            for field in self.tables.schema(table.name)
            if field.name not in KAFKA_METADATA_COLUMNS
        }


class FeedValidator(ErpJob):
    """Validates all ERP messages, passing valid ones on unchanged and dead-lettering the rest."""

    topics = ERP_TOPICS

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        validated_df = erp_messages.validate_messages(
            messages, self.registry.feed(topic)
        )
        return validated_df.selectExpr("*", "struct(msg_key, payload) AS message")

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        valid_df = union_all(*accepted.values())
        commit.append(
            VALID_MESSAGES, valid_df.selectExpr(*KAFKA_METADATA_COLUMNS, "message.*")
        )

    def result(self) -> DataFrame:
        return self.dead_letters()


class RawFanIn(ErpJob):
    """Appends every record version from the five record feeds to one wide table."""

    topics = RECORD_TOPICS

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        column_types = erp_messages.resolve_common_column_types(
            map(self.registry.feed, self.topics)
        )
        return erp_messages.decode_values(
            messages, self.registry.feed(topic), column_types
        )

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        rows = union_all(*accepted.values()).selectExpr("*", "'kafka' AS ingest_source")
        # Group the columns by feed, matching the column order of each feed's own table.
        column_order = [*KAFKA_METADATA_COLUMNS, "ingest_source"]
        for topic, decoded_df in accepted.items():
            column_order += [
                name for name in self.data_columns(topic) if name in decoded_df.columns
            ]
            column_order += decoded_df.columns
        commit.append(
            RAW_RECORDS, rows.selectExpr(*map(quoted_name, dict.fromkeys(column_order)))
        )

    def result(self) -> DataFrame:
        return self.store.read(RAW_RECORDS)


class TableSinks(ErpJob):
    """Writes each topic to its own table. Non-lookup tables are seeded from the source tables."""

    def prepare(self, commit: Commit) -> None:
        def seed_table(table: Table) -> None:
            source_df = self.tables[table.name].withColumn("from_feed", F.lit(False))
            commit.replace(
                table, with_event_time(source_df) if table == EVENT_LOG else source_df
            )

        tables = (TOPIC_TABLES[topic] for topic in self.topics)
        missing_tables = [
            table
            for table in tables
            if table not in LOOKUP_COLUMNS and table not in commit
        ]
        run_concurrently(
            self.spark,
            lambda: self.registry,
            *(partial(seed_table, t) for t in missing_tables),
        )
        commit.marks |= {
            _copy_marker_key(table): commit.number + 1 for table in missing_tables
        }

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        schema = self.registry.feed(topic)
        if topic == EVENT_TOPIC:
            return erp_messages.decode_events(messages, schema)
        keys = TOPIC_TABLES[topic].keys
        return erp_messages.decode_records(
            messages, schema, keys, self.data_columns(topic)
        )

    def apply(self, accepted: dict[str, DataFrame], commit: Commit) -> None:
        def write_topic(topic: str) -> None:
            table = TOPIC_TABLES[topic]
            rows = accepted[topic].selectExpr("*", "true AS from_feed")
            if topic == EVENT_TOPIC:
                commit.append(table, rows)
                return
            # Seeded rows never take precedence over a message, so skip the initial copy's files.
            since_seed = commit.written_after(
                table, commit.marks.get(_copy_marker_key(table), 0)
            )
            existing_df = lookup_stored_rows(since_seed, table, rows).filter(
                "from_feed"
            )
            commit.upsert(
                table,
                get_latest_per_key(
                    union_all(existing_df, rows), table.keys, _KAFKA_POSITION
                ),
            )

        run_concurrently(
            self.spark, *(partial(write_topic, topic) for topic in accepted)
        )

    def result(self) -> DataFrame:
        rows = self.store.read(TOPIC_TABLES[self.topics[0]])
        metadata_columns = ", ".join(KAFKA_METADATA_COLUMNS)
        return rows.selectExpr(
            f"* EXCEPT (from_feed, {metadata_columns})", *KAFKA_METADATA_COLUMNS
        )


class HeaderSink(TableSinks):
    """Upserts order headers."""

    topics = ("oeordh",)


class LineSink(TableSinks):
    """Upserts order lines."""

    topics = ("oeordl",)


class PickSink(TableSinks):
    """Upserts pick headers."""

    topics = ("wmopckh",)


class OrderRecordSinks(TableSinks):
    """Upserts headers, lines and picks in a single commit so the tables stay consistent."""

    topics = ("oeordh", "oeordl", "wmopckh")


class EventSink(TableSinks):
    """Appends order events to the event log without deduplicating them."""

    topics = (EVENT_TOPIC,)

    def result(self) -> DataFrame:
        appended_df = self.store.read(EVENT_LOG).filter("from_feed")
        trailing_columns = ("event_ts", *KAFKA_METADATA_COLUMNS)
        return appended_df.selectExpr(
            f"* EXCEPT (from_feed, oluser, {', '.join(trailing_columns)})",
            *trailing_columns,
        )


class LookupSinks(TableSinks):
    """Creates the route and carrier lookup tables from their feeds and upserts later changes."""

    topics = ("dl_rte", "ship_code")

    def result(self) -> DataFrame:
        snapshot = self.store.snapshot()
        rows = union_all(
            snapshot.read(FEED_ROUTES).selectExpr("*", "string(rteid) AS lookup_key"),
            snapshot.read(FEED_CARRIERS).selectExpr("*", "carrier_key AS lookup_key"),
        )
        value_columns = (
            "branch",
            "ship_meth",
            "rte_type",
            "descr",
            "service",
            "carrier",
        )
        return rows.selectExpr(
            "kafka_topic", "lookup_key", *value_columns, "kafka_offset"
        )


def erp_dead_letters(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Validate pending ERP messages against their schemas and return all rejected messages."""
    return FeedValidator(Tables(spark, data_dir), out_dir).drain().result()


def erp_header_sink(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending order header changes and return the header table."""
    return HeaderSink(Tables(spark, data_dir), out_dir).drain().result()


def erp_line_sink(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending order line changes and return the line table."""
    return LineSink(Tables(spark, data_dir), out_dir).drain().result()


def erp_pick_sink(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending pick header changes and return the pick table."""
    return PickSink(Tables(spark, data_dir), out_dir).drain().result()


def erp_event_sink(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Append pending order events to the event log and return the rows ingested from the feed."""
    return EventSink(Tables(spark, data_dir), out_dir).drain().result()


def erp_lookup_sinks(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending route and carrier changes and return the union of both lookup tables."""
    return LookupSinks(Tables(spark, data_dir), out_dir).drain().result()


def erp_raw_fan_in(
    spark: SparkSession, data_dir: Dirs, out_dir: str | None = None
) -> DataFrame:
    """Append pending records from five ERP feeds to the wide raw table and return that table."""
    return RawFanIn(Tables(spark, data_dir), out_dir).drain().result()
