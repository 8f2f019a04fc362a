"""Decoding of archived binary ERP messages into a single wide, typed table."""

from pyspark.sql import DataFrame, SparkSession

from dockclock.functions.filters import is_one_of
from dockclock.functions.text import quoted_name
from dockclock.operators.erp_messages import (
    ERP_TOPICS,
    column_name,
    resolve_common_column_types,
)
from dockclock.operators.keyed import union_all
from dockclock.sources.registry import SchemaHistory, parse_registry_export
from dockclock.sources.tables import KAFKA_METADATA_COLUMNS, Dirs, Tables
from dockclock.sources.wire import decode_frames


def decode_binary_feeds(messages: DataFrame, schemas: SchemaHistory) -> DataFrame:
    """Decode each message into a row with one column per field of its topic's latest schema.

    ``schema_id`` identifies the writer schema and ``record_key`` holds the message key as JSON. Key
    fields missing from an older record's value are filled from its key. Messages that fail to
    decode are kept with a ``fault`` and null values; key decoding errors go in ``key_fault``.
    """
    feeds = [feed for feed in map(schemas.feed, ERP_TOPICS) if feed.key and feed.value]
    column_types = resolve_common_column_types(feeds)

    def decode_topic(topic: str) -> DataFrame:
        def build_column_expr(field: str) -> str:
            name = column_name(field)
            sql_type = column_types[column_name(field)]
            value, key = (
                f"CAST({s}.{quoted_name(field)} AS {sql_type})"
                for s in ("value", "key")
            )
            if field in schemas.latest(topic, "key"):
                value = f"if(value_fault IS NULL, coalesce({value}, {key}), NULL)"
            return f"{value} AS {quoted_name(name)}"

        topic_messages = messages.filter(f"kafka_topic = '{topic}'")
        return decode_frames(topic_messages, schemas, topic).selectExpr(
            *KAFKA_METADATA_COLUMNS,
            "value_fault AS fault",
            "key_fault",
            "value_schema_id AS schema_id",
            "to_json(key) AS record_key",
            *map(build_column_expr, schemas.latest(topic, "value")),
        )

    topics = [feed.topic for feed in feeds]
    unmatched_df = messages.filter(~is_one_of("kafka_topic", topics))
    no_schema_df = unmatched_df.selectExpr(
        *KAFKA_METADATA_COLUMNS, "'no schema' AS fault"
    )
    return union_all(no_schema_df, *map(decode_topic, topics))


def erp_binary_feed_decode(spark: SparkSession, data_dir: Dirs) -> DataFrame:
    """Decode the archived binary ERP messages using each message's writer schema."""
    tables = Tables(spark, data_dir)
    messages = tables["erp_frames"].toDF(*KAFKA_METADATA_COLUMNS, "msg_key", "payload")
    return decode_binary_feeds(messages, parse_registry_export(tables["erp_schemas"]))
