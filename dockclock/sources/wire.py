"""Decoding of the ERP feeds' binary wire format.

A frame consists of a zero magic byte, the four-byte writer schema id, and an Avro record. Each
record is decoded with its writer schema and resolved to the topic's latest schema.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.avro_records import decode_avro_records
from dockclock.functions.text import quoted_name
from dockclock.operators.setup_files import FIELD_TYPES
from dockclock.sources.registry import SchemaHistory, SchemaVersion
from dockclock.sources.tables import KAFKA_METADATA_COLUMNS

# Type promotions that Avro allows, as (writer type, reader type).
_TYPE_PROMOTIONS = {("int", "long"), ("int", "double"), ("long", "double")}


def _is_schema_compatible(
    writer_schema: Mapping[str, str], reader_schema: Mapping[str, str]
) -> bool:
    type_pairs = (
        (writer_schema[f], reader_schema[f])
        for f in writer_schema.keys() & reader_schema.keys()
    )
    return all(old == new or (old, new) in _TYPE_PROMOTIONS for old, new in type_pairs)


def _with_decoded_record(
    messages: DataFrame,
    frame_col: str,
    history: Sequence[SchemaVersion],
    output_col: str,
) -> DataFrame:
    """Decode ``frame_col`` into ``output_col``, and add its ``_schema_id`` and ``_fault`` columns."""
    reader_schema = history[-1].fields
    writer_schemas = {
        v.schema_id: v.fields
        for v in history
        if _is_schema_compatible(v.fields, reader_schema)
    }
    sql_types = {
        quoted_name(field): FIELD_TYPES[field_type]
        for field, field_type in reader_schema.items()
    }
    target_ddl = ", ".join(
        f"{field}: {sql_type}" for field, sql_type in sql_types.items()
    )
    raw_ddl = ", ".join(
        f"{field}: {t.replace('STRING', 'BINARY')}" for field, t in sql_types.items()
    )

    @F.arrow_udf(f"struct<{raw_ddl}>")
    def decode_records(records: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_avro_records(records, schema_ids, writer_schemas, reader_schema)

    schema_id_col = f"{output_col}_schema_id"
    utf8_checks = [
        f"is_valid_utf8(string({output_col}.{f}))"
        for f, t in sql_types.items()
        if t == "STRING"
    ]
    return (
        messages.selectExpr(
            "*",
            f"""CASE WHEN length({frame_col}) >= 5 AND substr({frame_col}, 1, 1) = X'00'
                THEN bigint(conv(hex(substr({frame_col}, 2, 4)), 16, 10)) END AS {schema_id_col}""",
        )
        .withColumn(
            output_col, decode_records(F.expr(f"substr({frame_col}, 6)"), schema_id_col)
        )
        .selectExpr(
            f"* EXCEPT ({output_col})",
            f"CAST({output_col} AS struct<{target_ddl}>) AS {output_col}",
            f"""CASE WHEN {frame_col} IS NULL THEN 'empty'
                WHEN {schema_id_col} IS NULL THEN 'not a frame'
                WHEN {schema_id_col} NOT IN ({', '.join(map(str, writer_schemas))}) THEN 'unusable schema'
                WHEN false IN ({', '.join([f'{output_col} IS NOT NULL', *utf8_checks])}) THEN 'damaged'
                END AS {output_col}_fault""",
        )
    )


def decode_frames(
    messages: DataFrame, registry: SchemaHistory, topic: str
) -> DataFrame:
    """Decode the binary ``msg_key`` and ``payload`` frames of one topic's messages.

    Adds the structs ``key`` and ``value``, each with its writer schema id. If decoding fails, the
    struct is null and ``key_fault`` or ``value_fault`` gives the reason. Also supports streaming
    DataFrames.
    """
    for part, frame_col in (("key", "msg_key"), ("value", "payload")):
        messages = _with_decoded_record(
            messages, frame_col, registry.history(topic, part), part
        )
    return messages.withColumns(
        {part: F.expr(f"nvl2({part}_fault, NULL, {part})") for part in ("key", "value")}
    )


def to_json_messages(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded frames to the JSON messages that the sinks expect.

    A frame that failed to decode is passed through hex-encoded, so that it is dead-lettered.
    """
    return decoded_df.selectExpr(
        *KAFKA_METADATA_COLUMNS,
        "coalesce(to_json(key), hex(msg_key)) AS msg_key",
        "coalesce(to_json(value), hex(payload)) AS payload",
    )
