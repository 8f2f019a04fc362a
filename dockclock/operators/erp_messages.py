"""Validate ERP change messages against their declared schemas and decode them into rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from dockclock.functions import json_values as js
from dockclock.functions.text import quoted_name, sql_in_list
from dockclock.functions.times import parse_date_int
from dockclock.operators.keyed import aggregate, union_all
from dockclock.operators.milestones import with_event_time
from dockclock.operators.setup_files import FIELD_TYPES

EVENT_TOPIC = "otslog"
RECORD_TOPICS = ("oeordh", "oeordl", "wmopckh", "dl_rte", "ship_code")
ERP_TOPICS = (*RECORD_TOPICS, EVENT_TOPIC)

# Maps event log columns to their field names in the event feed.
EVENT_FIELDS = {
    "olbran": "branch",
    "olord": "order_number",
    "olodat": "order_date",
    "oltran": "event_code",
    "oltdat": "event_date",
    "olttim": "event_time",
}

# The carrier code appears in both the message key and the payload, and the table stores both.
_RENAMED_FIELDS = {"order_no": "ORDER", "carrier_key": "SHIP_METH"}

_JSON_SOURCE_COLUMNS = {"_key": "msg_key", "_value": "payload"}
_NUMBER_TYPES = ("INT", "BIGINT", "DOUBLE")
_SPARK_TYPES = {
    spark_type.simpleString().upper(): spark_type
    for spark_type in (
        IntegerType(),
        LongType(),
        DoubleType(),
        StringType(),
        BooleanType(),
    )
}


class FeedSchema(NamedTuple):
    """A topic's key and value schemas, each a mapping from field name to declared type."""

    topic: str
    key: Mapping[str, str]
    value: Mapping[str, str]


def column_name(field: str) -> str:
    """Return the column name for a message field. ORDER is renamed as it is a reserved word."""
    return "order_no" if field == "ORDER" else field.lower()


def field_name(column: str) -> str:
    """Return the source message field for a table column."""
    return _RENAMED_FIELDS.get(column, column.upper())


def _build_struct_type(field_types: Mapping[str, str]) -> StructType:
    return js.fields(
        **{name: _SPARK_TYPES[FIELD_TYPES[t]] for name, t in field_types.items()}
    )


def _cast_field(
    struct_column: str, field_types: Mapping[str, str], field: str, sql_type: str
) -> str:
    """Return SQL casting a ``_key`` or ``_value`` field to ``sql_type``, or null if incompatible.

    The feeds send most integers as doubles, such as 3.0.
    """
    source_type = FIELD_TYPES.get(field_types.get(field))
    target_type = sql_type.upper()
    if source_type == "DOUBLE" and target_type in ("INT", "BIGINT"):
        return js.extract_integer(
            _JSON_SOURCE_COLUMNS[struct_column], struct_column, field, target_type
        )
    if source_type == target_type or {source_type, target_type} <= set(_NUMBER_TYPES):
        return f"try_cast({struct_column}.{quoted_name(field)} AS {target_type})"
    return f"CAST(NULL AS {target_type})"


def _parse_and_validate(
    messages: DataFrame,
    schema: FeedSchema,
    column_exprs: Mapping[str, str],
    needs_key: bool = True,
) -> DataFrame:
    """Add a rejection ``reason`` and ``column_exprs``, which may read ``_key`` and ``_value``.

    Missing and undeclared value fields are allowed. Events are append-only, so their keys are never
    validated.
    """
    invalid_key_conditions = []
    parsed = js.with_json_object(
        messages, "payload", _build_struct_type(schema.value), "_value"
    )
    if needs_key and schema.topic != EVENT_TOPIC:
        parsed = js.with_json_object(
            parsed, "msg_key", _build_struct_type(schema.key), "_key"
        )
        invalid_key_conditions.append("_key IS NULL")
        for name, field_type in schema.key.items():
            sql_type = FIELD_TYPES["long" if field_type == "double" else field_type]
            invalid_key_conditions.append(
                f"{_cast_field('_key', schema.key, name, sql_type)} IS NULL"
            )
    return parsed.selectExpr(
        *map(quoted_name, messages.columns),
        f"""CASE WHEN payload IS NULL THEN 'empty' WHEN _value IS NULL THEN 'malformed'
            WHEN _value_mistyped THEN 'type' WHEN {js.any_of(invalid_key_conditions)} THEN 'key' END AS reason""",
        *(f"{expr} AS {quoted_name(name)}" for name, expr in column_exprs.items()),
    )


def validate_messages(messages: DataFrame, schema: FeedSchema) -> DataFrame:
    """Add a rejection ``reason`` to each message, which is null if the message is valid."""
    return _parse_and_validate(messages, schema, {})


def decode_records(
    messages: DataFrame,
    schema: FeedSchema,
    keys: Sequence[str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Add table columns to each message, reading ``keys`` from its key and others from its payload.

    ``column_types`` is the table's schema. Declared fields missing from it become new columns.
    """
    declared_columns = {
        column_name(name): (name, FIELD_TYPES[t]) for name, t in schema.value.items()
    }
    existing_columns = {
        name: (field_name(name), sql_type) for name, sql_type in column_types.items()
    }
    column_exprs = {}
    for name, (field, sql_type) in (declared_columns | existing_columns).items():
        source = ("_key", schema.key) if name in keys else ("_value", schema.value)
        column_exprs[name] = _cast_field(*source, field, sql_type)
    return _parse_and_validate(messages, schema, column_exprs)


def decode_events(messages: DataFrame, schema: FeedSchema) -> DataFrame:
    """Add the event log columns, including ``event_ts``, to each event feed message."""

    def cast_event_field(column: str, sql_type: str = "STRING") -> str:
        return _cast_field("_value", schema.value, EVENT_FIELDS[column], sql_type)

    column_exprs = {
        "olbran": cast_event_field("olbran", "BIGINT"),
        "olord": cast_event_field("olord", "BIGINT"),
        "olodat": parse_date_int(cast_event_field("olodat")),
        "oltran": cast_event_field("oltran"),
        "oltdat": parse_date_int(cast_event_field("oltdat")),
        "olttim": cast_event_field("olttim"),
    }
    for name in schema.value:
        if name not in EVENT_FIELDS.values():
            column_exprs.setdefault(column_name(name), f"_value.{quoted_name(name)}")
    return with_event_time(_parse_and_validate(messages, schema, column_exprs))


def resolve_common_column_types(schemas: Iterable[FeedSchema]) -> dict[str, str]:
    """Return the widest common SQL type for each column across the given feed schemas."""
    types_by_column = defaultdict(set)
    for schema in schemas:
        for name, field_type in schema.value.items():
            types_by_column[column_name(name)].add(FIELD_TYPES[field_type])

    def get_widest_type(types: set[str]) -> str:
        if types <= set(_NUMBER_TYPES):
            return max(types, key=_NUMBER_TYPES.index)
        return "STRING" if len(types) > 1 else types.pop()

    return {name: get_widest_type(types) for name, types in types_by_column.items()}


def decode_values(
    messages: DataFrame, schema: FeedSchema, column_types: Mapping[str, str]
) -> DataFrame:
    """Add each declared value field as a column, without validating the message key."""
    column_exprs = {
        column_name(
            name
        ): f"CAST(_value.{quoted_name(name)} AS {column_types[column_name(name)]})"
        for name in schema.value
    }
    return _parse_and_validate(messages, schema, column_exprs, needs_key=False)


def _profile_fields(messages: DataFrame) -> DataFrame:
    """Count occurrences (``times``) per topic, field and inferred type (``kind``).

    ``kind`` is the narrowest schema type that fits the value, or null for a JSON null. The row with
    a null ``field_name`` holds the topic's message count.
    """
    parsed = messages.selectExpr(
        "*", f"explode(array({js.parse_with_sentinel('payload')})) AS pair"
    )
    entries_expr = "map_entries(try_variant_get(pair, '$[0]', 'map<string, variant>'))"
    field_values = (
        parsed.filter(js.is_single_json_object("payload", "pair"))
        .selectExpr(
            "kafka_topic",
            f"inline(array_append({entries_expr}, NULL)) AS (field_name, value)",
        )
        .selectExpr("*", "schema_of_variant(value) AS held")
    )
    inferred_type_expr = """CASE WHEN held IS NULL OR held = 'VOID' THEN NULL
        WHEN held = 'STRING' THEN 'string'
        WHEN held = 'DOUBLE' OR startswith(held, 'DECIMAL') THEN 'double'
        WHEN held = 'BIGINT' THEN if(shiftright(bigint(value), 31) IN (0, -1), 'int', 'long')
        WHEN held = 'BOOLEAN' THEN 'boolean' ELSE 'nested' END AS kind"""
    return aggregate(
        field_values,
        ["kafka_topic", "field_name", inferred_type_expr],
        "count(*) AS times",
    )


def compute_field_conformance(
    messages: DataFrame, declared_fields: DataFrame
) -> DataFrame:
    """Count populated, empty and mistyped values for each declared or observed field of a topic.

    Payloads are scanned once into per-field counts, and only those counts are compared with the
    declared schemas.
    """
    declared_types = aggregate(
        declared_fields.filter("side = 'value'").filter(
            F.col("kafka_topic").isin(*ERP_TOPICS)
        ),
        ["kafka_topic", "field_name"],
        "min_by(field_type, field_no) AS declared_type",
    )
    compatible_types = {name: (name,) for name in FIELD_TYPES} | {
        "long": ("int", "long"),
        "double": ("int", "long", "double"),
    }
    mismatch_cases = " ".join(
        f"WHEN '{name}' THEN sum(if(kind NOT IN {sql_in_list(allowed_types)}, times, 0))"
        for name, allowed_types in compatible_types.items()
    )
    field_totals = aggregate(
        union_all(_profile_fields(messages), declared_types),
        ["kafka_topic", "field_name"],
        "max(declared_type) AS declared_type",
        "sum(times) AS times",
        "sum(if(kind IS NULL, 0, times)) AS filled_count",
        f"CASE max(declared_type) {mismatch_cases} ELSE 0 END AS wrong_type_count",
    )
    message_count = (
        "sum(if(field_name IS NULL, times, 0)) OVER (PARTITION BY kafka_topic)"
    )
    return field_totals.selectExpr(
        "kafka_topic",
        "field_name",
        "declared_type",
        "filled_count",
        f"{message_count} - filled_count AS empty_count",
        "wrong_type_count",
    ).filter("field_name IS NOT NULL")
