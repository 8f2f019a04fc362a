"""Strict parsing of JSON messages against a declared schema, entirely in the JVM.

``from_json`` is fast but lenient: it ignores content after the first value, coerces any value in a
string field to a string, and reports type mismatches the same way as syntax errors. Consumers need
to distinguish these cases, so every message is parsed with a sentinel appended. Only ambiguous
messages are parsed a second time, as a variant, which preserves the original type of each value.
"""

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from dockclock.functions.text import quoted_name, quoted_text

_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unfit')"""

# Name of the only field in the sentinel object appended to each message.
_SENTINEL_TEXT = "end of message"

# Beyond this limit, a double cannot represent every integer exactly.
_DOUBLE_EXACT_INT_LIMIT = 2**53


class AnyAsText(StringType):
    """A field type that accepts any JSON value. Non-string values are read as JSON text."""


def fields(**types: DataType) -> StructType:
    """Build the schema of a JSON object from field names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions into a flat OR, avoiding deep nesting for hundreds of fields."""
    return f"true IN ({', '.join([*conditions, 'false'])})"


def _sentinel_value(json_col: str) -> str:
    """Derive the sentinel value from a hash of the message, so the message cannot spoof it."""
    return f"string(xxhash64({json_col}))"


def _concat_args_with_sentinel(json_col: str) -> str:
    """Return the ``concat`` arguments that build a JSON array of the message and its sentinel."""
    return f"""'[', {json_col}, ',{{"{_SENTINEL_TEXT}":"', {_sentinel_value(json_col)}, '"}}]'"""


def parse_with_sentinel(json_col: str) -> str:
    """Parse the message and its sentinel into a variant array, or null if the JSON is invalid."""
    return f"try_parse_json(concat({_concat_args_with_sentinel(json_col)}))"


def is_single_json_object(json_col: str, parsed: str) -> str:
    """Check that ``json_col`` holds exactly one JSON object with no trailing content.

    ``parsed`` is the result of :func:`parse_with_sentinel` for the same column.
    """
    sentinel = f"try_variant_get({parsed}, '$[1]{_step(_SENTINEL_TEXT)}', 'string')"
    return rf"({json_col} RLIKE r'\A\s*\{{' AND {sentinel} <=> {_sentinel_value(json_col)})"


def _step(name: str) -> str:
    return f"['{name}']" if '"' in name else f'["{name}"]'


def _string_field_names(data_type: DataType, name: str = "") -> list[str]:
    """Return the names of all fields that must hold a string, including nested fields."""
    match data_type:
        case StringType() if not isinstance(data_type, AnyAsText):
            return [name]
        case StructType():
            return [
                leaf
                for f in data_type
                for leaf in _string_field_names(f.dataType, f.name)
            ]
        case ArrayType():
            return _string_field_names(data_type.elementType, name)
    return []


def _may_have_mistyped_strings(json_col: str, schema: StructType) -> str:
    """Check for string fields with unquoted non-null values, or escapes that could hide a key."""
    names = [
        re.escape(json.dumps(name, ensure_ascii=False)[1:])
        for name in _string_field_names(schema)
    ]
    unquoted_pattern = quoted_text(rf'"(?:{"|".join(names)})\s*:\s*[^\s"n]')
    has_escapes = rf"contains({json_col}, r'\u') OR contains({json_col}, r'\/')"
    return (
        f"({json_col} RLIKE {unquoted_pattern} OR {has_escapes})" if names else "false"
    )


def _nullify_mistyped_strings(
    value: str, data_type: DataType, variant: str, path: str
) -> str:
    """Null out each string in ``value`` that is not a string at the same path in ``variant``."""
    match data_type:
        case StringType() if not isinstance(data_type, AnyAsText):
            actual_type = (
                f"schema_of_variant(try_variant_get({variant}, {quoted_text(path)}))"
            )
            return (
                f"if({value} IS NOT NULL AND {actual_type} = 'STRING', {value}, NULL)"
            )
        case StructType():
            struct_args = []
            for field in data_type:
                child = f"{value}.{quoted_name(field.name)}"
                child_path = path + _step(field.name)
                struct_args.append(quoted_text(field.name))
                struct_args.append(
                    _nullify_mistyped_strings(
                        child, field.dataType, variant, child_path
                    )
                )
            return f"if({value} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
        case ArrayType():
            variant_items = (
                f"try_variant_get({variant}, {quoted_text(path)}, 'array<variant>')"
            )
            item = _nullify_mistyped_strings(
                "item", data_type.elementType, "original", "$"
            )
            return f"zip_with({value}, {variant_items}, (item, original) -> {item})"
    return value


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_result_struct(value: str, mistyped: str) -> str:
    return f"named_struct('value', {value}, 'mistyped', {mistyped})"


def with_json_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if it is not one JSON object.

    A field is null unless its JSON type matches the schema: a string for string fields, an in-range
    integer literal for integer fields, or any number for doubles. ``<output_col>_mistyped`` is true
    if any field had a type mismatch.
    """
    payload_type = ArrayType(
        StructType([*schema, StructField(_SENTINEL_TEXT, StringType())])
    )
    envelope_schema = quoted_text(fields(sent=payload_type, unfit=StringType()).json())
    parsed = f"""from_json(concat('{{"sent":', {_concat_args_with_sentinel(json_col)}, '}}'), {envelope_schema}, {_JSON_OPTIONS})"""
    struct_args = ", ".join(
        f"{quoted_text(n)}, read.sent[0].{quoted_name(n)}" for n in schema.names
    )
    has_sentinel = (
        f"get(read.sent, 1).{quoted_name(_SENTINEL_TEXT)} = {_sentinel_value(json_col)}"
    )
    lenient = f"if({has_sentinel} AND get(read.sent, 0) IS NOT NULL, named_struct({struct_args}), NULL)"
    # A message could close the envelope's array and inject another one under the same key.
    may_inject_key = (
        rf"""contains({json_col}, '"sent"') OR contains({json_col}, r'\u')"""
    )
    needs_reparse = f"read.unfit IS NOT NULL OR {may_inject_key} OR {_may_have_mistyped_strings(json_col, schema)}"
    type_checked = _nullify_mistyped_strings("lenient", schema, "pair", "$[0]")
    strict = _let(
        "pair",
        parse_with_sentinel(json_col),
        f"if({is_single_json_object(json_col, 'pair')}, {type_checked}, NULL)",
    )
    mistyped = "read.unfit IS NOT NULL OR strict != lenient"
    strict_result = _let("strict", strict, _parse_result_struct("strict", mistyped))
    result = _let(
        "lenient",
        lenient,
        f"if({needs_reparse}, {strict_result}, {_parse_result_struct('lenient', 'false')})",
    )
    # The generator blocks predicate pushdown, which would repeat the parse for each later filter.
    return df.selectExpr(
        "*",
        f"inline(transform(array({parsed}), read -> {result})) AS ({output_col}, {output_col}_mistyped)",
    )


def extract_integer(json_col: str, struct_col: str, field: str, sql_type: str) -> str:
    """Cast a double field of ``struct_col`` to an integer, or null if fractional or out of range.

    Values too large for a double to represent exactly are re-parsed from ``json_col``.
    """
    number = f"{struct_col}.{quoted_name(field)}"
    path = quoted_text(f"${_step(field)}")
    return f"""CASE WHEN abs({number}) >= {_DOUBLE_EXACT_INT_LIMIT}D
        THEN try_variant_get(try_parse_json({json_col}), {path}, '{sql_type}')
        WHEN rint({number}) = {number} THEN try_cast({number} AS {sql_type}) END"""


def extract_decimal(
    json_col: str, number: str, path: str, precision: int, scale: int
) -> str:
    """Cast a double parsed from ``json_col`` to a decimal, rounding half away from zero.

    A double near a rounding tie may already have been rounded onto it, so it is re-parsed at full
    precision. ``path`` is a SQL expression for the JSON path of the number.
    """
    sql_type = f"DECIMAL({precision}, {scale})"
    is_near_tie = f"abs(abs({number} * {10**scale} % 1) - 0.5) < 0.001"
    reparsed = f"try_variant_get(try_parse_json({json_col}), {path}, '{sql_type}')"
    return f"coalesce(if({is_near_tie}, {reparsed}, NULL), try_cast({number} AS {sql_type}))"


def parse_numeric_string(text: str, sql_type: str) -> str:
    """Parse a string that contains only a decimal number, or return null.

    Exponents beyond 999 are cast through a double, because exact rounding could take hours.
    """
    mantissa_pattern = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
    return rf"""CASE
        WHEN {text} RLIKE r'{mantissa_pattern}(?:[eE][+-]?0*\d{{1,3}})?\z'
            THEN try_cast({text} AS {sql_type})
        WHEN {text} RLIKE r'{mantissa_pattern}[eE][+-]?\d+\z' THEN try_cast(double({text}) AS {sql_type})
        END"""
