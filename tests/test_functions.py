"""Test row-level expressions against plain Python equivalents on generated and malformed input."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
)

from dockclock.functions import filters, numbers, times
from dockclock.functions.json_values import fields, with_json_object
from dockclock.functions.text import quoted_text, strip_whitespace
from tests.support import column

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def _create_indexed_df(spark, **columns: pa.Array):
    num_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"n": range(num_rows), **columns})
    ).repartition(1)


def _evaluate(spark, expression: str, **columns: pa.Array) -> list:
    result_df = _create_indexed_df(spark, **columns).selectExpr(
        "n", f"{expression} AS value"
    )
    values_by_index = column(result_df, "value", by="n")
    return [values_by_index[n] for n in sorted(values_by_index)]


def _parse_event_time(day: int | None, time: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{8} (\d{1,6}|\d\d:\d\d:\d\d)", f"{day} {time}", re.ASCII):
        return None
    digits = f"{day}{time.replace(':', ''):0>6}"
    try:
        return datetime(
            int(digits[:4]), *map(int, re.findall("..", digits[4:])), tzinfo=UTC
        )
    except ValueError:
        return None


def test_event_time_parses_both_formats_and_nulls_invalid_input(spark):
    days = [
        20251222,
        20240229,
        20250229,
        19000229,
        20251301,
        20251200,
        20250431,
        10000101,
    ]
    days += [99991231, 15821010, 9991231, 0, -20251222, 2**31 - 1, None]
    raw_times = [
        "0",
        "512",
        "235959",
        "000512",
        "00:05:12",
        "23:59:59",
        "240000",
        "6000",
        "60",
        "",
    ]
    raw_times += [
        "0000512",
        " 512",
        "512 ",
        "512\n",
        "+512",
        "5.0",
        "0:05:12",
        "00:0512",
        "٥",
        None,
    ]
    pairs = [(day, time) for day in days for time in raw_times]
    day = pa.array([p[0] for p in pairs], pa.int32())
    time = pa.array([p[1] for p in pairs])
    actual = _evaluate(spark, times.event_time("day", "time"), day=day, time=time)
    assert actual == [_parse_event_time(*pair) for pair in pairs]


def test_header_date_parses_month_first_and_ordinal_formats(spark):
    cases = {
        12222025: date(2025, 12, 22),
        1052026: date(2026, 1, 5),
        25356: date(2025, 12, 22),
    }
    cases |= {24366: date(2024, 12, 31), 1: date(2000, 1, 1)}
    cases |= dict.fromkeys([25366, 25000, 2302025, 13012025, 122225, 0, -1, None])
    raw_dates = pa.array(list(cases), pa.int32())
    assert _evaluate(spark, times.header_date("number"), number=raw_dates) == list(
        cases.values()
    )


def test_iso_timestamps_default_to_utc(spark):
    ten_am_utc = datetime(2025, 12, 23, 10, tzinfo=UTC)
    equivalent_times = [
        "10:00:00Z",
        "10:00:00",
        "10:00",
        "12:00+02",
        "15:30:00+0530",
        "09:00:00.0-01:00",
    ]
    cases = {f"2025-12-23T{time}": ten_am_utc for time in equivalent_times} | {
        "2025-12-23": ten_am_utc.replace(hour=0)
    }
    cases["2025-12-23T10:00:00.25Z"] = ten_am_utc + timedelta(milliseconds=250)
    cases |= dict.fromkeys(
        ["2025-02-30T10:00:00Z", "2025-12-23T25:00:00Z", "2025", "now", ""]
    )
    actual = _evaluate(
        spark, times.parse_iso_timestamp("text"), text=pa.array(list(cases))
    )
    assert actual == list(cases.values())


def test_time_buckets_round_down_before_unix_epoch(spark):
    time = pa.array([datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)])
    bucket = datetime(1969, 12, 31, 23, 55, tzinfo=UTC)
    assert _evaluate(
        spark, times.floor_time("time", times.FIVE_MINUTES), time=time
    ) == [bucket]
    assert _evaluate(spark, times.utc_date("time"), time=time) == [bucket.date()]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-400, 400)), min_size=50
    )
)
def test_ratios_are_rounded_once_and_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (1, 200), (-1, 200), (4_999_999_999, 10**12), (1, 0)]
    numerators, denominators = (
        pa.array(operands, pa.int64()) for operands in zip(*pairs)
    )
    actual = _evaluate(
        spark,
        numbers.rounded_ratio("top", "bottom", 18, 2),
        top=numerators,
        bottom=denominators,
    )
    cent = Decimal("0.01")
    expected = [
        (Decimal(a) / b).quantize(cent, ROUND_HALF_UP) if b else None for a, b in pairs
    ]
    assert actual == expected


def test_quoted_text_round_trips_as_sql_literal(spark):
    for text in ("it's", "back\\slash\\", "${spark.app.name}", '"{x}"\n'):
        assert spark.sql(f"SELECT {quoted_text(text)}").first()[0] == text


def test_strip_whitespace_handles_ascii_and_unicode_whitespace(spark):
    text = pa.array([" a  b \r", "\t\u00a0", "a"])
    assert _evaluate(spark, strip_whitespace("text"), text=text) == ["a  b", "", "a"]


@pytest.mark.parametrize(
    ("pattern", "kept"),
    [("p%ing", [0]), ("_ending", [0, 1]), ("a\\%", [2]), (None, [0, 1, 2])],
)
def test_like_treats_only_percent_and_underscore_as_special(spark, pattern, kept):
    df = _create_indexed_df(spark, status=pa.array(["pending", "Pending", "a\\b"]))
    matched_df = df.filter(filters.matches_like("status", pattern))
    assert sorted(row.n for row in matched_df.collect()) == kept


FLAT_SCHEMA = fields(
    text=StringType(), count=IntegerType(), size=DoubleType(), flag=BooleanType()
)
VALID_PAYLOAD = {"text": "a", "count": 1, "size": 1.5, "flag": True}
VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    2.0,
    1e300,
    1e-7,
    10**30,
    "",
    "a",
    "12",
    "true",
    "{",
    "NaN",
]
VALUES += [[], [1, {"count": 5}], {}, {"text": "12", "size": 5}]


def _parse_flat_payload(text: str) -> tuple[dict, bool] | None:
    try:
        payload = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    type_checks = {
        "text": type(payload.get("text")) is str,
        "count": type(payload.get("count")) is int and abs(payload["count"]) < 2**31,
        "size": type(payload.get("size")) in (int, float),
        "flag": type(payload.get("flag")) is bool,
    }
    has_type_mismatch = any(
        payload.get(name) is not None and not is_valid
        for name, is_valid in type_checks.items()
    )
    values = {
        name: type(VALID_PAYLOAD[name])(payload[name]) if is_valid else None
        for name, is_valid in type_checks.items()
    }
    return values, has_type_mismatch


def test_json_parsing_matches_strict_python_parser(spark):
    overrides = [{name: value} for name in (*VALID_PAYLOAD, "Text") for value in VALUES]
    payloads = [*overrides, *(VALID_PAYLOAD | override for override in overrides)]
    payloads += [dict.fromkeys(VALID_PAYLOAD, value) for value in VALUES]
    templates = (
        "{}",
        " {}\n",
        "{} x",
        "{}{{}}",
        "{},{{}}",
        "[{}]",
        "{}}}",
        "{}]",
        '{},"a":1',
    )
    json_strings = [
        template.format(json.dumps(payload))
        for payload in payloads
        for template in templates
    ]
    json_strings += [text[:-2] for text in json_strings] + [
        "",
        "null",
        "{'text':'a'}",
        '{"size":NaN}',
    ]
    json_strings += [
        r'{"\u0074ext":12}',
        '{"text" :\n12}',
        '{"text":"12","other":{"text":12}}',
    ]
    parsed_df = with_json_object(
        _create_indexed_df(spark, sent=pa.array(json_strings)),
        "sent",
        FLAT_SCHEMA,
        "body",
    )
    for row in parsed_df.collect():
        actual = row.body and (row.body.asDict(), bool(row.body_mistyped))
        assert actual == _parse_flat_payload(row.sent), row.sent


def test_string_fields_are_validated_in_nested_objects_and_arrays(spark):
    nested_schema = fields(code=StringType(), count=IntegerType())
    elements = [{"code": "1", "count": "2"}, None, {"code": []}]
    payload = {"one": {"code": 1, "count": 2}, "many": elements}
    raw_df = _create_indexed_df(spark, sent=pa.array([json.dumps(payload)]))
    parsed_df = with_json_object(
        raw_df, "sent", fields(one=nested_schema, many=ArrayType(nested_schema)), "body"
    )
    assert parsed_df.first().body == ((None, 2), [("1", None), None, (None, None)])
