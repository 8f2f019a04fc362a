"""The small hand-kept text files: declared feed fields, the route file and the carrier file.

Each function takes their lines as rows of (file_name, line_no, line_text).
"""

from pyspark.sql import DataFrame

from dockclock.functions.rules import route_label
from dockclock.functions.text import split_csv_field, strip_whitespace
from dockclock.operators.keyed import get_latest_per_key, anti_join

ROUTE_FILE = "ship_meth.csv"
CARRIER_FILE = "ship_code.csv"
ROUTE_KEY = ("branch", "dlvrcd")

# The text fields of the route file, in file order after the branch, and their greatest lengths.
ROUTE_FIELD_LENGTHS = {"dlvrcd": 10, "route_type": 1, "route_name": 100}

# The types a feed may declare, and their column types. Any other is read as a string.
FIELD_TYPES = {
    "double": "DOUBLE",
    "long": "BIGINT",
    "int": "INT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}

_FIELD_SPEC_FILE_PATTERN = r"r'\A(.+)-(key|value)\.csv\z'"
_NOT_BLANK = f"{strip_whitespace('line_text')} != ''"


def parse_declared_fields(lines: DataFrame) -> DataFrame:
    """The fields in the files TOPIC-key.csv and TOPIC-value.csv, numbered within each file."""
    position = "row_number() OVER (PARTITION BY file_name ORDER BY line_no)"
    named_type = strip_whitespace(
        f"""replace({split_csv_field('line_text', 1)}, '"', '')"""
    )
    return (
        lines.filter(f"file_name RLIKE {_FIELD_SPEC_FILE_PATTERN} AND {_NOT_BLANK}")
        .selectExpr("*", f"{position} = 1 AS is_header", f"{named_type} AS named_type")
        .filter("NOT is_header AND contains(line_text, ',')")
        .selectExpr(
            f"regexp_extract(file_name, {_FIELD_SPEC_FILE_PATTERN}, 1) AS kafka_topic",
            f"regexp_extract(file_name, {_FIELD_SPEC_FILE_PATTERN}, 2) AS side",
            f"{position} AS field_no",
            f"{strip_whitespace(split_csv_field('line_text', 0))} AS field_name",
            f"if(named_type IN {tuple(FIELD_TYPES)}, named_type, 'string') AS field_type",
        )
    )


def parse_route_lines(lines: DataFrame) -> DataFrame:
    """The route file's lines read by position, with the ``reason`` for each that is unusable."""

    def field(index: int) -> str:
        return f"nullif({strip_whitespace(split_csv_field('line_text', index))}, '')"

    too_long = " ".join(
        f"WHEN length({name}) > {length} THEN '{name} too long'"
        for name, length in ROUTE_FIELD_LENGTHS.items()
    )
    return (
        lines.filter(f"file_name = '{ROUTE_FILE}' AND {_NOT_BLANK}")
        .selectExpr(
            "line_no",
            "line_text",
            rf"bigint(try_cast(regexp_substr({field(0)}, r'\A[+-]?\d+') AS INT)) AS branch",
            *(
                f"{field(index)} AS {name}"
                for index, name in enumerate(ROUTE_FIELD_LENGTHS, 1)
            ),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN branch IS NULL THEN 'no branch'
                WHEN dlvrcd IS NULL THEN 'no dlvrcd' {too_long} END AS reason""",
        )
    )


def get_latest_routes(parsed_lines: DataFrame) -> DataFrame:
    """One route per branch and code from :func:`route_lines`; the last usable line wins."""
    usable = parsed_lines.filter("reason IS NULL").drop("reason", "line_text")
    return get_latest_per_key(usable, ROUTE_KEY, "line_no").drop("line_no")


def derive_missing_routes(
    headers: DataFrame, routes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """A new route for each branch and code in use that has none, typed from ``candidates``."""
    used = (
        headers.filter("dlvrcd IS NOT NULL")
        .selectExpr("brnch AS branch", "dlvrcd")
        .distinct()
    )
    return (
        anti_join(used, routes, ROUTE_KEY)
        .join(candidates, list(ROUTE_KEY), "left")
        .selectExpr(
            *ROUTE_KEY, "route_type", f"{route_label('route_type')} AS route_name"
        )
    )


def parse_carriers(lines: DataFrame) -> DataFrame:
    """The ``service`` and ``carrier`` of each delivery ``code``, without their padding."""
    fields = (
        f"nullif(trim({split_csv_field('line_text', index)}), '') AS {name}"
        for index, name in enumerate(("code", "service", "carrier"))
    )
    rows = lines.filter(f"file_name = '{CARRIER_FILE}' AND line_no > 1")
    coded = rows.selectExpr("line_no", *fields).filter("code IS NOT NULL")
    return get_latest_per_key(coded, ["code"], "line_no").drop("line_no")
