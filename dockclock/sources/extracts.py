"""CSV extracts of the ERP's headers, lines and picks.

Nulls are empty fields and empty strings are ``""``. Whitespace is significant and never trimmed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.erp_messages import column_name

# The CSV header names and data types of each extract.
EXTRACT_FIELDS = {
    "headers": {
        "BRNCH": "bigint",
        "ORDER": "bigint",
        "CUSNO": "bigint",
        "OTYPE": "int",
        "RSTAT": "int",
        "FDATE": "int",
        "DLVRCD": "string",
    },
    "lines": {
        "LBRNCH": "bigint",
        "LORDER": "bigint",
        "LLINE": "bigint",
        "RSTAT": "int",
        "IEXCH": "string",
        "BOQTY": "int",
    },
    "picks": {"OCO": "bigint", "OWHSE": "bigint", "OBR": "bigint", "ONO": "bigint"},
}

# Quoted fields may contain newlines, so files are not splittable and must be kept small.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, kind: str, path: str) -> None:
    """Write a landed table to a new directory of CSV extract files."""
    select_exprs = (
        f"{column_name(field)} AS `{field}`" for field in EXTRACT_FIELDS[kind]
    )
    df.selectExpr(*select_exprs).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_extract(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read CSV extract files and rename the columns to match the landed table.

    A header mismatch or malformed row fails the read, to prevent a partially correct bulk load.
    """
    fields = EXTRACT_FIELDS[kind]
    reader = spark.read.schema(
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    )
    # The reader parses any text equal to nullValue as null. Use a sentinel that cannot occur in
    # the data, so that only unquoted empty fields become null.
    reader.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True)
    reader.options(enforceSchema=False, mode="FAILFAST")
    return reader.csv(path).toDF(*map(column_name, fields))
