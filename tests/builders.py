"""Builders for test input rows and data folders. All data is synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dockclock.functions.rules import STANDARD_HOUR_RULES, STANDARD_TARGETS
from dockclock.operators.targets import TARGET_COLUMNS
from dockclock.sources.tables import SCHEMAS

CLOCK = datetime(2025, 12, 23, tzinfo=UTC)
BRANCH = 104
KEY_ACCOUNT_CUSTOMER = 30000000064356

# Schema of each ERP feed as (key fields, additional value fields).
FEEDS = {
    "oeordh": (
        {"BRNCH": "int", "ORDER": "long"},
        dict.fromkeys(("CUSNO", "OTYPE", "RSTAT", "FDATE", "TORVAL"), "double")
        | dict.fromkeys(("DLVRCD", "DLVR1", "ORDCLS"), "string"),
    ),
    "oeordl": (
        dict.fromkeys(("LBRNCH", "LLINE", "LORDER"), "double"),
        dict.fromkeys(("RSTAT", "BOQTY", "REQTY"), "double")
        | dict.fromkeys(("IEXCH", "RPART"), "string"),
    ),
    "wmopckh": (
        dict.fromkeys(("OBR", "OCO", "ONO", "OWHSE"), "double") | {"PICKER": "string"},
        dict.fromkeys(("WAVEID", "PARENTORD"), "double"),
    ),
    "otslog": (
        {"branch": "int", "order_number": "long", "event_code": "string"},
        dict.fromkeys(
            ("order_date", "event_date", "event_time", "source_system"), "string"
        ),
    ),
    "dl_rte": (
        {"RTEID": "double"},
        {"BRANCH": "double"}
        | dict.fromkeys(("SHIP_METH", "RTE_TYPE", "DESCR"), "string"),
    ),
    "ship_code": (
        {"SHIP_METH": "string"},
        dict.fromkeys(("SERVICE", "CARRIER"), "string"),
    ),
}

_id_counter = itertools.count(1)


@cache
def _build_arrow_schema(table: str) -> pa.Schema:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        conn.execute(
            f"CREATE TABLE t ({SCHEMAS[table].replace('timestamp', 'timestamptz')})"
        )
        return conn.sql("FROM t").to_arrow_table().schema


def append_rows(folder: str | Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns default to null."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{next(_id_counter):06d}.parquet"
    # Write with an underscore prefix, then rename, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows, _build_arrow_schema(table)), table_dir / f"_{name}"
    )
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a data folder and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def ago(**duration: float) -> datetime:
    """Return ``CLOCK`` minus the given duration."""
    return CLOCK - timedelta(**duration)


def header(order: int, **columns) -> dict:
    row = {"brnch": BRANCH, "order_no": order, "cusno": 7, "otype": 3, "rstat": 1}
    return row | {"fdate": 12222025} | columns


def line(order: int, number: int = 1, **columns) -> dict:
    row = {"lbrnch": BRANCH, "lorder": order, "lline": number}
    return row | {"rstat": 1, "iexch": " ", "boqty": 0} | columns


def pick(order: int, **columns) -> dict:
    return {
        "obr": BRANCH,
        "ono": order,
        "oco": 1,
        "owhse": BRANCH,
        "picker": "P1",
    } | columns


def make_event(order: int | None, code: str | None, time: datetime, **columns) -> dict:
    row = {"olbran": BRANCH, "olord": order, "olodat": 20251222, "oltran": code}
    return (
        row | {"oltdat": int(f"{time:%Y%m%d}"), "olttim": f"{time:%H:%M:%S}"} | columns
    )


def make_route(code: str, route_type: str | None, **columns) -> dict:
    return {"branch": BRANCH, "dlvrcd": code, "route_type": route_type} | columns


def target(order_type: str, *minutes: int, rules: object = None) -> dict:
    rules_json = json.dumps(rules) if isinstance(rules, dict) else rules
    return {"order_type": order_type, "rules": rules_json} | dict(
        zip(TARGET_COLUMNS, minutes)
    )


def make_standard_targets() -> list[dict]:
    return [
        target(order_type, *minutes, rules=STANDARD_HOUR_RULES.get(order_type))
        for order_type, minutes in STANDARD_TARGETS.items()
    ]


def make_customer(customer_id: str, **columns) -> dict:
    row = {"customer_id": customer_id, "name": f"Name {customer_id}"}
    return row | {"email": f"{customer_id}@shop.example"} | columns


def make_shop_order(
    order_id: str, customer_id: str, amount: str, time: datetime, **columns
) -> dict:
    row = {
        "order_id": order_id,
        "customer_id": customer_id,
        "total_amount": Decimal(amount),
    }
    return row | {"status": "completed", "order_date": time} | columns


def item(order_id: str, price: str, quantity: int = 1, **columns) -> dict:
    row = {
        "id": next(_id_counter),
        "order_id": order_id,
        "product_id": "sku",
        "product_name": "Hose",
    }
    return row | {"price": Decimal(price), "quantity": quantity} | columns


def make_payment(
    payment_id: str, order_id: str, amount: str, time: datetime, **columns
) -> dict:
    row = {"payment_id": payment_id, "order_id": order_id, "customer_id": "c1"}
    row |= {
        "amount": Decimal(amount),
        "payment_method": "paypal",
        "status": "completed",
    }
    return row | {"transaction_date": time} | columns


def make_text_file(name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": name, "line_no": n, "line_text": t}
        for n, t in enumerate(lines, start=1)
    ]


def make_field_spec(name: str, fields: dict[str, str]) -> list[dict]:
    field_lines = (
        f'{field},"""{field_type}""",,' for field, field_type in fields.items()
    )
    return make_text_file(name, "fieldName,fieldType,doc,default", *field_lines)


def make_field_specs() -> list[dict]:
    """Build the key and value field spec files for all ERP feeds."""
    lines = []
    for topic, (key, value) in FEEDS.items():
        lines += make_field_spec(f"{topic}-key.csv", key) + make_field_spec(
            f"{topic}-value.csv", key | value
        )
    return lines


def message(
    topic: str, payload: dict | str | None, key: dict | str | None = None, **columns
):
    """Build a Kafka message row with a monotonically increasing offset."""
    serialized = (
        json.dumps(part) if isinstance(part, dict) else part for part in (key, payload)
    )
    row = {
        "kafka_topic": topic,
        "kafka_partition": 0,
        "kafka_offset": next(_id_counter),
    }
    row |= dict(zip(("msg_key", "payload"), serialized))
    return row | {"received_at": CLOCK + timedelta(hours=1)} | columns


def make_change_message(topic: str, **fields) -> dict:
    """Build an ERP change message keyed by the key fields of its payload."""
    return message(topic, fields, {name: fields.get(name) for name in FEEDS[topic][0]})


def make_order_payload(order_id: str, **fields) -> dict:
    payload = {"orderId": order_id, "customerId": "c1", "items": [], "totalAmount": 10}
    return payload | {"status": "pending", "orderDate": "2025-12-23T10:00:00Z"} | fields


def make_payment_payload(payment_id: str, order_id: str, **fields) -> dict:
    payload = {
        "paymentId": payment_id,
        "orderId": order_id,
        "customerId": "c1",
        "amount": 10,
    }
    payload |= {"paymentMethod": "paypal", "status": "completed", "cardDetails": {}}
    return payload | {"transactionDate": "2025-12-23T12:30:00Z"} | fields
