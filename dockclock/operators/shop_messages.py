"""Decoders for the web shop's JSON messages.

Each decoder keeps every message, adds typed columns, and adds a ``reason`` column that is null for
valid messages and otherwise holds the first validation error.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from dockclock.functions.json_values import extract_decimal, fields, with_json_object
from dockclock.functions.times import parse_iso_timestamp

_TEXT, _NUMBER = StringType(), DoubleType()

CUSTOMER_MESSAGE_SCHEMA = fields(
    customerId=_TEXT,
    name=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    address=fields(street=_TEXT, city=_TEXT, state=_TEXT, zipCode=_TEXT, country=_TEXT),
    createdAt=_TEXT,
)
ORDER_MESSAGE_SCHEMA = fields(
    orderId=_TEXT,
    customerId=_TEXT,
    items=ArrayType(
        fields(productId=_TEXT, productName=_TEXT, price=_NUMBER, quantity=_NUMBER)
    ),
    totalAmount=_NUMBER,
    status=_TEXT,
    orderDate=_TEXT,
)
PAYMENT_MESSAGE_SCHEMA = fields(
    paymentId=_TEXT,
    orderId=_TEXT,
    customerId=_TEXT,
    amount=_NUMBER,
    paymentMethod=_TEXT,
    status=_TEXT,
    transactionDate=_TEXT,
    cardDetails=fields(last4Digits=_TEXT, cardType=_TEXT),
)


def _round_to_cents(number_expr: str, json_path: str) -> str:
    """Build SQL that rounds a number to cents, half away from zero, or is null on overflow."""
    return extract_decimal("payload", number_expr, json_path, precision=10, scale=2)


def _amount_expr(field: str) -> str:
    return _round_to_cents(f"body.{field}", f"'$.{field}'")


def _decode(
    messages: DataFrame,
    schema: StructType,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the payload and add columns defined as SQL expressions over the parsed ``body``.

    A null in any required column marks the message as invalid.
    """
    columns = {**required, **(optional or {})}
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'bad {name}'" for name in required
    )
    return (
        with_json_object(messages, "payload", schema, "body")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))
        .selectExpr(
            "* EXCEPT (body, body_mistyped)",
            f"""CASE WHEN payload IS NULL THEN 'empty'
                WHEN body IS NULL THEN 'malformed' {null_checks} END AS reason""",
        )
    )


def decode_customers(messages: DataFrame) -> DataFrame:
    """Decode customer messages and flatten the address."""
    required = {
        "customer_id": "body.customerId",
        "name": "body.name",
        "email": "body.email",
        "address": "body.address",
        "created_at": parse_iso_timestamp("body.createdAt"),
    }
    optional = {
        "phone": "body.phone",
        "street": "body.address.street",
        "city": "body.address.city",
        "state": "body.address.state",
        "zip_code": "body.address.zipCode",
        "country": "body.address.country",
    }
    return _decode(messages, CUSTOMER_MESSAGE_SCHEMA, required, optional).drop(
        "address"
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Decode order messages with ``items`` as an array. Any bad item invalidates the message."""
    item_exprs = {
        "product_id": "item.productId",
        "product_name": "item.productName",
        "price": _round_to_cents("item.price", "concat('$.items[', place, '].price')"),
        "quantity": "if(rint(item.quantity) = item.quantity, try_cast(item.quantity AS INT), NULL)",
    }
    item_columns = ", ".join(f"{expr} AS {name}" for name, expr in item_exprs.items())
    required = {
        "order_id": "body.orderId",
        "customer_id": "body.customerId",
        "items": f"transform(body.items, (item, place) -> struct({item_columns}))",
        "total_amount": _amount_expr("totalAmount"),
        "status": "body.status",
        "order_date": parse_iso_timestamp("body.orderDate"),
    }
    has_nulls = " OR ".join(f"item.{name} IS NULL" for name in item_exprs)
    return _decode(messages, ORDER_MESSAGE_SCHEMA, required).selectExpr(
        "* EXCEPT (reason)",
        f"coalesce(reason, if(exists(items, item -> {has_nulls}), 'bad item', NULL)) AS reason",
    )


def decode_payments(messages: DataFrame) -> DataFrame:
    """Decode payment messages and flatten the card details."""
    required = {
        "payment_id": "body.paymentId",
        "order_id": "body.orderId",
        "customer_id": "body.customerId",
        "amount": _amount_expr("amount"),
        "payment_method": "body.paymentMethod",
        "status": "body.status",
        "transaction_date": parse_iso_timestamp("body.transactionDate"),
        "card_details": "body.cardDetails",
    }
    optional = {
        "card_type": "body.cardDetails.cardType",
        "last_4_digits": "body.cardDetails.last4Digits",
    }
    return _decode(messages, PAYMENT_MESSAGE_SCHEMA, required, optional).drop(
        "card_details"
    )


def decode_order_amounts(messages: DataFrame) -> DataFrame:
    """Decode only the order fields needed for revenue: the customer ID and the amount."""
    required = {"customer_id": "body.customerId", "amount": _amount_expr("totalAmount")}
    return _decode(messages, fields(customerId=_TEXT, totalAmount=_NUMBER), required)


DECODERS = {
    "customers": decode_customers,
    "orders": decode_orders,
    "payments": decode_payments,
}


def with_kafka_positions(decoded: DataFrame) -> DataFrame:
    """Replace the Kafka metadata with (offset, partition) structs used to order row versions."""
    position = "struct(kafka_offset, kafka_partition)"
    return decoded.selectExpr(
        "* EXCEPT (kafka_topic, kafka_partition, kafka_offset, received_at)",
        f"{position} AS first_seen",
        f"{position} AS last_seen",
    )


def explode_order_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, numbered from 1 within each message.

    The ``id`` is a hash of the order ID and item index, so it is stable across replays. It is
    always negative to avoid collisions with the serial IDs of stored items.
    """
    item_id = "~shiftrightunsigned(xxhash64(order_id, index), 1) AS id"
    return orders.selectExpr("*", "posexplode(items) AS (index, item)").selectExpr(
        item_id, "order_id", "index + 1 AS item_no", "item.*", "first_seen", "last_seen"
    )
