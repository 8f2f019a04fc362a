"""Tests that the parser accepts valid edge cases and rejects synthetic adversarial payloads."""

from datetime import UTC, datetime
from decimal import Decimal

from dockclock.cli import jobs
from tests import builders as b
from tests.support import column, collect_sorted_rows

JOBS = jobs()
TEN_AM = datetime(2025, 12, 23, 10, tzinfo=UTC)
TRAILING_FRAGMENTS = (
    '],"x":[1',
    ',{"ended":1}',
    ',{"end of message":"0"}',
    ",null",
    "]}",
    "]",
)


def build_malformed_json_variants(body: str) -> list[str]:
    key_injections = (f'{body}],"{name}":[{body}' for name in ("sent", "s\\u0065nt"))
    return [*(body + suffix for suffix in TRAILING_FRAGMENTS), *key_injections]


def test_payload_cannot_escape_json_envelope(spark, data_folder):
    order_payloads = build_malformed_json_variants('{"customerId":"a","totalAmount":5}')
    header_payloads = build_malformed_json_variants('{"BRNCH":1,"ORDER":2,"ZZ":1}')
    folder = data_folder(
        setup_files=b.make_field_specs(),
        bus_messages=[
            *(b.message("orders", payload) for payload in order_payloads),
            b.message(
                "orders", {"customerId": "b", "totalAmount": 5, "sent": ["sent"]}
            ),
            *(
                b.message("oeordh", payload, {"BRNCH": 1, "ORDER": 2})
                for payload in header_payloads
            ),
        ],
    )
    assert column(
        JOBS["revenue_stream"](spark, folder), "total_revenue", "customer_id"
    ) == {"b": 5}
    reasons = collect_sorted_rows(
        JOBS["erp_dead_letters"](spark, folder).select("reason")
    )
    assert reasons == [("malformed",)] * len(header_payloads)
    assert (
        JOBS["erp_field_conformance"](spark, folder)
        .filter("filled_count > 0")
        .isEmpty()
    )


def test_amounts_are_rounded_once_and_iso_basic_timestamps_are_parsed(
    spark, data_folder
):
    def make_order_message(order_id: str, amount: str, order_date: str) -> dict:
        item = {"productId": "p", "productName": "Hose", "price": "?", "quantity": 1}
        payload = b.make_order_payload(
            order_id, totalAmount="?", orderDate=order_date, items=[item]
        )
        message = b.message("orders", payload)
        return message | {"payload": message["payload"].replace('"?"', amount)}

    folder = data_folder(
        bus_messages=[
            make_order_message("a", "0.00499999999999999999", "20251223T100000Z"),
            make_order_message("b", "-1.005", "2025-12-23T10:00:00,5Z"),
            make_order_message("c", "2675e-3", "20251223T1130+0130"),
            make_order_message("d", "1", "2025-1223T10:00:00Z"),
        ]
    )
    expected_amounts = {
        "a": Decimal("0.00"),
        "b": Decimal("-1.01"),
        "c": Decimal("2.68"),
    }
    orders_df = JOBS["order_consumer"](spark, folder, f"{folder}/out")
    assert column(orders_df, "total_amount", "order_id") == expected_amounts
    expected_timestamps = {
        "a": TEN_AM,
        "b": TEN_AM.replace(microsecond=500_000),
        "c": TEN_AM,
    }
    assert column(orders_df, "order_date", "order_id") == expected_timestamps
    items_df = JOBS["order_items_consumer"](spark, folder, f"{folder}/out")
    assert column(items_df, "price", "order_id") == expected_amounts


def test_zero_padded_and_extreme_exponents_are_parsed(spark, data_folder):
    expected = {"1e0002": 100.0, "25E-0001": 2.5, "1e-99999999": 0.0, "0e5000": 0.0}
    payloads = [{"metric": text, "value": text, "region": "r"} for text in expected]
    folder = data_folder(
        bus_messages=[b.message("metrics", payload) for payload in payloads]
    )
    assert (
        column(JOBS["metric_ingest"](spark, folder), "metric_value", "metric")
        == expected
    )
