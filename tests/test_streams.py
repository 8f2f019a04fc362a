"""Tests for streaming fault tolerance, clock-driven updates and schema evolution, using synthetic messages."""

import json
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from dockclock.functions.times import from_epoch_micros
from dockclock.sources.store import Commit, Store
from dockclock.sources.tables import Tables
from dockclock.streaming.erp.breach_tables import sla_feed_to_dashboard
from dockclock.streaming.erp.fulfilment import MetricsRefreshOnChange
from dockclock.streaming.erp.sinks import (
    erp_dead_letters,
    erp_header_sink,
    erp_line_sink,
)
from dockclock.streaming.events.service_levels import BreachAlerts, breach_alerts_stream
from dockclock.streaming.metrics import MetricIngest
from dockclock.streaming.shop.activity import commerce_minute_stream
from dockclock.streaming.shop.consumers import (
    ORDER_ITEMS,
    ORDERS,
    OrderConsumer,
    ShopConsumers,
)
from dockclock.streaming.shop.revenue import (
    OUTBOX,
    RevenueSnapshotWriter,
    RevenueStream,
)
from tests import builders as b
from tests.support import column, collect_sorted_rows

HOSE_ITEM = {"productId": "sku", "productName": "Hose", "price": 5, "quantity": 2}


def _create_hot_shot_order_folder(data_folder, *events: dict) -> str:
    """Create a data folder with one order whose pick starts at ``b.CLOCK`` with a 20-minute target."""
    return data_folder(
        raw_oeordh=[b.header(1, dlvrcd="H1")],
        ship_meth=[b.make_route("H1", "H")],
        sla_config=b.make_standard_targets(),
        setup_files=b.make_field_specs(),
        raw_otslog=[b.make_event(1, "RLS", b.CLOCK), *events],
    )


def test_order_and_items_are_committed_atomically(spark, data_folder):
    class FailingOrderConsumer(OrderConsumer):
        def _store_items(self, orders_df, commit):
            raise OSError("the disk is full")

    message = b.message("orders", b.make_order_payload("o1", items=[HOSE_ITEM]))
    folder = data_folder(bus_messages=[message])
    tables = Tables(spark, folder)
    store = Store(spark, f"{folder}/out")
    failing_consumer = FailingOrderConsumer(tables, store.folder.path)
    failing_consumer.name = OrderConsumer.__name__
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        failing_consumer.drain()
    assert (store.read(ORDERS).count(), store.read(ORDER_ITEMS).count()) == (0, 0)

    OrderConsumer(tables, store.folder.path).drain()
    assert (store.read(ORDERS).count(), store.read(ORDER_ITEMS).count()) == (1, 1)


def test_replayed_batch_is_not_double_counted(spark, data_folder):
    class FailAfterCommitWriter(RevenueSnapshotWriter):
        def _on_batch(self, batch_df, batch_id):
            super()._on_batch(batch_df, batch_id)
            raise OSError("the machine is gone")

    folder = data_folder(bus_messages=[b.message("orders", b.make_order_payload("o1"))])
    failing_writer = FailAfterCommitWriter(Tables(spark, folder), f"{folder}/out")
    failing_writer.name = RevenueSnapshotWriter.__name__
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        failing_writer.drain()

    b.append_rows(
        folder,
        "bus_messages",
        [b.message("orders", b.make_order_payload("o2", totalAmount=-1))],
    )
    snapshots_df = (
        RevenueSnapshotWriter(Tables(spark, folder), f"{folder}/out").drain().result()
    )
    assert collect_sorted_rows(snapshots_df.select("total_revenue")) == [
        (Decimal(10),),
        (Decimal(9),),
    ]


def test_cache_eviction_during_commit_does_not_affect_results(
    spark, data_folder, monkeypatch
):
    def upsert_and_clear_cache(commit, *args, **kwargs):
        original_upsert(commit, *args, **kwargs)
        spark.catalog.clearCache()

    original_upsert = Commit.upsert
    folder = data_folder()
    monkeypatch.setattr(Commit, "upsert", upsert_and_clear_cache)
    for status in ("pending", "completed"):
        payment = b.make_payment_payload("p1", "o1", status=status)
        b.append_rows(folder, "bus_messages", [b.message("payments", payment)])
        minute_totals_df = commerce_minute_stream(spark, folder, f"{folder}/out")
    assert minute_totals_df.first().revenue == 10


def test_only_changed_totals_are_published(spark, data_folder):
    published = []

    class PublishSpyTables(Tables):
        def publish(self, topic, messages_df):
            published.extend(collect_sorted_rows(messages_df.select("key", "value")))

    initial_messages = [
        b.message("orders", b.make_order_payload("o1", customerId=customer_id))
        for customer_id in ("a", "b")
    ]
    folder = data_folder(bus_messages=initial_messages)
    job = RevenueStream(PublishSpyTables(spark, folder)).drain()
    b.append_rows(
        folder,
        "bus_messages",
        [b.message("orders", {"customerId": "a", "totalAmount": 1})],
    )
    job.drain()

    published.sort()
    assert (
        collect_sorted_rows(job.store.read(OUTBOX).select("key", "value")) == published
    )
    assert [(key, json.loads(value)) for key, value in published] == [
        ("a", {"customerId": "a", "totalRevenue": 10}),
        ("a", {"customerId": "a", "totalRevenue": 11}),
        ("b", {"customerId": "b", "totalRevenue": 10}),
    ]


def test_minute_aggregate_is_removed_when_completed_payment_fails(spark, data_folder):
    folder = data_folder(
        bus_messages=[b.message("payments", b.make_payment_payload("p1", "o1"))]
    )
    assert commerce_minute_stream(spark, folder, f"{folder}/out").first().revenue == 10
    failed_payment = b.make_payment_payload("p1", "o1", status="failed")
    b.append_rows(folder, "bus_messages", [b.message("payments", failed_payment)])
    assert commerce_minute_stream(spark, folder, f"{folder}/out").isEmpty()


def test_no_consumer_starts_if_table_schema_is_invalid(spark, tmp_path):
    for table in ("shop_customers", "shop_orders", "shop_order_items", "bus_messages"):
        b.append_rows(tmp_path, table, [])
    spark.sql("SELECT 'p1' AS payment_id").write.parquet(
        f"{tmp_path}/shop_payments.parquet"
    )
    with pytest.raises(ValueError, match="shop_payments lacks order_id:string"):
        ShopConsumers(Tables(spark, tmp_path), f"{tmp_path}/out").start()
    assert not (tmp_path / "out").exists()


def test_elapsed_time_triggers_alerts_and_late_event_retracts_one(spark, data_folder):
    folder = _create_hot_shot_order_folder(data_folder)

    def get_alerts_after(minutes: int) -> dict:
        alerts_df = breach_alerts_stream(
            spark, folder, f"{folder}/out", b.ago(minutes=-minutes)
        )
        return column(
            alerts_df.filter("stage = 'pick'"), "resolved_ts", by="sla_status"
        )

    assert get_alerts_after(15) == {}
    assert get_alerts_after(16) == {"Moving Slow": None}
    assert get_alerts_after(20) == {"Moving Slow": None, "Delayed": None}
    b.append_rows(folder, "raw_otslog", [b.make_event(1, "PCK", b.ago(minutes=-18))])
    assert get_alerts_after(21) == {"Moving Slow": b.ago(minutes=-18)}


def test_running_stream_updates_as_clock_advances_without_new_events(
    spark, data_folder
):
    now = b.CLOCK
    job = BreachAlerts(
        Tables(spark, _create_hot_shot_order_folder(data_folder)), clock=lambda: now
    )
    query = job.start(every_seconds=0.2)

    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)

    try:
        wait_for(lambda: query.id in job.store.snapshot().marks)
        assert job.result().isEmpty()
        now += timedelta(hours=1)
        wait_for(lambda: job.result().count() == 2)
    finally:
        query.stop()


def test_breach_tables_update_over_time_and_drop_cancelled_orders(spark, data_folder):
    folder = _create_hot_shot_order_folder(data_folder)

    def get_statuses_after(minutes: int) -> list[tuple]:
        counts_df = sla_feed_to_dashboard(
            spark, folder, f"{folder}/out", b.ago(minutes=-minutes)
        )
        return collect_sorted_rows(
            counts_df.select("stage", "sla_status", "order_count")
        )

    assert get_statuses_after(16) == [("pick", "Moving Slow", 1)]
    assert get_statuses_after(20) == [("pick", "Delayed", 1)]
    cancellation = b.make_change_message(
        "oeordh", BRNCH=b.BRANCH, ORDER=1, OTYPE=3.0, RSTAT=9.0
    )
    b.append_rows(folder, "bus_messages", [cancellation])
    assert get_statuses_after(21) == []


def test_metrics_are_refreshed_only_when_landed_table_changes(spark, data_folder):
    folder = data_folder(
        raw_oeordh=[b.header(1)], raw_oeordl=[b.line(1)], raw_wmopckh=[b.pick(1)]
    )
    job = MetricsRefreshOnChange(Tables(spark, folder))
    assert job.drain().result().inputFiles() == job.drain().result().inputFiles()
    b.append_rows(folder, "raw_otslog", [b.make_event(1, "SHV", b.CLOCK)])
    assert (job.result().first().status, job.drain().result().first().status) == (
        " ",
        "Ship",
    )


def test_sink_adds_column_when_feed_declares_new_field(spark, data_folder):
    common_fields = {"BRNCH": b.BRANCH, "RUSH": True}
    messages = [b.make_change_message("oeordh", ORDER=1, **common_fields)]
    folder = data_folder(setup_files=b.make_field_specs(), bus_messages=messages)
    assert "rush" not in erp_header_sink(spark, folder, f"{folder}/out").columns

    declaration = {
        "file_name": "oeordh-value.csv",
        "line_no": 99,
        "line_text": "RUSH,boolean",
    }
    b.append_rows(folder, "setup_files", [declaration])
    b.append_rows(
        folder,
        "bus_messages",
        [b.make_change_message("oeordh", ORDER=2, **common_fields)],
    )
    headers_df = erp_header_sink(spark, folder, f"{folder}/out")
    assert column(headers_df, "rush", by="order_no") == {1: None, 2: True}


def test_keys_beyond_double_precision_remain_distinct(spark, data_folder):
    order_ids = [2**53, 2**53 + 1, 2**63 - 1]
    messages = [
        b.make_change_message("oeordl", LBRNCH=1, LLINE=1, LORDER=n)
        for n in (*order_ids, 2**63)
    ]
    lines_df = erp_line_sink(
        spark, data_folder(setup_files=b.make_field_specs(), bus_messages=messages)
    )
    assert sorted(row.lorder for row in lines_df.collect()) == order_ids


def test_poison_messages_do_not_crash_or_stall_stream(spark, data_folder):
    timestamps = [
        '"1e-99999999"',
        '"1e99999999"',
        "1e999",
        "-1e18",
        '"9999-99-99T99:99Z"',
        r'"\ud800"',
    ]
    bad_timestamp_payloads = [
        f'{{"value": {n}, "timestamp": {text}}}' for n, text in enumerate(timestamps)
    ]
    unparseable_payloads = [
        f'{{"value": {text}}}' for text in ("[" * 100_000, "9" * 100_000, '"\0"')
    ]
    folder = data_folder(
        bus_messages=[
            b.message("metrics", text)
            for text in bad_timestamp_payloads + unparseable_payloads
        ]
    )
    job = MetricIngest(Tables(spark, folder)).drain()
    arrival_timestamps = dict.fromkeys(range(len(timestamps)), b.ago(hours=-1))
    # The first timestamp is a valid number that rounds to zero, so it parses as the epoch.
    expected = arrival_timestamps | {0: from_epoch_micros(0)}
    assert column(job.result(), "metric_ts", by="metric_value") == expected
    assert job.dead_letters().count() == len(unparseable_payloads)


def test_feed_schema_supports_hundreds_of_fields(spark, data_folder):
    wide_schema = {f"F{n}#": ("string", "double", "long")[n % 3] for n in range(240)}
    field_specs = b.make_field_spec(
        "oeordh-key.csv", {"F2#": "long"}
    ) + b.make_field_spec("oeordh-value.csv", wide_schema)
    payloads = [{"F237#": "1", "F239#": 1}, {"F237#": 1}, {"F239#": 1.0}]
    messages = [b.message("oeordh", payload, {"F2#": 1}) for payload in payloads]
    dead_letters_df = erp_dead_letters(
        spark, data_folder(setup_files=field_specs, bus_messages=messages)
    )
    assert column(dead_letters_df, "reason", by="payload") == {
        json.dumps(p): "type" for p in payloads[1:]
    }
