"""End-to-end tests on one day of synthetic branch and shop data, with hand-calculated results.

Orders 1-3 are HotShot orders, with SLA targets of 20 minutes per stage and 10 for shipping.

1. Shipped; picking took exactly 20 minutes, so it is "Delayed".
2. Shipped; picking took 16 minutes, so it is "Moving Slow".
3. Picking started 22 minutes ago and is still in progress.
4. Backordered, with no route.
"""

from datetime import timedelta
from decimal import Decimal

import pytest

from dockclock.cli import jobs
from dockclock.functions.filters import TimeRange
from tests import builders as b
from tests.support import collect_sorted_rows

JOBS = jobs()
EVENT_CODES = ("CRT", "RLS", "PCK", "OSC", "SPK", "SHV")
MINUTES_AGO = {1: (60, 58, 38, 37, 33, 30), 2: (59, 56, 40, 39, 29, 27), 3: (24, 22)}


def ago(minutes: int):
    return b.ago(minutes=minutes)


def build_day_tables() -> dict[str, list[dict]]:
    events = [
        b.make_event(
            order_id, code, ago(minutes), received_at=ago(minutes - (code == "PCK"))
        )
        for order_id, minute_offsets in MINUTES_AGO.items()
        for code, minutes in zip(EVENT_CODES, minute_offsets)
    ]
    return {
        "raw_oeordh": [
            *(b.header(n, dlvrcd="A", torval=10.0 * n) for n in (1, 2, 3)),
            b.header(4),
        ],
        "raw_oeordl": [*map(b.line, (1, 2, 3)), b.line(4, boqty=2)],
        "raw_wmopckh": list(map(b.pick, (1, 2, 3, 4))),
        "raw_otslog": [*events, events[-1]],
        "ship_meth": [
            b.make_route("A", "H"),
            b.make_route("B", "H"),
            b.make_route("C", None),
        ],
        "sla_config": b.make_standard_targets(),
        "setup_files": b.make_field_specs()
        + b.make_text_file("ship_meth.csv", f"{b.BRANCH},A,T,Transfers"),
    }


def header_change(order_id: int, **overrides) -> dict:
    defaults = {"OTYPE": 3, "RSTAT": 1, "DLVRCD": "A", "FDATE": 12222025}
    return b.make_change_message(
        "oeordh", BRNCH=b.BRANCH, ORDER=order_id, **defaults | overrides
    )


def event_message(order_id: int, event_code: str, event_time: str) -> dict:
    time_fields = {
        "order_date": "2025-12-22",
        "event_date": "2025-12-22",
        "event_time": event_time,
    }
    return b.make_change_message(
        "otslog",
        branch=b.BRANCH,
        order_number=order_id,
        event_code=event_code,
        **time_fields,
    )


@pytest.fixture(scope="module")
def day(data_folder) -> str:
    return data_folder(**build_day_tables())


@pytest.fixture
def result(spark, day):
    def run_job(
        job_name: str,
        columns: str,
        condition: str = "true",
        folder: str = day,
        **job_kwargs,
    ) -> set:
        rows = collect_sorted_rows(
            JOBS[job_name](spark, folder, **job_kwargs)
            .filter(condition)
            .select(*columns.split())
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def test_scorecard_aggregates_shipped_orders(result):
    expected_row = (
        b.BRANCH,
        ago(30).date(),
        "HotShot",
        2,
        1,
        1,
        Decimal("50.00"),
        31.0,
        10.0,
    )
    assert result("branch_sla_scorecard", "*") == {expected_row}


def test_sla_is_met_when_stage_duration_equals_target(result):
    assert result("sla_events", "stage duration_seconds sla_met", "order_id = 1") == {
        ("Picking", 1200, True),
        ("Staging", 240, True),
        ("Packing", 0, True),
        ("Shipping", 180, True),
    }


def test_stricter_sla_config_rollout_increases_delayed_count(result, data_folder):
    lenient_config = {"sla_config": [b.target("HotShot", 25, 20, 20, 10, 10)]}
    assert result(
        "sla_config_rollout",
        "*",
        folder=data_folder(**build_day_tables() | lenient_config),
    ) == {
        ("pick", "HotShot", "Moving Slow", 2, 1),
        ("pick", "HotShot", "Delayed", 0, 2),
    }


def test_stage_panels_report_order_counts(result):
    picked_filter = "stage = 'picked'"
    assert result(
        "stage_summary_detail", "row_no sla_status order_count order_id", picked_filter
    ) == {
        (1, "Delayed", 1, None),
        (2, "Moving Slow", 1, None),
        (3, "Delayed", None, 1),
        (4, "Moving Slow", None, 2),
    }
    expected_counts = {("Delayed", 1), ("Moving Slow", 1)}
    assert (
        result("stage_status_summary", "sla_status order_count", picked_filter)
        == expected_counts
    )
    filters = {
        "stages": ["picked"],
        "statuses": ["Delayed"],
        "order_types": ["HotShot"],
    }
    assert result("stage_status_trend", "*", **filters) == {
        ("picked", ago(40), "Delayed", 1)
    }
    filter_values = result("stage_filter_values", "*")
    assert filter_values >= {("stage", "picked", 2), ("order_type", "HotShot", 10)}


def test_pick_sla_status_per_order_and_time_bucket(result):
    expected_statuses = {(1, "Delayed"), (2, "Moving Slow"), (3, None)}
    assert (
        result("order_status_series", "order_id pick_sla_status") == expected_statuses
    )
    assert result("pick_status_5min_stream", "bucket pick_sla_status order_count") == {
        (ago(60), "Delayed", 1),
        (ago(60), "Moving Slow", 1),
        (ago(25), None, 1),
    }


def test_fulfilment_metrics_use_ingestion_time(result):
    columns = "order_number status pick_cmp_dt pick_sla_breached"
    assert result("fulfilment_metrics_refresh", columns) == {
        (1, "Ship", ago(37), True),
        (2, "Ship", ago(39), False),
        (3, "PickS", None, False),
        (4, "BO", None, False),
    }


def test_legacy_sla_targets_event_timeline_and_route_summary(result):
    expected_targets = {(1, 20), (2, 20), (3, 20), (4, 9999)}
    assert result("sla_targets_legacy", "order_id pick_sla_minutes") == expected_targets
    timeline = result(
        "order_event_timeline", "event_no event_code deliveries", "order_id = 3"
    )
    assert timeline == {(1, "CRT", 1), (2, "RLS", 2)}
    assert result("route_type_summary", "*") == {("H", 2, 1, 3), (None, 1, 1, 0)}


def test_returns_source_rows_for_single_order(result):
    rows = result(
        "order_source_rows", "table_name backorder_qty", branch=b.BRANCH, order=4
    )
    assert rows == {("raw_oeordh", None), ("raw_oeordl", 2), ("raw_wmopckh", None)}


def test_backlog_replay_counts_open_picks_over_time(result):
    columns = "clock_ts open_orders slow_orders delayed_orders oldest_start_ts"
    period = TimeRange(ago(47), b.CLOCK)
    assert result("sla_backlog_replay", columns, "stage = 'pick'", period=period) == {
        (ago(45), 2, 0, 0, ago(58)),
        (ago(40), 1, 1, 0, ago(58)),
        *((ago(minutes), 1, 0, 0, ago(22)) for minutes in (20, 15, 10)),
        (ago(5), 1, 1, 0, ago(22)),
        (ago(0), 1, 0, 1, ago(22)),
    }


def test_hot_shots_reclassified_as_transfers_are_no_longer_delayed(result):
    columns = "order_id order_type_after type_changed delayed_before delayed_after"
    assert result("route_reload_impact", columns) == {
        (1, "Transfer", True, True, False),
        (2, "Transfer", True, False, False),
        (3, "Transfer", True, True, False),
        (4, "BO", False, False, False),
    }


def test_recomputes_only_changed_orders_that_remain_eligible(result, data_folder):
    changes = [
        header_change(1),
        header_change(1, RSTAT=9),
        header_change(4, DLVRCD="B"),
    ]
    folder = data_folder(**build_day_tables(), bus_messages=changes)
    expected_row = (b.BRANCH, 4, "HotShot", "BO", 20, 20, 10, 10)
    assert result("fulfilment_recompute_stream", "*", folder=folder) == {expected_row}


def test_late_arriving_order_raises_alerts(result, data_folder):
    folder = data_folder(**build_day_tables())

    def ingest_and_get_alerts(minutes: int, *messages: dict) -> set:
        b.append_rows(folder, "bus_messages", list(messages))
        job_kwargs = {
            "out_dir": f"{folder}/out",
            "clock": b.CLOCK + timedelta(minutes=minutes),
        }
        return result(
            "sla_feed_to_alerts",
            "sla_status due_ts",
            "order_id = 5",
            folder,
            **job_kwargs,
        )

    slow_alert = ("Moving Slow", ago(1))
    delayed_alert = ("Delayed", ago(-3))
    assert ingest_and_get_alerts(0, event_message(5, "RLS", "23:43:00")) == set()
    assert ingest_and_get_alerts(0, header_change(5)) == {slow_alert}
    assert ingest_and_get_alerts(3) == {slow_alert, delayed_alert}
    assert ingest_and_get_alerts(3, header_change(5, RSTAT=9)) == set()


def test_report_reflects_route_and_carrier_updates(result, data_folder):
    folder = data_folder(**build_day_tables())

    def ingest_and_get_report(*messages: dict) -> set:
        b.append_rows(folder, "bus_messages", list(messages))
        columns = "order_type status pick_sla carrier service"
        job_kwargs = {"out_dir": f"{folder}/out"}
        return result(
            "fulfilment_feed_to_report",
            columns,
            "order_number = 3",
            folder,
            **job_kwargs,
        )

    assert ingest_and_get_report() == {("Ecommerce", "PickS", 120, None, None)}
    assert ingest_and_get_report(
        b.make_change_message(
            "dl_rte", RTEID=1, BRANCH=b.BRANCH, SHIP_METH="A", RTE_TYPE="C"
        ),
        b.make_change_message(
            "dl_rte", RTEID=2, BRANCH=b.BRANCH, SHIP_METH="A", RTE_TYPE="H"
        ),
        b.make_change_message(
            "ship_code", SHIP_METH="A", CARRIER="Old", SERVICE="Slow"
        ),
        b.make_change_message(
            "ship_code", SHIP_METH="A  ", CARRIER=" Van ", SERVICE="  "
        ),
    ) == {("Store Fulfillment", "PickS", 20, "Van", None)}
    expected_after_pick = {("Store Fulfillment", "PickC", 20, "Van", None)}
    assert (
        ingest_and_get_report(event_message(3, "PCK", "23:59:00"))
        == expected_after_pick
    )
    route_update = b.make_change_message(
        "dl_rte", RTEID=1, BRANCH=b.BRANCH, SHIP_METH="B", RTE_TYPE="C"
    )
    assert ingest_and_get_report(route_update) == {
        ("HotShot", "PickC", 20, "Van", None)
    }
    carrier_update = b.make_change_message(
        "ship_code", SHIP_METH="A", CARRIER="Bike", SERVICE="Fast"
    )
    assert ingest_and_get_report(carrier_update) == {
        ("HotShot", "PickC", 20, "Bike", "Fast")
    }


def test_payment_reconciliation_and_recent_revenue_snapshots(result, data_folder):
    folder = data_folder(
        shop_orders=[
            b.make_shop_order("a", "c1", "9.00", ago(9)),
            *(
                b.make_shop_order(order_id, "c1", "5.00", ago(8 - i))
                for i, order_id in enumerate("abcd")
            ),
        ],
        shop_order_items=[b.item("a", "2.50", 2), b.item("b", "1.00")],
        shop_payments=[
            *(
                b.make_payment(f"p{i}", order_id, "2.50", ago(1))
                for i, order_id in enumerate("aabcccx")
            ),
            b.make_payment("failed", "d", "5.00", ago(1), status="failed"),
        ],
    )
    findings = result(
        "order_payment_reconciliation", "order_id finding items_match", folder=folder
    )
    assert findings == {
        ("a", "paid", True),
        ("b", "underpaid", False),
        ("c", "overpaid", False),
        ("d", "unpaid", False),
        ("x", "no_order", False),
    }
    latest_snapshots = result("recent_revenue_snapshots", "*", folder=folder, count=2)
    assert latest_snapshots == {(1, "c1", ago(5), 29), (2, "c1", ago(6), 24)}


def test_counter_rate_gauge_average_and_topic_status(result, data_folder):
    def make_metric_message(
        metric: str, region: str, second: int, value: float
    ) -> dict:
        timestamp = f"2025-12-23T00:00:{second:02d}Z"
        payload = {
            "metric": metric,
            "region": region,
            "timestamp": timestamp,
            "value": value,
        }
        return b.message("metrics", payload, kafka_partition=int(region == "west"))

    counter_samples = ((0, 100), (20, 110), (20, 130), (40, 10))
    messages = [
        make_metric_message("hits_total", "east", *sample) for sample in counter_samples
    ]
    messages += [
        make_metric_message("load", "east", *sample)
        for sample in ((1, 9), (2, 1), (2, 2))
    ]
    folder = data_folder(
        bus_messages=[*messages, make_metric_message("load", "west", 5, 6)]
    )
    assert result("counter_rate", "*", folder=folder) == {
        ("hits_total", "east", b.CLOCK, 3, 40, 1)
    }
    assert result("gauge_average", "*", folder=folder) == {("load", b.CLOCK, 2, 4)}
    partition_shares = result(
        "bus_topic_status", "message_count topic_share_pct", folder=folder
    )
    assert partition_shares == {(7, Decimal("87.50")), (1, Decimal("12.50"))}


def test_field_conformance(result, data_folder):
    payloads = (
        {"SHIP_METH": "A", "CARRIER": 7},
        {"SHIP_METH": None, "carrier": "x"},
        "[]",
    )
    messages = [b.message("ship_code", payload) for payload in payloads]
    folder = data_folder(setup_files=b.make_field_specs(), bus_messages=messages)
    columns = "field_name declared_type filled_count empty_count wrong_type_count"
    assert result(
        "erp_field_conformance", columns, "kafka_topic = 'ship_code'", folder
    ) == {
        ("SHIP_METH", "string", 1, 1, 0),
        ("SERVICE", "string", 0, 2, 0),
        ("CARRIER", "string", 1, 1, 1),
        ("carrier", None, 1, 1, 0),
    }
