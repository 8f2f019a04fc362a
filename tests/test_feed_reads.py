"""Test that the ERP feeds avoid unnecessary scans of their own tables. All data is synthetic."""

from collections import Counter

import pytest

from dockclock.sources import store as store_module
from dockclock.sources.landed import EVENT_LOG, HEADERS, LINES, PICKS
from dockclock.sources.store import Commit, Snapshot
from dockclock.sources.tables import Tables
from dockclock.streaming.erp.alerts import AlertFeed
from dockclock.streaming.erp.breach_tables import (
    OPEN_ORDERS,
    SETTLED_COUNTS,
    BreachTableFeed,
)
from dockclock.streaming.erp.fulfilment import ReportFeed
from dockclock.streaming.erp.sinks import HeaderSink
from dockclock.streaming.events.service_levels import ALERTS, TIMERS
from tests import builders as b
from tests.support import collect_sorted_rows

COPY, FIRST_BATCH = 1, 2


@pytest.fixture
def scans(monkeypatch) -> Counter:
    """Count directory scans, keyed by (table, ID of the commit that wrote it, partition)."""
    scan_counts = Counter()
    original_scan = Snapshot._scan

    def record_scan(snapshot, table, pieces):
        for piece in pieces:
            scan_counts[
                table, int(piece.path.partition("write_id=")[2][:12]), piece.partition
            ] += 1
        return original_scan(snapshot, table, pieces)

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    return scan_counts


def header_change(order: int | None, delivery_code: str | None) -> dict:
    return b.make_change_message(
        "oeordh", BRNCH=b.BRANCH, ORDER=order, DLVRCD=delivery_code
    )


def event_message(
    order: int | None, event_code: str | None, event_time: str | None
) -> dict:
    date_fields = dict.fromkeys(("order_date", "event_date"), "2025-12-22")
    event_fields = {"branch": b.BRANCH, "order_number": order, "event_code": event_code}
    return b.make_change_message(
        "otslog", **event_fields, **date_fields, event_time=event_time
    )


@pytest.fixture
def hot_shots(data_folder) -> str:
    """Create a data folder of HotShot orders.

    Order 1 is duplicated and picked late, 2 starts in the feed, and 3 has no valid event.
    """
    orders = (1, 1, 2, 3, None)
    return data_folder(
        setup_files=b.make_field_specs(),
        sla_config=b.make_standard_targets(),
        ship_meth=[b.make_route("A", "H")],
        raw_oeordh=[b.header(order, dlvrcd="A") for order in orders],
        raw_oeordl=[b.line(order) for order in orders],
        raw_wmopckh=[b.pick(order) for order in orders],
        raw_otslog=[
            b.make_event(order, "RLS", b.ago(hours=1)) for order in (1, 1, None)
        ],
        bus_messages=[
            *(event_message(order, "PCK", "23:30:00") for order in (1, 1, None)),
            event_message(2, "RLS", "23:43:00"),
            event_message(3, None, None),
            b.message("otslog", ""),
        ],
    )


def test_sink_scans_only_streamed_rows_for_previous_versions(spark, data_folder, scans):
    stale_message = header_change(1, "late")
    folder = data_folder(
        setup_files=b.make_field_specs(),
        raw_oeordh=[
            b.header(n, dlvrcd="old", kafka_offset=2**40) for n in (1, 1, 2, 2, 3, None)
        ],
        bus_messages=[header_change(1, "new"), header_change(None, "no key")],
    )
    job = HeaderSink(Tables(spark, folder)).drain()
    assert not scans

    b.append_rows(folder, "bus_messages", [stale_message, header_change(3, None)])
    job.drain()
    assert scans == {(HEADERS, FIRST_BATCH, "0"): 1}
    landed_rows = collect_sorted_rows(job.result().select("order_no", "dlvrcd"))
    assert landed_rows == [(1, "new"), (2, "old"), (2, "old"), (3, None), (None, "old")]


@pytest.mark.parametrize("stored", [[], [b.header(1), b.header(2, kafka_offset=2**40)]])
def test_compaction_preserves_message_precedence(
    spark, data_folder, monkeypatch, stored
):
    monkeypatch.setattr(store_module, "MAX_PIECES_PER_PARTITION", 1)
    folder = data_folder(setup_files=b.make_field_specs(), raw_oeordh=stored)
    job = HeaderSink(Tables(spark, folder))
    stale_message = header_change(1, "late")
    for messages in (
        [header_change(1, "new")],
        [stale_message, header_change(2, "new")],
    ):
        b.append_rows(folder, "bus_messages", messages)
        job.drain()
    assert collect_sorted_rows(job.result().select("order_no", "dlvrcd")) == [
        (1, "new"),
        (2, "new"),
    ]


def test_initial_report_scans_each_seeded_table_once(spark, hot_shots, scans):
    new_order_messages = [
        b.make_change_message("oeordh", BRNCH=b.BRANCH, ORDER=4, OTYPE=3, RSTAT=1),
        b.make_change_message(
            "oeordl", LBRNCH=b.BRANCH, LORDER=4, LLINE=1, RSTAT=1, IEXCH=" ", BOQTY=2
        ),
        b.make_change_message(
            "wmopckh", OBR=b.BRANCH, ONO=4, OCO=1, OWHSE=b.BRANCH, PICKER=""
        ),
    ]
    b.append_rows(hot_shots, "bus_messages", new_order_messages)
    job = ReportFeed(Tables(spark, hot_shots)).drain()
    seed_scans = {
        (table, count)
        for (table, commit_id, _), count in scans.items()
        if commit_id == COPY
    }
    assert seed_scans == {(table, 1) for table in (HEADERS, LINES, PICKS, EVENT_LOG)}
    assert collect_sorted_rows(
        job.result().select("order_number", "status", "pick_strt_dt")
    ) == [
        (1, "PickC", "2025-12-22 23:00:00"),
        (2, "PickS", "2025-12-22 23:43:00"),
        (3, " ", None),
        (4, "BO", None),
    ]
    assert (job.store.read(EVENT_LOG).count(), job.dead_letters().count()) == (8, 1)


def test_timers_are_written_after_alerts_materialize_cache(
    spark, hot_shots, monkeypatch
):
    # A cached block is only computed twice on separate executors, so check the write order instead.
    written_tables = []
    written_before = {}
    original_write = Commit._write

    def record_write(commit, table, df, is_change):
        written_before[table] = list(written_tables)
        pieces = original_write(commit, table, df, is_change)
        written_tables.append(table)
        return pieces

    monkeypatch.setattr(Commit, "_write", record_write)
    job = AlertFeed(Tables(spark, hot_shots), clock=lambda: b.CLOCK).drain()
    assert Counter(
        collect_sorted_rows(job.result().select("order_id", "stage", "sla_status"))
    ) == {
        (1, "pick", "Moving Slow"): 2,
        (1, "pick", "Delayed"): 2,
        (1, "stage_started", "Moving Slow"): 2,
        (1, "stage_started", "Delayed"): 2,
        (2, "pick", "Moving Slow"): 1,
    }
    timers_df = job.store.read(TIMERS).select("order_id", "sla_status", "due_ts")
    assert collect_sorted_rows(timers_df) == [(2, "Delayed", b.ago(minutes=-3))]
    assert ALERTS in written_before[TIMERS]


def test_initial_breach_tables_are_built_from_single_aggregation(
    spark, hot_shots, scans
):
    # Order 5 is settled and falls in the same delayed-pick group as order 6, which is still open.
    b.append_rows(
        hot_shots, "raw_oeordh", [b.header(order, dlvrcd="A") for order in (5, 6)]
    )
    pick_starts = [b.make_event(order, "RLS", b.ago(hours=1)) for order in (5, 6)]
    pick_ends = [
        b.make_event(5, "PCK", b.ago(minutes=30)),
        b.make_event(6, "PCK", b.ago(minutes=1)),
    ]
    ship_events = [b.make_event(order, "SHV", b.CLOCK) for order in (5, 6)]
    b.append_rows(hot_shots, "raw_otslog", pick_starts + pick_ends + ship_events)
    now = b.CLOCK
    job = BreachTableFeed(Tables(spark, hot_shots), clock=lambda: now).drain()
    assert not {table for table, _, _ in scans} & {OPEN_ORDERS, SETTLED_COUNTS}

    def collect_status_counts(counts_df) -> list[tuple]:
        return collect_sorted_rows(
            counts_df.select("stage", "breach_scope", "sla_status", "order_count")
        )

    picked = ("pick", "HISTORICAL", "Delayed")
    waiting = ("stage_started", "REALTIME", "Delayed")
    slow, delayed = (
        ("pick", "REALTIME", status, 1) for status in ("Moving Slow", "Delayed")
    )
    assert collect_status_counts(job.result()) == [(*picked, 2), slow, (*waiting, 3)]
    assert collect_status_counts(job.store.read(SETTLED_COUNTS)) == [
        (*picked, 1),
        (*waiting, 3),
    ]

    now = b.ago(minutes=-3)
    assert collect_status_counts(job.drain().result()) == [
        (*picked, 2),
        delayed,
        (*waiting, 3),
    ]
