"""Tests for SLA rules against hand-calculated expected results."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from dockclock.functions.filters import TimeRange
from dockclock.plans.sla import breaches, history, orders
from dockclock.sources.store import Store
from tests import builders as b
from tests.support import assert_results_equal, column, collect_sorted_rows

# Boundary values at and around 25%, 80% and 100% of the 1200-second HotShot pick target.
SECONDS = (300, 301, 959, 960, 1199, 1200, 1201)


@pytest.fixture(scope="module")
def hot_shots(data_folder):
    """Return a factory that builds a HotShot order per ``SECONDS`` value (its ID) from an events callback."""
    return lambda events_fn: data_folder(
        raw_oeordh=[b.header(n, dlvrcd="H1") for n in SECONDS],
        ship_meth=[b.make_route("H1", "H")],
        sla_config=b.make_standard_targets(),
        raw_otslog=[
            b.make_event(n, code, event_ts)
            for n in SECONDS
            for code, event_ts in events_fn(n).items()
        ],
    )


@pytest.fixture(scope="module")
def open_picks(hot_shots):
    return hot_shots(lambda n: {"RLS": b.ago(seconds=n)})


@pytest.fixture(scope="module")
def finished_picks(hot_shots):
    return hot_shots(
        lambda n: {"RLS": b.ago(seconds=n), "PCK": b.CLOCK, "SHV": b.CLOCK}
    )


def _collect_by_seconds(df, column_name: str) -> list:
    values_by_order_id = column(df, column_name, by="order_id")
    return [values_by_order_id.get(n) for n in SECONDS]


def test_order_type_classification_rules(spark, data_folder):
    codes = ["C", "H", "T", "R", "r", "N", "unknown"]
    headers = [b.header(n, dlvrcd=code) for n, code in enumerate(codes)]
    headers += [
        b.header(7, dlvrcd="C", cusno=b.KEY_ACCOUNT_CUSTOMER),
        b.header(8, cusno=-b.KEY_ACCOUNT_CUSTOMER),
    ]
    headers += [b.header(9), b.header(10), b.header(11, rstat=9), b.header(12, otype=1)]
    folder = data_folder(
        raw_oeordh=headers,
        raw_oeordl=[b.line(9, boqty=1, iexch=None), b.line(10, boqty=1, iexch="D")],
        ship_meth=[b.make_route(code, code) for code in "CHTRr"]
        + [b.make_route("N", None)],
    )
    route_based_types = ["StoreFulfillment", "HotShot", "Transfer", "Route", "Regular"]
    other_types = [
        "Ecommerce",
        "Ecommerce",
        "KeyAccount",
        "Ecommerce",
        "BO",
        "Ecommerce",
    ]
    expected = dict(enumerate(route_based_types + other_types))
    assert (
        column(orders.order_classification(spark, folder), "order_type", "order_id")
        == expected
    )
    expected_legacy = expected | dict.fromkeys((4, 9, 11, 12), "Ecommerce")
    assert (
        column(orders.order_lifecycle_legacy(spark, folder), "order_type", "order_id")
        == expected_legacy
    )


def test_key_account_order_sla_from_creation_to_shipping(spark, data_folder):
    created_ts = b.ago(hours=14)
    offset_minutes = {"CRT": 0, "RLS": 10, "PCK": 15, "OSC": 90, "SPK": 150, "SVC": 190}
    events = [
        b.make_event(1, code, created_ts + timedelta(minutes=m))
        for code, m in offset_minutes.items()
    ]
    folder = data_folder(
        raw_oeordh=[b.header(1, cusno=b.KEY_ACCOUNT_CUSTOMER)],
        sla_config=b.make_standard_targets(),
        raw_otslog=events,
    )
    assert collect_sorted_rows(orders.sla_evaluation(spark, folder))[0][-5:] == (
        45,
        45,
        60,
        20,
        120,
    )
    assert collect_sorted_rows(breaches.sla_breach_5min_refresh(spark, folder)) == [
        ("stage_complete", created_ts, "KeyAccount", "HISTORICAL", "Delayed", 1),
        ("stage_started", created_ts, "KeyAccount", "HISTORICAL", "Delayed", 1),
    ]
    deadlines = tuple(created_ts + timedelta(minutes=m) for m in (45, 45, 20, 120))
    assert collect_sorted_rows(orders.sla_deadlines(spark, folder))[0][-4:] == deadlines


def test_stage_is_slow_at_80_percent_of_target_and_delayed_at_100(
    spark, open_picks, finished_picks
):
    expected_states = [
        None,
        None,
        None,
        "Moving Slow",
        "Moving Slow",
        "Delayed",
        "Delayed",
    ]
    for breaches_df in (
        breaches.sla_breach_realtime(spark, open_picks),
        breaches.sla_breach_history(spark, finished_picks),
    ):
        assert _collect_by_seconds(breaches_df, "pick_breach_state") == expected_states


def test_stage_history_reports_slow_above_25_percent_of_target(spark, finished_picks):
    picks_df = history.stage_history(spark, finished_picks).filter("stage = 'picked'")
    assert _collect_by_seconds(picks_df, "sla_status") == [
        "SLA Met",
        *["Moving Slow"] * 4,
        *["Delayed"] * 2,
    ]
    assert _collect_by_seconds(picks_df, "sla_met") == [True] * 6 + [False]


def test_live_monitor_reports_delayed_only_above_target(spark, open_picks):
    assert collect_sorted_rows(breaches.live_breach_counts(spark, open_picks)) == [
        ("HotShot", 1, 3)
    ]
    breaches_df = breaches.live_breach_orders(spark, open_picks)
    assert _collect_by_seconds(breaches_df, "row_no") == [None, None, 4, 5, 2, 3, 1]
    assert (
        _collect_by_seconds(breaches_df, "sla_used_pct")[2:]
        == [Decimal(80)] * 2 + [Decimal(100)] * 3
    )


def test_shipped_orders_can_be_excluded_from_realtime_scope(spark, finished_picks):
    def get_breach_scopes(**options) -> set[str]:
        report_df = breaches.sla_breach_reporting(
            spark, finished_picks, b.ago(hours=-1), **options
        )
        return {row.breach_scope for row in report_df.collect()}

    assert get_breach_scopes() == {"REALTIME", "HISTORICAL"}
    assert get_breach_scopes(shipped_stay_open=False) == {"HISTORICAL"}


@pytest.mark.parametrize(
    ("rules", "before_one", "at_one"),
    [
        (
            {"then": {"pick": 1, "stage": 2}, "else": {"pick": 3, "stage": 4}},
            (1, 2),
            (3, 4),
        ),
        ({"then": {"pick": 0}}, (0, 60), (50, 60)),
        ({"then": {"pick": "1", "stage": 2}, "else": [3]}, (50, 2), (50, 60)),
        ({"order_time_before_hour": "13", "then": {"pick": 1}}, (50, 60), (50, 60)),
    ],
)
def test_targets_switch_at_cutoff_hour(spark, data_folder, rules, before_one, at_one):
    config = b.target(
        "KeyAccount", 50, 60, 1, 1, 1, rules={"order_time_before_hour": 13} | rules
    )
    folder = data_folder(sla_config=[config])
    cutoff_ts = datetime(2025, 12, 22, 13, tzinfo=UTC)
    for order_ts, expected in (
        (cutoff_ts - timedelta(seconds=1), before_one),
        (cutoff_ts, at_one),
    ):
        assert (
            orders.sla_target_lookup(spark, folder, "KeyAccount", order_ts).first()[:2]
            == expected
        )


def test_unknown_order_type_has_no_targets(spark, open_picks):
    assert orders.sla_target_lookup(spark, open_picks, "x' OR true --").isEmpty()


def test_panels_filter_by_scope_type_and_period(spark, open_picks):
    def count_orders(panel, **filters) -> int:
        return sum(
            row.order_count for row in panel(spark, open_picks, **filters).collect()
        )

    assert count_orders(breaches.sla_breach_summary, type_pattern="tSh") == 4
    assert count_orders(breaches.sla_breach_summary, type_pattern="hotshot") == 0
    assert count_orders(breaches.sla_breach_summary, scopes=["HISTORICAL"]) == 0
    bucket_range = TimeRange(b.ago(minutes=25), b.ago(minutes=20))
    assert count_orders(breaches.sla_breach_trend, period=bucket_range) == 4
    assert (
        count_orders(breaches.sla_breach_trend, period=bucket_range.without_end()) == 1
    )


def test_refresh_with_duplicate_keys_leaves_tables_unchanged(
    spark, open_picks, tmp_path
):
    counts_df = breaches.sla_breach_5min_refresh(spark, open_picks, tmp_path)
    store = Store(spark, tmp_path)
    with pytest.raises(ValueError, match="not unique"), store.commit() as commit:
        breaches.write_breach_tables(commit, counts_df.union(counts_df))
    assert_results_equal(breaches.read_breach_tables(store.snapshot()), counts_df)
