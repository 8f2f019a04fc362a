"""Test approximate aggregates against exact values, and forecasts against holdout orders."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median

import pytest

from dockclock.expected_sql import load_expected_sql
from dockclock.operators.breaches import BREACH_STAGES
from dockclock.plans.commerce.reports import distinct_customers_approx
from dockclock.plans.monitoring.quality import event_arrival_lag
from dockclock.plans.sla.forecasts import (
    TRAINING_CUTOFF,
    cycle_time_model,
    pick_breach_risk_model,
)
from dockclock.plans.sla.history import stage_duration_percentiles
from tests import builders as b
from tests.odd_rows import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql, require_sample_folder


@pytest.fixture(params=["sample tables", "odd rows"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else require_sample_folder("sf0.1")


def _load_sla_evaluation(folder: str) -> list[dict]:
    return run_sql(folder, load_expected_sql("sla_evaluation")).to_pylist()


def _get_duration_seconds(order: dict, start: str, end: str) -> float | None:
    return order[start] and order[end] and (order[end] - order[start]).total_seconds()


def _assert_percentiles(estimates: list, quantiles: tuple, values: list) -> None:
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert fmean(v < estimate for v in values) <= quantile + 0.005
        assert fmean(v <= estimate for v in values) >= quantile - 0.005


def test_stage_percentile_rank_error_is_within_half_percent(spark, folder):
    durations = defaultdict(list)
    for order in _load_sla_evaluation(folder):
        for stage in BREACH_STAGES:
            seconds = _get_duration_seconds(order, stage.start, stage.end)
            if seconds is not None and seconds >= 0:
                durations[order["order_type"], stage.name].append(seconds)
    for order_type, stage, count, max_duration, *estimates in collect_sorted_rows(
        stage_duration_percentiles(spark, folder)
    ):
        values = durations.pop((order_type, stage))
        assert (count, max_duration) == (len(values), max(values))
        _assert_percentiles(estimates, (0.5, 0.9, 0.99), values)
    assert not durations


def test_arrival_lag_percentile_rank_error_is_within_half_percent(spark, folder):
    exact_lags_sql = f"""SELECT olbran, list(epoch_ms(received_at) - epoch_ms(event_ts))
        FROM ({load_expected_sql('timed_events')})
        WHERE olbran NOTNULL AND received_at NOTNULL AND event_ts NOTNULL GROUP BY olbran"""
    lags = dict(collect_sorted_rows(run_sql(folder, exact_lags_sql)))
    for branch, count, late_count, *estimates in collect_sorted_rows(
        event_arrival_lag(spark, folder)
    ):
        values = lags.pop(branch)
        assert (count, late_count) == (
            len(values),
            sum(lag > 300_000 for lag in values),
        )
        _assert_percentiles(estimates, (0.5, 0.95, 0.99), values)
    assert not lags


def test_approx_distinct_customer_count_is_within_five_percent(spark, folder):
    customers_by_period = defaultdict(list)
    for customer_id, order_date in collect_sorted_rows(
        run_sql(folder, "SELECT customer_id, order_date FROM shop_orders")
    ):
        for period in (
            ("day", f"{order_date:%Y-%m-%d}"),
            ("month", f"{order_date:%Y-%m}"),
            ("all", "all"),
        ):
            customers_by_period[period].append(customer_id)
    for grain, label, count, estimate in collect_sorted_rows(
        distinct_customers_approx(spark, folder)
    ):
        customer_ids = customers_by_period.pop((grain, label))
        assert count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)
    assert not customers_by_period


def _collect_predictions(predictions_df) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in collect_sorted_rows(predictions_df)}


def _split_outcomes(
    folder: str, start: str, end: str, label_fn, cut=TRAINING_CUTOFF
) -> tuple[list, dict]:
    """Split at the cutoff into training labels and holdout labels keyed by branch and order."""
    train_labels, holdout_labels = [], {}
    for order in _load_sla_evaluation(folder):
        seconds = _get_duration_seconds(order, start, end)
        label = None if seconds is None else label_fn(order, seconds)
        if order[start] and order[start] >= cut:
            holdout_labels[order["branch_id"], order["order_id"]] = label
        elif seconds is not None and order[end] < cut:
            train_labels.append(label)
    return train_labels, holdout_labels


def _split_pick_outcomes(folder: str, **cut) -> tuple[list, dict]:
    def is_delayed(order: dict, seconds: float) -> bool:
        return seconds >= 60 * order["pick_sla_minutes"]

    return _split_outcomes(
        folder, "pick_start_ts", "pick_complete_ts", is_delayed, **cut
    )


def _split_cycle_outcomes(folder: str, **cut) -> tuple[list, dict]:
    return _split_outcomes(
        folder, "order_created_ts", "ship_ts", lambda _, seconds: seconds, **cut
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pick_risk_model_beats_base_rate_log_loss(spark, scale):
    train_labels, holdout_labels = _split_pick_outcomes(require_sample_folder(scale))
    predictions = _collect_predictions(
        pick_breach_risk_model(spark, require_sample_folder(scale))
    )
    assert {
        order: delayed for order, (delayed, _) in predictions.items()
    } == holdout_labels
    labeled_rows = [row for row in predictions.values() if row[0] is not None]
    base_rate = fmean(train_labels)
    log_loss = fmean(
        -math.log(risk if delayed else 1 - risk) for delayed, risk in labeled_rows
    )
    assert log_loss <= 0.97 * fmean(
        -math.log(base_rate if delayed else 1 - base_rate)
        for delayed, _ in labeled_rows
    )


def _compute_gain_over_median_baseline(spark, folder: str) -> float:
    train_labels, holdout_labels = _split_cycle_outcomes(folder)
    predictions = _collect_predictions(cycle_time_model(spark, folder))
    assert {
        order: actual for order, (actual, _) in predictions.items()
    } == holdout_labels
    labeled_rows = [
        row for row in predictions.values() if row[0] is not None and row[0] >= 0
    ]
    mae = fmean(abs(actual - predicted) for actual, predicted in labeled_rows)
    baseline = median(train_labels)
    return 1 - mae / fmean(abs(actual - baseline) for actual, _ in labeled_rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_cycle_time_model_beats_median_baseline(spark, scale):
    assert (
        _compute_gain_over_median_baseline(spark, require_sample_folder(scale)) >= 0.2
    )


def test_cycle_time_model_learns_rare_slow_order_type(spark, data_folder):
    headers, events = [], []
    for order in range(1500):
        is_slow = order % 5 == 0
        created_ts = b.ago(days=1 + order % 7, minutes=order)
        headers.append(b.header(order, dlvrcd=None if is_slow else "H"))
        shipped_ts = created_ts + timedelta(
            minutes=480 if is_slow else 30, seconds=order % 97
        )
        events += [
            b.make_event(order, "CRT", created_ts),
            b.make_event(order, "SHV", shipped_ts),
        ]
    config_tables = {
        "ship_meth": [b.make_route("H", "H")],
        "sla_config": b.make_standard_targets(),
    }
    folder = data_folder(raw_oeordh=headers, raw_otslog=events, **config_tables)
    assert _compute_gain_over_median_baseline(spark, folder) >= 0.95


@pytest.mark.parametrize(
    "cut", [b.ago(hours=2), b.ago(days=9999)], ids=["little past", "no past"]
)
def test_every_holdout_order_gets_valid_prediction(spark, odd_folder, cut):
    risks = _collect_predictions(pick_breach_risk_model(spark, odd_folder, cut))
    assert risks.keys() == _split_pick_outcomes(odd_folder, cut=cut)[1].keys()
    assert all(0 < risk < 1 for _, risk in risks.values())
    cycle_times = _collect_predictions(cycle_time_model(spark, odd_folder, cut))
    assert cycle_times.keys() == _split_cycle_outcomes(odd_folder, cut=cut)[1].keys()
    assert all(0 <= seconds < math.inf for _, seconds in cycle_times.values())


@pytest.mark.parametrize("model", [pick_breach_risk_model, cycle_time_model])
def test_labels_after_cutoff_do_not_leak_into_predictions(
    spark, odd_folder, data_folder, model
):
    tables = generate_edge_case_tables()
    cut = b.ago(hours=2)
    tables["raw_otslog"] += [
        b.make_event(header["order_no"], code, b.ago(days=-9), olbran=header["brnch"])
        for header in tables["raw_oeordh"]
        for code in ("PCK", "SHV")
    ]
    before = _collect_predictions(model(spark, odd_folder, cut))
    after = _collect_predictions(model(spark, data_folder(**tables), cut))
    assert any(after[order][0] != label for order, (label, _) in before.items())
    assert all(
        after[order][1] == pytest.approx(prediction)
        for order, (_, prediction) in before.items()
    )
