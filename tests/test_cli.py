"""Tests for the CLI and the SQL catalog."""

import os
import signal
from collections.abc import Sequence
from datetime import UTC, datetime

import pytest

from dockclock import catalog, cli
from dockclock.functions.filters import TimeRange
from dockclock.plans.sla.breaches import sla_breach_summary
from dockclock.streaming.metrics import MetricIngest
from tests import builders as b
from tests.support import assert_results_equal, collect_sorted_rows


def test_settings_are_parsed_by_parameter_type():
    start = datetime(2025, 1, 1)
    end = datetime(2025, 1, 2, tzinfo=UTC)
    assert cli.parse_value("2025-01-01..", TimeRange) == TimeRange(start)
    half_open = cli.parse_value("2025-01-01..<2025-01-02T00:00Z", TimeRange)
    assert half_open == TimeRange(start, end).without_end()
    assert cli.parse_value("a,b", Sequence[str] | None) == ["a", "b"]
    assert cli.parse_value("", int | None) is None
    assert cli.parse_value("false", bool) is False


@pytest.mark.parametrize("setting", ["colour=red", "count=many"])
def test_invalid_setting_exits_with_error_message(setting):
    with pytest.raises(SystemExit, match=setting.partition("=")[0]):
        cli.main(["run", "top_order_places", "--data", "nowhere", "--set", setting])


def test_every_job_and_stream_is_listed(capsys):
    cli.main(["list"])
    assert {*cli.jobs(), *cli.STREAMS} <= set(capsys.readouterr().out.split())


def test_job_output_is_queryable_with_sql(spark, data_folder, capsys):
    folder = data_folder(shop_orders=[b.make_shop_order("o1", "c1", "12.34", b.CLOCK)])
    cli.main(["run", "revenue_backfill", "--data", folder, "--out", f"{folder}/out"])
    cli.main(["run", "daily_order_value", "--data", folder, "--out", f"{folder}/out"])
    query = "SELECT total_revenue + avg_order_value FROM customer_revenue, daily_order_value"
    cli.main(["sql", query, "--data", folder, f"{folder}/out"])
    assert "24.68" in capsys.readouterr().out


def test_scheduled_job_continues_after_failure_and_stops_on_sigterm(
    spark, monkeypatch, caplog
):
    run_timestamps = []

    def flaky_job(spark, data_dir, clock: datetime):
        run_timestamps.append(clock)
        if len(run_timestamps) == 1:
            raise OSError("storage is away")
        os.kill(os.getpid(), signal.SIGTERM)
        return spark.range(1)

    monkeypatch.setattr(cli, "jobs", lambda: {"flaky": flaky_job})
    cli.main(
        ["run", "flaky", "--data", "nowhere", "--every", "0.01", "--set", "clock=now"]
    )
    assert (
        len(run_timestamps) == 2
        and run_timestamps[0] < run_timestamps[1]
        and "storage is away" in caplog.text
    )


def test_follow_command_stops_stream_on_sigterm(spark, data_folder, monkeypatch):
    row_counts = []

    class InterruptedMetricIngest(MetricIngest):
        def _on_batch(self, batch_df, batch_id):
            super()._on_batch(batch_df, batch_id)
            row_counts.append(self.result().count())
            os.kill(os.getpid(), signal.SIGTERM)

    monkeypatch.setitem(cli.STREAMS, "metrics", InterruptedMetricIngest)
    folder = data_folder(bus_messages=[b.message("metrics", {"value": 1})])
    cli.main(["follow", "metrics", "--data", folder, "--out", f"{folder}/out"])
    assert row_counts == [1] and not spark.streams.active


def test_catalog_registers_sql_views_and_functions(spark, odd_folder):
    catalog.register(spark, odd_folder)
    panel_query = """SELECT stage, order_type, sla_status, sum(order_count) AS order_count
        FROM sla_breaches_5min GROUP BY ALL"""
    assert_results_equal(spark.sql(panel_query), sla_breach_summary(spark, odd_folder))
    functions_query = """SELECT time_bucket(300, event_time(20251223, '459')), base_order_type(1, 'H'),
        standard_minutes('HotShot', 'pack'), sla_status(48, 1), route_label(NULL), *
        FROM sla_targets('KeyAccount', TIMESTAMP'2025-12-22 12:59:59Z')"""
    expected = (b.CLOCK, "HotShot", 10, "Moving Slow", "Ecom", 10, 15, 20, 5, 10)
    assert collect_sorted_rows(spark.sql(functions_query)) == [expected]
