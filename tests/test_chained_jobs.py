"""Integration tests for jobs that read the output of upstream jobs."""

import re
from decimal import Decimal

import pytest

from dockclock.cli import jobs
from dockclock.expected_sql import load_expected_sql
from dockclock.functions.filters import TimeRange
from tests import builders as b
from tests.support import assert_results_equal, column, collect_sorted_rows, run_sql

JOBS = jobs()

# Maps each dashboard panel to the job that materializes its source table.
UPSTREAM_JOBS = {
    "sla_breach_trend": "sla_breach_5min_refresh",
    "sla_order_details": "order_sla_record",
    "stage_status_trend": "stage_history",
    "stage_drilldown": "stage_history",
    "top_revenue_customers": "revenue_backfill",
    "counter_rate": "metric_ingest",
    "daily_orders_vs_payments": "commerce_day_store",
    "event_order_check": "event_time_backfill",
}
# Maps each report to (streaming job, input table that the stream updates).
STREAMING_SOURCES = {
    "fulfilment_report": ("erp_header_sink", "raw_oeordh"),
    "daily_revenue": ("payment_consumer", "shop_payments"),
    "customer_spend": ("order_consumer", "shop_orders"),
}


@pytest.fixture(scope="module")
def chains(spark, in_background, odd_folder, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("outputs")

    def check_job_chain(name: str) -> None:
        out_dir = output_root / name
        sql = load_expected_sql(name)
        if name in UPSTREAM_JOBS:
            JOBS[UPSTREAM_JOBS[name]](spark, odd_folder, out_dir)
            assert_results_equal(
                JOBS[name](spark, ["no raw data", out_dir]), run_sql(odd_folder, sql)
            )
        else:
            stream, table = STREAMING_SOURCES[name]
            JOBS[stream](spark, odd_folder, out_dir)
            landed_tables = {table: run_sql(odd_folder, load_expected_sql(stream))}
            actual_df = JOBS[name](spark, [odd_folder, out_dir])
            assert_results_equal(actual_df, run_sql(odd_folder, sql, **landed_tables))

    return in_background(check_job_chain)


@pytest.mark.parametrize("name", UPSTREAM_JOBS)
def test_panel_reads_materialized_table_without_raw_data(chains, name):
    chains[name].result()


@pytest.mark.parametrize("name", STREAMING_SOURCES)
def test_report_reads_streaming_output(chains, name):
    chains[name].result()


def test_invalid_upstream_output_folder_raises(spark, odd_folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["daily_revenue"](spark, [odd_folder, tmp_path])


@pytest.mark.parametrize("load", ["route_file_load", "missing_routes_insert"])
def test_loaded_routes_change_order_types(spark, data_folder, tmp_path, load):
    folder = data_folder(
        raw_oeordh=[b.header(1, dlvrcd="A")],
        setup_files=b.make_text_file("ship_meth.csv", f"{b.BRANCH},A,H,Express"),
    )
    JOBS[load](spark, folder, tmp_path)
    for folders, expected in ((folder, "Ecommerce"), ([folder, tmp_path], "HotShot")):
        assert (
            JOBS["order_classification"](spark, folders).first().order_type == expected
        )


def test_backfill_stream_and_reports_share_one_revenue_table(
    spark, data_folder, tmp_path
):
    folder = data_folder(
        shop_orders=[b.make_shop_order("old", "c1", "7.00", b.ago(days=40))],
        bus_messages=[b.message("orders", b.make_order_payload("new"))],
    )
    JOBS["revenue_backfill"](spark, folder, tmp_path)
    snapshots_df = JOBS["revenue_snapshot_writer"](spark, folder, tmp_path)
    assert_results_equal(
        snapshots_df, run_sql(folder, load_expected_sql("revenue_snapshot_writer"))
    )
    summary = JOBS["revenue_summary"](spark, ["no raw data", tmp_path]).first()
    assert (summary.total_records, summary.total_revenue_sum) == (2, Decimal("17.00"))


def test_shop_reports_read_ingested_items_and_prune_month_partitions(
    spark, data_folder, tmp_path
):
    item_payload = {"productId": "p", "productName": "Hose", "price": 5, "quantity": 1}
    folder = data_folder(
        shop_customers=[b.make_customer("c1", country="Peru")],
        shop_orders=[
            b.make_shop_order(f"o{n}", "c1", "1.00", b.ago(days=40 * n))
            for n in range(1, 4)
        ],
        shop_order_items=[b.item("o1", "1.00")],
        bus_messages=[
            b.message("orders", b.make_order_payload(o, items=[item_payload] * 2))
            for o in "aab"
        ],
    )
    ranking_df = JOBS["shop_feed_to_dashboard"](
        spark, folder, tmp_path, TimeRange(b.CLOCK)
    )
    assert collect_sorted_rows(ranking_df) == [(1, "Peru", 2, 0, 0)]
    input_folders = [folder, tmp_path / "orders"]
    for report_df in (ranking_df, JOBS["last_hour_by_minute"](spark, input_folders)):
        months = set(re.findall("utc_month=([^/]*)", " ".join(report_df.inputFiles())))
        assert months <= {"2025-12"}
    assert months == {"2025-12"}
    items = column(
        JOBS["order_item_details"](spark, input_folders), "order_id", by="item_id"
    )
    assert sorted(items.values()) == ["a", "a", "b", "b", "o1"] and None not in items


def test_live_panels_read_materialized_sla_evaluation_without_event_log(
    spark, odd_folder, tmp_path
):
    JOBS["sla_feed_to_alerts"](spark, odd_folder, tmp_path)
    sinks = {"raw_oeordh": "erp_header_sink", "raw_oeordl": "erp_line_sink"}
    sinks["raw_otslog"] = "stored_and_feed_events"
    landed_tables = {
        table: run_sql(odd_folder, load_expected_sql(sink))
        for table, sink in sinks.items()
    }
    for panel in ("live_breach_counts", "live_breach_orders", "sla_breach_summary"):
        expected = run_sql(odd_folder, load_expected_sql(panel), **landed_tables)
        assert_results_equal(JOBS[panel](spark, ["no raw data", tmp_path]), expected)
