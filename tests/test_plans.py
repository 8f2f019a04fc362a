"""Tests for physical plan properties that only matter at scale and are not visible in results."""

import re
from types import SimpleNamespace

import pytest

from dockclock.cli import jobs
from dockclock.expected_sql import load_expected_sql
from dockclock.functions.filters import TimeRange
from dockclock.operators import customers
from dockclock.session import new_work_dir, get_shared_dir
from dockclock.sources import tables
from tests import builders as b
from tests.support import assert_results_equal, run_sql, settings_changed

JOBS = jobs()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan(spark, capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with settings_changed(spark, NO_BROADCAST_CONF):
        yield get_formatted_plan


@pytest.mark.parametrize(
    "job",
    [
        "sla_breach_reporting",
        "sla_breach_summary",
        "stage_status_trend",
        "live_breach_counts",
    ],
)
def test_event_log_is_scanned_once_and_aggregated_before_shuffle(
    spark, odd_folder, plan, job
):
    plan_text = plan(JOBS[job](spark, odd_folder))
    assert re.findall(r"ReadSchema: struct<(olbran.*)>", plan_text) == [
        "olbran:bigint,olord:bigint,oltran:string,oltdat:int,olttim:string"
    ]
    assert "partial_min(event_ts" in plan_text and "EqualTo(otype,3)" in plan_text
    assert len(re.findall(r"\) BroadcastExchange", plan_text)) == len(
        ["routes", "targets"]
    )
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan_text)


def test_route_table_above_size_threshold_is_not_broadcast(
    spark, odd_folder, plan, monkeypatch
):
    assert "Broadcast" in plan(JOBS["order_classification"](spark, odd_folder))
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 100)
    assert "Broadcast" not in plan(JOBS["order_classification"](spark, odd_folder))


def test_branch_filter_is_pushed_down_to_every_scan(spark, odd_folder, plan):
    plan_text = plan(JOBS["fulfilment_report"](spark, odd_folder, branch=7))
    pushed_filters = re.findall("PushedFilters: .*", plan_text)
    assert len(pushed_filters) == 5 and all(
        ",7)" in filters for filters in pushed_filters
    )


def test_time_range_filter_is_pushed_down(spark, odd_folder, plan):
    plan_text = plan(JOBS["daily_revenue"](spark, odd_folder, TimeRange(b.CLOCK)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_date", plan_text
    )


def test_filters_do_not_duplicate_json_parsing(spark, odd_folder, plan):
    assert plan(JOBS["counter_rate"](spark, odd_folder)).count("from_json(") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd_folder, plan):
    assert "row_number(), 500, Partial" in plan(
        JOBS["stage_drilldown"](spark, odd_folder)
    )


def test_order_histories_are_complete_across_pages(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(customers, "ORDERS_PER_PAGE", 3)
    expected = run_sql(odd_folder, load_expected_sql("customer_order_history"))
    assert_results_equal(JOBS["customer_order_history"](spark, odd_folder), expected)


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
