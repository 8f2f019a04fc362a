"""Tests for load and backfill jobs: reporting and idempotency."""

import pytest
from py4j.protocol import Py4JJavaError

from dockclock.operators.erp_messages import column_name
from dockclock.plans.ingest import event_log, lookups
from dockclock.plans.ingest.extracts import EXTRACT_TABLES, load_extracts
from dockclock.plans.monitoring.quality import landed_table_audit
from dockclock.sources.extracts import EXTRACT_FIELDS, write_extract
from dockclock.sources.folders import Folder
from dockclock.sources.registry import SchemaRegistry
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables
from tests import builders as b
from tests.support import assert_results_equal, column, collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [
        event_log.event_time_backfill,
        event_log.order_log_reload,
        lookups.missing_routes_insert,
    ],
)
def test_job_is_idempotent(spark, odd_folder, tmp_path, job):
    first_run_df = job(spark, odd_folder, tmp_path)
    assert_results_equal(job(spark, odd_folder, tmp_path), first_run_df)


def test_rejected_route_lines_are_stored_with_line_numbers(
    spark, data_folder, tmp_path, caplog
):
    lines = b.make_text_file(
        "ship_meth.csv", "1,A,C,Old", "", "x,A,C,", "1,B,CC,", "1,A,,New"
    )
    with caplog.at_level("INFO", "dockclock"):
        routes_df = lookups.route_file_load(
            spark, data_folder(setup_files=lines), tmp_path
        )
    assert collect_sorted_rows(routes_df) == [(1, "A", None, "New")]
    rejected_df = Store(spark, tmp_path).read(lookups.REJECTED_ROUTE_LINES)
    assert column(rejected_df, "reason", by="line_no") == {
        3: "no branch",
        4: "route_type too long",
    }
    assert (
        "4 lines read, 2 loaded, 2 rejected" in caplog.text
        and "{None: 1}" in caplog.text
    )


def test_new_schema_version_is_registered_only_when_fields_change(
    spark, data_folder, tmp_path
):
    def register_and_list_versions(fields: dict[str, str]) -> list[dict]:
        folder = data_folder(setup_files=b.make_field_spec("feed-value.csv", fields))
        lookups.field_spec_schemas(spark, folder, tmp_path)
        return [
            v.fields
            for v in SchemaRegistry(Folder(spark, tmp_path)).history("feed", "value")
        ]

    v1_fields = {"A": "int"}
    v2_fields = {"A": "long", "B": "string"}
    assert (
        register_and_list_versions(v1_fields)
        == register_and_list_versions(v1_fields)
        == [v1_fields]
    )
    assert register_and_list_versions(v2_fields) == [v1_fields, v2_fields]


def test_extracts_round_trip_through_files(spark, data_folder, tmp_path):
    texts = [None, "", " ", " a ", 'say "a", b', "two\nlines", "\\", "NULL", "é"]
    folder = data_folder(
        raw_oeordh=[
            b.header(n, dlvrcd=text, cusno=b.KEY_ACCOUNT_CUSTOMER)
            for n, text in enumerate(texts)
        ],
        raw_oeordl=[b.line(1, n, iexch=text) for n, text in enumerate(texts)],
        raw_wmopckh=[b.pick(1, picker=picker) for picker in "AB"],
    )
    source_tables = {
        "headers": "raw_oeordh",
        "lines": "raw_oeordl",
        "picks": "raw_wmopckh",
    }
    for kind, table_name in source_tables.items():
        write_extract(Tables(spark, folder)[table_name], kind, f"{tmp_path}/{kind}")

    summary_df = load_extracts(spark, tmp_path, f"{tmp_path}/out")
    assert [row[-4:] for row in collect_sorted_rows(summary_df)[:2]] == [
        (0, 0, 0, 0),
        (len(texts), 1, 1, 2),
    ]
    for kind, table_name in source_tables.items():
        loaded_df, original_df = (
            Tables(spark, d)[table_name] for d in (["none", f"{tmp_path}/out"], folder)
        )
        assert loaded_df.dtypes == original_df.dtypes
        extract_columns = list(map(column_name, EXTRACT_FIELDS[kind]))
        assert_results_equal(
            loaded_df.select(extract_columns), original_df.select(extract_columns)
        )


def test_extract_with_mismatched_columns_loads_no_tables(spark, tmp_path):
    for kind in EXTRACT_TABLES:
        (tmp_path / kind).write_text("OBR,ONO,OCO,OWHSE\n1,2,3,4\n")
    with pytest.raises(Py4JJavaError):
        load_extracts(spark, tmp_path, f"{tmp_path}/out")
    assert Store(spark, f"{tmp_path}/out").snapshot().table_names() == []


def test_audit_reports_missing_tables_and_columns(spark, tmp_path, caplog):
    b.append_rows(tmp_path, "raw_oeordl", [b.line(1)])
    with caplog.at_level("INFO", "dockclock"):
        orphan_counts = column(
            landed_table_audit(spark, tmp_path), "orphan_rows", by="table_name"
        )
    assert orphan_counts == {
        "raw_oeordh": 0,
        "raw_oeordl": 1,
        "raw_wmopckh": 0,
        "raw_otslog": 0,
    }
    assert (
        "table raw_otslog is missing" in caplog.text and "lbrnch bigint" in caplog.text
    )
