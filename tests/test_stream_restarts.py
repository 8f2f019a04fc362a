"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

from random import Random

import pytest

from dockclock.cli import jobs
from dockclock.expected_sql import load_expected_sql
from dockclock.sources.tables import Tables
from dockclock.streaming.shop.consumers import LEDGER, PaymentConsumer
from tests.builders import append_rows
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_results_equal, run_sql

STREAM_JOBS = {
    name: job for name, job in jobs().items() if ".streaming." in job.__module__
}

# These jobs emit running totals, which are only meaningful in message bus order.
ORDER_SENSITIVE_JOBS = {"revenue_snapshot_writer", "revenue_history_handover"}


@pytest.fixture(scope="module")
def runs(spark, in_background, data_folder):
    def verify_incremental_runs(job_name: str) -> None:
        job = STREAM_JOBS[job_name]
        tables = generate_edge_case_tables(seed=2)
        source_table = "raw_otslog" if ".events." in job.__module__ else "bus_messages"
        rows = tables.pop(source_table)
        if job_name not in ORDER_SENSITIVE_JOBS:
            Random(job_name).shuffle(rows)
        folder = data_folder(**tables)
        batch_size = len(rows) // 3
        for batch in (
            rows[:batch_size],
            rows[batch_size:-batch_size],
            rows[-batch_size:],
        ):
            append_rows(folder, source_table, batch)
            result_df = job(spark, folder, f"{folder}/out")
        assert_results_equal(result_df, run_sql(folder, load_expected_sql(job_name)))

    return in_background(verify_incremental_runs)


def test_backlog_is_processed_in_bounded_batches(spark, data_folder):
    tables = generate_edge_case_tables(seed=2)
    messages = tables.pop("bus_messages")
    folder = data_folder(**tables, bus_messages=messages[::3])
    for start in (1, 2):
        append_rows(folder, "bus_messages", messages[start::3])
    job = PaymentConsumer(Tables(spark, folder, files_per_batch=1)).drain()
    assert job.store.read(LEDGER).count() == 3
    assert_results_equal(
        job.result(), run_sql(folder, load_expected_sql("payment_consumer"))
    )
