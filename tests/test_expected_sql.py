"""Test that every job with a reference SQL query exactly matches that query's DuckDB result."""

import pytest

from dockclock.cli import jobs
from dockclock.expected_sql import load_expected_sql, has_expected_sql
from tests.builders import make_field_specs
from tests.support import assert_results_equal, run_sql, require_sample_folder

JOBS = {name: job for name, job in jobs().items() if has_expected_sql(name)}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "odd rows", "empty tables"])
def comparisons(request, spark, in_background, odd_folder, data_folder):
    generated_folders = {
        "odd rows": odd_folder,
        "empty tables": data_folder(setup_files=make_field_specs()),
    }
    folder = generated_folders.get(request.param) or require_sample_folder(
        request.param
    )
    return in_background(
        lambda name: assert_results_equal(
            JOBS[name](spark, folder), run_sql(folder, load_expected_sql(name))
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(comparisons, name):
    comparisons[name].result()
