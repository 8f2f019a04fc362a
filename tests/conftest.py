"""Fixtures shared by all tests."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import write_tables
from tests.odd_rows import generate_edge_case_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes table rows to a new data folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="session")
def odd_folder(data_folder) -> str:
    return data_folder(**generate_edge_case_tables())


@pytest.fixture(scope="module")
def in_background(request):
    """Yield a function that submits a check for each job ``name`` in the module's selected tests.

    A small job uses only one core, so running several concurrently speeds up the suite considerably.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    param_sets = (
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    )
    job_names = dict.fromkeys(
        params["name"] for params in param_sets if "name" in params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_checks(check: Callable[[str], None]) -> dict[str, Future]:
            return {name: pool.submit(check, name) for name in job_names}

        yield submit_checks
        pool.shutdown(cancel_futures=True)
