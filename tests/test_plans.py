"""Test catalog queries against their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from eventknit.plans.catalog import all_queries
from tests.support.tables import to_multiset, run_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield query result futures for the selected tests.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(request, results, name, data):
    actual = results[name, data].result()
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(name))
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_handles_empty_tables(results, empty_dir, name, data):
    actual = results[name, data].result()
    if get_reference_sql(name):
        assert to_multiset(actual) == to_multiset(
            run_sql(empty_dir, get_reference_sql(name))
        )
    elif name == "approx_active_transactions":
        assert to_multiset(actual) == {("all", None, 0): 1}
    else:
        assert actual.num_rows == 0
