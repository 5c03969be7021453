"""Compare each catalogue query with its DuckDB reference SQL on sample, dirty, handcrafted and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellreach.plans.catalogue import all_queries
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_root, data_dir, small_dir, tmp_path_factory):
    """Map datasets to directories. ``odd`` has more nulls and duplicates; if missing, use the smallest sample."""
    dirty_dir = next(
        str(data_root / name)
        for name in ("odd", "sf0.001")
        if (data_root / name).exists()
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": data_dir,
        "odd": dirty_dir,
        "small": small_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since single-threaded query planning dominates at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "small", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(get_reference_sql(name), folders[tables])
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    always_reported_sources = (
        ["counties", "countries"] if name == "load_public_sources" else []
    )
    assert (
        sorted(results[name, tables].result().column(0).to_pylist())
        == always_reported_sources
    )
