"""Tests that queries match their reference SQL, if any, on the bank dataset and synthetic messy data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsieve.queries import reports, streams
from cardsieve.queries.catalog import Query, get_all_queries
from tests.support.compare import assert_matches_sql, connect


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}
CROWDED_RUNS = ("fraud_report_run", "stream_blacklist_alerts")

# Streaming queries receive each dataset in a different number of batches.
NUM_BATCHES_BY_DATASET = {"bank_dir": 2, "messy_dir": 3, "empty_dir": 1}


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    """Generate query cases. Full pipelines repeat the same operators, so only two use `crowded` by default."""
    if "case" not in metafunc.fixturenames:
        return
    cases = []
    for name, query in QUERIES.items():
        use_default_session = (
            query.__module__ in (reports.__name__, streams.__name__)
            and name not in CROWDED_RUNS
        )
        primary_session, extra_session = (
            ("spark", "crowded") if use_default_session else ("crowded", "spark")
        )
        cases += [(name, "bank_dir", "spark"), (name, "messy_dir", primary_session)]
        if metafunc.config.getoption("exhaustive"):
            cases += [(name, "messy_dir", extra_session), (name, "empty_dir", "spark")]
    metafunc.parametrize("case", cases, ids="-".join)


def compare(case: tuple, data_dir: str, session: SparkSession) -> None:
    query = QUERIES[case[0]]
    stream_kwargs = (
        {"deliveries": NUM_BATCHES_BY_DATASET[case[1]]}
        if query.__module__ == streams.__name__
        else {}
    )
    assert_matches_sql(
        query(session, data_dir, **stream_kwargs),
        connect(data_dir),
        get_reference_sql(query),
    )


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, because each spends most of its time in query planning."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(compare, case, *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_query_matches_its_sql(case, comparisons):
    comparisons[case].result()


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if not query.__doc__ or name not in docs_text
    ] == []
