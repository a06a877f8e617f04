"""Test queries against their reference SQL, where available, on the sample corpus and synthetic edge cases."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from cardsieve.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, connect
from tests.support.compare import assert_matches_sql
from tests.support.datasets import make_arrow_table

REFERENCE_SQL = {
    queries.host_line_quality: queries_sql.HOST_LINE_QUALITY,
    queries.cuckoo_line_dedup: queries_sql.DEDUPLICATED_LINES,
    queries.prefix_join_decontamination: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    rng = random.Random(9)
    data_dir = tmp_path_factory.mktemp("awkward")
    lines = [
        "".join(rng.choices("aaBé7#   \t\r\x0c \U0001f600", k=rng.randrange(60)))
        for _ in range(40)
    ]
    docs = [
        (
            n,
            "\n".join(rng.choices(lines, k=n % 9)) or None,
            rng.choice(["a", "b", None]),
        )
        for n in range(150)
    ]
    items = [(n, line[: 3 * n]) for n, line in enumerate(lines[:20])] + [(20, None)]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs + docs[:5]),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table({"item_id": "bigint", "text": "string"}, items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("dataset", ["corpus_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(request, spark, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(query(spark, data_dir), connect(data_dir), REFERENCE_SQL[query])
