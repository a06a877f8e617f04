"""Test the Hilbert curve, shard balancing and min/max data skipping."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cardsieve.llm import queries
from cardsieve.llm.hilbert import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, read_parquet_rows
from tests.support.compare import assert_same_rows


def assert_balanced_sorted_shards(rows: list, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert [row.slot for row in rows] == [
        slot for count in counts for slot in range(count)
    ]
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices(dimensions * [1 << bits]).reshape(dimensions, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index.tolist()) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(0) == 1).all()


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    points = spark.range(1024).selectExpr(
        "pow(id % 32, 5) AS x", "date_add('2021-01-01', int(id / 32)) AS y"
    )
    sharded_df = assign_shards(points, ["x", "y"], 16)
    file_stats = write_shards(sharded_df, ["x", "y"], str(tmp_path / "shards"))
    assert file_stats.where("32 BETWEEN min_x AND max_x").count() == 4
    assert file_stats.where("'2021-01-20' BETWEEN min_y AND max_y").count() == 4
    files = list(tmp_path.glob("shards/*/*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == 16 * [
        list(range(64))
    ]

    small_file_stats = write_shards(
        sharded_df, ["x", "y"], str(tmp_path / "finer"), file_rows=16
    )
    assert (
        small_file_stats.count() == 64
        and small_file_stats.where("32 BETWEEN min_x AND max_x").count() == 8
    )
    files = sorted(tmp_path.glob("finer/shard=3/*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == np.arange(
        64
    ).reshape(4, 16).tolist()


def test_balances_weights_when_all_rows_share_a_cell(spark):
    df = spark.range(1, 301).withColumn("kind", lit("same"))
    loads = Counter()
    for row in assign_shards(df, ["kind"], 7, weight=col("id")).collect():
        loads[row.shard] += row.id
    assert len(loads) == 7 and all(
        abs(load - loads.total() / 7) <= 300 for load in loads.values()
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs, ["source", "lang", "doc_id"], 20)
    assert_balanced_sorted_shards(sharded_df.collect(), 20)
    assert_same_rows(
        sharded_df.drop("curve", "shard", "slot"), docs.drop("shard", "slot")
    )
    assert_same_rows(
        assign_shards(docs.repartition(3), ["source", "lang", "doc_id"], 20), sharded_df
    )
    assert assign_shards(docs.limit(0), ["source"], 4).isEmpty()


def test_sample_corpus_shards_are_balanced_and_complete(spark, corpus_dir):
    rows = queries.hilbert_shards(spark, corpus_dir).collect()
    assert_balanced_sorted_shards(rows, queries.SHARDS)
    texts = [
        (n, text.encode())
        for n, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text), "rows") for n, text in texts],
    )
