"""Tests that join strategies are chosen by size and plans avoid unnecessary scans and shuffles."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from cardsieve.operators import rules
from cardsieve.operators.facts import Facts
from cardsieve.operators.joins import is_broadcastable
from cardsieve.operators.keyed import (
    filter_by_batch_keys,
    compute_key_ranges,
    get_new_records,
)
from cardsieve.period import Period
from cardsieve.scratch import materialize
from cardsieve.sources.dataset import Dataset
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_is_broadcastable_uses_source_sizes(spark):
    small_df = spark.range(100_000)
    large_df = spark.range(10**9)
    assert is_broadcastable(small_df.join(small_df, "id"))
    assert not is_broadcastable(small_df.join(large_df, "id"))
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_shuffle_join_spreads_hot_key_across_partitions(crowded, plan, hot_key):
    facts_df = crowded.range(60_000).selectExpr(
        "string(id) AS trans_id", f"if(id % 2 = 0, {hot_key}, id % 3000) AS key"
    )
    lookup_df = crowded.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = Facts(facts_df).join(lookup_df, "key", "left").rows

    assert "Broadcast" not in plan(joined_df)
    assert_same_rows(
        joined_df, facts_df.join(lookup_df, "key", "left").select(*joined_df.columns)
    )
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 20_000


def test_all_rules_share_one_shuffle_and_one_sort(spark, bank_dir, plan):
    plan_text = plan(rules.find_hits(Dataset(spark, bank_dir).bank()))
    assert plan_text.count("dwh_transactions.parquet") == 1
    assert len(re.findall(r"\(\d+\) Exchange\nInput.*trans_id", plan_text)) == 1
    assert len(re.findall(r"\(\d+\) Sort\n", plan_text)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, bank_dir, plan):
    period = Period.of_day(date(2021, 2, 10))
    plan_text = plan(rules.city_changes(Dataset(spark, bank_dir).bank(), period))
    pushed_filters, read_schema = re.search(
        r"dwh_transactions.parquet]\n(.*)\n(.*)", plan_text
    ).groups()
    assert "GreaterThanOrEqual(trans_date,2021-02-09T23:00)" in pushed_filters
    assert "LessThan(trans_date,2021-02-11T00:00)" in pushed_filters
    assert re.findall(r"(\w+):[st]", read_schema) == [
        "trans_id",
        "trans_date",
        "card_num",
        "terminal",
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_get_new_records_keeps_first_row_per_new_key(request, session):
    spark = request.getfixturevalue(session)
    batch_df = spark.sql(
        "VALUES ('b', 2), ('b', 1), ('c', 3), ('d', 4) AS (key, place)"
    )
    existing_df = spark.sql("VALUES ('a'), ('d'), ('d'), (NULL) AS (key)")
    assert_same_rows(
        get_new_records(batch_df, existing_df, "key", ["place"]), [("b", 1), ("c", 3)]
    )


def test_lookup_larger_than_its_sources_is_not_broadcast(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    lookup_df = session.range(5000).selectExpr(
        "id AS key", "sha2(string(id), 512) AS wide"
    )
    facts_df = session.range(100_000).selectExpr("id AS key", "string(id) AS trans_id")
    assert is_broadcastable(lookup_df) and "Broadcast" not in plan(
        Facts(facts_df).join(lookup_df, "key").rows
    )


def test_outlier_key_does_not_widen_key_ranges(crowded):
    existing_df = crowded.range(100_000, 200_000).selectExpr("string(id) AS key")
    batch_df = existing_df.where("key >= '199000' OR key = '100007'").union(
        crowded.sql("VALUES ('odd'), (NULL)")
    )
    ranges = compute_key_ranges(batch_df, "key")
    assert (
        sum(
            any(low <= str(key) <= high for low, high in ranges)
            for key in range(100_000, 200_000)
        )
        == 1001
    )
    assert filter_by_batch_keys(existing_df, batch_df, "key").count() == 1001


def test_prepartitioned_facts_are_not_reshuffled(crowded):
    facts_df = materialize(
        crowded.range(900).selectExpr("id", "if(id < 300, 0, id % 50) AS key")
    )
    with Facts(facts_df).laid_out("key", "id") as join:
        for factor in (2, 3):
            lookup_df = materialize(
                crowded.range(40).selectExpr("id AS key", f"id * {factor} AS value")
            )
            joined_df = join(lookup_df)
            assert sorted(joined_df.collect()) == sorted(
                facts_df.join(lookup_df, "key").collect()
            )
        plan_text = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "InMemoryTableScan" in plan_text
            and "Exchange" not in plan_text.partition("InMemoryTableScan")[0]
        )
