"""Test the shared helpers: tokenization, prefix sums, digests and the Bloom filter."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, desc, when, xxhash64

from cardsieve.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from cardsieve.llm.frames import digest, stored_result, with_prefix_sums
from cardsieve.llm.words import Words
from cardsieve.scratch import materialize
from tests.llm.corpus import tokenize_normalized, shingles
from tests.support.compare import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaaaaaB1я .\n\x00", max_size=60), max_size=6),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [
        shingle
        for text in texts
        for shingle in shingles(tokenize_normalized(text), width)
    ]
    _, starts = words.shingle_starts(width)
    assert words.phrases(starts, starts + width).to_pylist() == [
        b" ".join(s).decode() for s in expected
    ]
    hashes = words.shingle_hashes(width)[starts].tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_prefix_sums_span_partitions_and_reset_per_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(200).withColumn("group", when(col("id") % 10 == 0, "rare"))
    totals = with_prefix_sums(df, [desc("id")], {"before": col("id")}, ["group"])
    expected = [
        (n, sum(m for m in range(n + 1, 200) if (m % 10 == 0) == (n % 10 == 0)))
        for n in range(200)
    ]
    assert_same_rows(totals.select("id", "before"), expected)


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = spark.sql(
        "VALUES (NULL, ''), ('', NULL), ('-', ''), ('a', 'b'), ('ab', ''), (NULL, NULL)"
    )
    assert pairs.select(count_distinct(digest("col1", "col2"))).first()[0] == 6


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000).select("id", xxhash64("id").alias("hashed"))
    bloom = broadcast_bloom_filter(df.where("id < 1000"), "hashed")
    matched_indices = probe_bloom_filter(
        bloom.value, df.toArrow()["hashed"].to_numpy().view(np.uint64)
    )
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1030
    )


def test_stored_result_deletes_intermediate_tables_and_preserves_conf(spark):
    files, original_conf = [], spark.conf.getAll

    @stored_result
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert spark.conf.getAll == original_conf
