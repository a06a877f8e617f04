"""Corpus operators configured with production settings, as functions of (spark, dataset directory).

The directory contains the `documents`, `labels`, `benchmark` and `conversations` tables as `NAME.parquet`.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from cardsieve.llm.curriculum import plan_curriculum
from cardsieve.llm.decontamination import find_contamination
from cardsieve.llm.frames import text_or_empty, with_prefix_sums
from cardsieve.llm.hilbert import assign_shards
from cardsieve.llm.line_index import LineIndex
from cardsieve.llm.line_quality import STATISTICS, apply_quality_rules
from cardsieve.llm.near_duplicates import cluster_near_duplicates
from cardsieve.llm.passages import remove_repeated_passages
from cardsieve.llm.perspectives import rotate_perspectives
from cardsieve.llm.quality_model import QualityModel
from cardsieve.llm.token_shards import write_token_shards
from cardsieve.scratch import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Sampling weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight
# sources decay, medium-weight sources peak halfway, and low-weight sources ramp up toward the end.
SCHEDULES = [[7.0, 5.0, 3.0], [1.5, 2.5, 1.5], [0.25, 0.75, 2.25]]


def wavelet_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token shards in ID order and read back a summary of each document."""
    return tokenize(read_table(spark, sf_dir, "documents"))


def perspective_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def host_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality statistics, source boilerplate removal counts and filter result."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def cuckoo_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a checksum of its remaining text."""
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = LineIndex.empty(spark).insert(docs).deduplicate(docs)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's curriculum allocation and training positions, ordered by first use."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_curriculum(docs, assign_source_schedules(docs))
    ordered = plan.orderBy(get("positions", 0).asc_nulls_last(), "key")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def prefix_join_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and checksum the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chained_passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report their provenance."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", "shares_passage", "passages", "text"
    )


def weighted_minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "is_duplicate")


def factorised_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    return (
        train_quality_model(spark, sf_dir)
        .score(read_table(spark, sf_dir, "documents"))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count and clustered by source, language and size."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, ["source", "lang", "size"], SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality model on the training split, with `n_chars` as the only metadata feature."""
    labels = (
        read_table(spark, sf_dir, "labels")
        .where(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return QualityModel.fit(
        read_table(spark, sf_dir, "documents"), labels, metadata=["n_chars"]
    )


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign `SCHEDULES` round-robin to sources sorted by name, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], {"rank": lit(1)})
    schedule = array(*map(lit, SCHEDULES))[col("rank") % len(SCHEDULES)]
    return ranked.select("source", schedule.alias("schedule"))


def tokenize(
    docs: DataFrame, order: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to shared scratch storage and read back each document's token span and checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    shards = write_token_shards(
        docs, new_folder(docs.sparkSession, "tokens"), tokenizer_file, order=order
    )
    return shards.documents("ids_crc32 long", _compute_checksums)


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(flat_ids[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
