"""Pipeline that turns raw documents into token shards in training order.

Each stage takes (spark, docs, dataset_dir). Its output is materialized as Parquet and read back as
the next stage's input, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from cardsieve.llm.curriculum import apply_training_order, plan_curriculum
from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    assign_source_schedules,
    read_table,
    tokenize,
)
from cardsieve.scratch import materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the dataset's labelled documents."""
    return train_quality_model(spark, dataset_dir).keep(docs, MIN_QUALITY)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, dataset_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, dataset_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Sample and repeat documents according to the curriculum, sorted by training position."""
    return apply_training_order(
        docs, plan_curriculum(docs, assign_source_schedules(docs)), annotate=False
    )


def write_tokens(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Write token shards in the documents' stored order and return metadata for each document copy."""
    stored_order = struct(
        length(input_file_name()),
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return tokenize(docs, stored_order)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. See each operator for how it handles edge cases."""
    docs = read_table(spark, dataset_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, dataset_dir))
    return docs
