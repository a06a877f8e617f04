"""Exact deduplication of corpus texts, so that each distinct text is processed only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, octet_length

from cardsieve.llm.frames import digest, stored_result, text_or_empty, with_prefix_sums


def text_digest() -> Column:
    return digest(text_or_empty())


@stored_result
def text_catalog(docs: DataFrame) -> DataFrame:
    """Return each distinct text's `digest`, `size`, minimum document id (`first_id`) and row count (`copies`).

    `text_id` is the text's offset if all texts were concatenated in `first_id` order, nulls last.
    Ids therefore increase in that order, and `text_id` plus a word's position is globally unique.
    """
    hashed_docs = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        octet_length(text_or_empty()).alias("size"),
    )
    texts = hashed_docs.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return with_prefix_sums(
        texts, [asc_nulls_last("first_id"), "digest"], {"text_id": col("size") + 1}
    )


def get_distinct_texts(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct `text` with its catalog `text_id`, in pseudorandom digest order."""
    texts = docs.select(
        text_digest().alias("digest"), text_or_empty().alias("text")
    ).dropDuplicates(["digest"])
    return texts.join(catalog.select("digest", "text_id"), "digest", "left").select(
        "text_id", "text"
    )
