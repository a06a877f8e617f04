"""As-of join: enrich each fact with the state of its key at the fact's timestamp.

Versions are first converted to non-overlapping spans, so the lookup is an equi-join that neither
duplicates facts nor needs a second pass to choose a match. Each fact is compared with the spans
for its key. For keys with many spans, a page index narrows the candidates first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from cardsieve.operators.facts import Facts, TableScale
from cardsieve.operators.joins import join_summary
from cardsieve.operators.sequences import Sequences
from cardsieve.scratch import materialize

# Maximum number of spans a fact is compared with in one join.
MAX_SPANS = 256

# Page size as a fraction of the span limit, used when paging is needed.
PAGE_FRACTION = 1 / 8


@dataclass(frozen=True)
class Timeline:
    """Half-open spans [`span_start`, `span_stop`), with an optional multilevel page index."""

    levels: Sequence[tuple[Sequence[str], DataFrame]]

    @classmethod
    def of_spans(
        cls,
        spans: DataFrame,
        key: str,
        max_spans_per_key: int,
        span_limit: int = MAX_SPANS,
    ) -> Timeline:
        """Build a timeline from at most `max_spans_per_key` non-overlapping spans per key."""
        levels = []
        page_size = max(2, int(span_limit * PAGE_FRACTION))
        while max_spans_per_key > span_limit:
            page_column = f"_page_{len(levels)}"
            numbered_df = Sequences(
                Facts(materialize(spans)), [key], ["span_start"]
            ).numbered(page_column)
            paged_df = materialize(
                numbered_df.withColumn(page_column, ceil(col(page_column) / page_size))
            )
            levels.append(([key, page_column], paged_df))
            spans = paged_df.groupBy(key, page_column).agg(
                F.min("span_start").alias("span_start"),
                F.max("span_stop").alias("span_stop"),
            )
            max_spans_per_key = math.ceil(max_spans_per_key / page_size)
        return cls([([key], spans), *reversed(levels)])

    @classmethod
    def of_versions(
        cls,
        versions: DataFrame,
        key: str,
        max_versions_per_key: int,
        span_limit: int = MAX_SPANS,
    ) -> Timeline:
        """Build a timeline from spans that may repeat or overlap, preferring the latest start."""
        versions = versions.where("span_start < span_stop")
        if max_versions_per_key <= span_limit:
            spans = _resolve_per_key(versions, key)
        else:
            hot_keys = versions.groupBy(key).count().where(col("count") > span_limit)
            spans = _resolve_per_key(
                join_summary(versions, hot_keys, key, "left_anti"), key
            ).unionByName(
                _resolve_by_blocks(
                    join_summary(versions, hot_keys, key, "left_semi"), key
                )
            )
        return cls.of_spans(spans, key, 2 * max_versions_per_key, span_limit)

    def attach(self, facts: Facts, how: str = "left") -> Facts:
        """Join each fact to the span containing its `trans_date`; `how` is left or inner."""
        range_condition = "span_start <= trans_date AND trans_date < span_stop"
        for join_keys, spans in self.levels:
            helper_columns = ("span_start", "span_stop", *join_keys[1:])
            facts = facts.join(spans, join_keys, how, range_condition).transform(
                methodcaller("drop", *helper_columns)
            )
        return facts


def _state_columns(versions: DataFrame, key: str) -> list[str]:
    return [
        name
        for name in versions.columns
        if name not in (key, "span_start", "span_stop")
    ]


def _resolve_per_key(versions: DataFrame, key: str) -> DataFrame:
    """Select the latest version between adjacent span boundaries, for keys within the span limit."""
    state_columns = _state_columns(versions, key)
    grouped_df = versions.groupBy(key).agg(
        collect_set(struct("span_start", "span_stop", *state_columns)).alias("versions")
    )
    boundaries = sort_array(array_union("versions.span_start", "versions.span_stop"))
    return (
        grouped_df.withColumn("edges", boundaries)
        .selectExpr(
            key,
            """inline(transform(edges, (edge, i) -> struct(
                edge AS span_start,
                get(edges, i + 1) AS span_stop,
                array_max(filter(versions, v -> v.span_start <= edge AND edge < v.span_stop))
                    AS winner)))""",
        )
        .where("winner IS NOT NULL")
        .select(
            key,
            "span_start",
            "span_stop",
            *[f"winner.{name}" for name in state_columns],
        )
    )


def _resolve_by_blocks(versions: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps for keys with any number of versions, using O(n log n) rows.

    The segments between adjacent span boundaries are numbered. As in a segment tree, each version
    covers a range of segments that is a union of at most two aligned blocks of each size 1, 2, 4
    and so on. A segment belongs to one block of each size and takes the latest version across
    those blocks.
    """
    versions = materialize(versions.distinct())
    boundaries = versions.select(
        key, explode(array("span_start", "span_stop")).alias("edge")
    )
    scale = TableScale(boundaries)
    ordered_boundaries = Sequences(
        Facts.computed(boundaries.distinct(), scale), [key], ["edge"]
    )
    numbered_boundaries = ordered_boundaries.of(ordered_boundaries.numbered("number"))
    segments = materialize(numbered_boundaries.with_neighbours(ahead=["edge"]))
    level = explode(sequence(lit(0), lit(scale.rows.bit_length())))

    def get_boundary_numbers(boundary_column: str, number_column: str) -> DataFrame:
        return segments.select(
            key, col("edge").alias(boundary_column), col("number").alias(number_column)
        )

    blocks = (
        versions.join(get_boundary_numbers("span_start", "low"), [key, "span_start"])
        .join(get_boundary_numbers("span_stop", "high"), [key, "span_stop"])
        .withColumn("level", level)
        .withColumn("first_block", expr("shiftright(low - 1, level) + 1"))
        .withColumn("last_block", expr("shiftright(high, level) - 1"))
        .where("first_block <= last_block")
        .withColumn("block", explode(array("first_block", "last_block")))
        .groupBy(key, "level", "block")
        .agg(F.max("span_start").alias("span_start"))
    )
    segment_blocks = segments.withColumn("level", level).withColumn(
        "block", expr("shiftright(number, level)")
    )
    latest_per_segment = (
        join_summary(segment_blocks, blocks, [key, "level", "block"])
        .groupBy(key, "edge", "next_edge")
        .agg(F.max("span_start").alias("span_start"))
    )
    return latest_per_segment.join(versions, [key, "span_start"]).select(
        col("edge").alias("span_start"),
        col("next_edge").alias("span_stop"),
        key,
        *_state_columns(versions, key),
    )
