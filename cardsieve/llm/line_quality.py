"""Quality rules for repetition within a document and boilerplate lines across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.frames import (
    NON_WHITESPACE_PATTERN,
    digest,
    evaluate_once,
    join_lookup,
    pack_and_join,
    split_on_whitespace,
    stored_result,
    unpack_rows,
    text_or_empty,
)
from cardsieve.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `line_documents` of a host's documents, or if
    its document count exceeds both `small_host_documents` and `line_share` of the host's total.

    A document must have at least `min_words` before and after boilerplate removal, retain at least
    `kept_percent` of its words, and have at most `repeat_percent` of its words in repeated n-grams.
    """

    line_documents: int = 6
    small_host_documents: int = 3
    line_share: float = 0.5
    min_words: int = 20
    kept_percent: int = 25
    repeat_percent: int = 30


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and flag the rows that pass the quality rules as `kept`.

    Also adds the `STATISTICS` of the original text, `base_failed` (those statistics fail the
    thresholds), `n_removed_lines`, `n_removed_words` and `depleted` (too few words remain after removal).

    Lines are compared after normalizing case, whitespace and numbers. Blank lines are preserved.
    Exact duplicates, including duplicate rows, count as one document so that they are left for
    deduplication. A null host is treated like any other host, and null or empty text fails the
    minimum word count. For web pages, pass `parse_url(url, 'HOST')` as the host.
    """
    host = col(host) if isinstance(host, str) else host
    removals = _find_boilerplate_lines(
        docs.select("doc_id", host.alias("host"), text_or_empty().alias("text")), limits
    )
    joined = pack_and_join(
        docs,
        removals,
        "key",
        key=digest(host, text_or_empty()),
        stats=compute_text_statistics(text_or_empty()),
    )

    num_words = col("stats.n_words")
    num_removed = coalesce("words", lit(0))
    removed_positions = coalesce("places", array().cast("array<int>"))
    is_repetitive = (
        100 * col("stats.n_repeat_words") > limits.repeat_percent * num_words
    )
    base_failed = (num_words < limits.min_words) | is_repetitive
    num_remaining = num_words - num_removed
    too_few_remaining = (num_removed > 0) & (
        (num_remaining < limits.min_words)
        | (100 * num_remaining < limits.kept_percent * num_words)
    )
    return unpack_rows(
        joined,
        text=remove_lines(coalesce("row.text", lit("")), removed_positions),
        **{name: col("stats")[name] for name in STATISTICS},
        base_failed=base_failed,
        kept=~base_failed & ~too_few_remaining,
        n_removed_lines=size(removed_positions).cast("long"),
        n_removed_words=num_removed,
        depleted=too_few_remaining,
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTICS`: counts of words, code points in words, `SYMBOL_PATTERN` matches,
    non-blank lines that duplicate an earlier line, and words in repeated n-grams of length `REPEAT_WINDOW`.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))

    def build_statistics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            evaluate_once(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            when(
                size(words) > REPEAT_WINDOW,
                evaluate_once(_hash_windows(words), _count_repeated_words),
            ).otherwise(0),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(STATISTICS, values))
        )

    return evaluate_once(split_on_whitespace(text), build_statistics)


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based positions from the text."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    return when(
        size(positions) > 0, evaluate_once(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


@stored_result
def _find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the positions (`places`) and total word count (`words`) of boilerplate lines per document `key`."""
    lines = docs.withColumns({"key": digest("host", "text"), "host": xxhash64("host")})
    lines = lines.select(
        "doc_id", "key", "host", posexplode(split("text", "\n")).alias("place", "line")
    )
    lines = lines.withColumn(
        "line", split_on_whitespace(lower(regexp_replace("line", "[0-9]+", "0")))
    )
    lines = materialize(
        lines.withColumns({"line": xxhash64("host", "line"), "words": size("line")})
    )
    lines = lines.where("words > 0")

    host_counts = lines.groupBy("host").agg(
        count_distinct("key").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("key").alias("documents")
    )
    doc_count = col("documents")
    line_counts = materialize(
        line_counts.where(
            doc_count > min(limits.small_host_documents, limits.line_documents)
        )
    )
    boilerplate = join_lookup(line_counts, host_counts, "host", "line").where(
        (doc_count > limits.line_documents)
        | (doc_count > limits.line_share * col("host_documents"))
    )
    return (
        join_lookup(lines, boilerplate.select("line"), "line", "doc_id")
        .select("key", "place", "words")
        .distinct()
        .groupBy("key")
        .agg(collect_list("place").alias("places"), F.sum("words").alias("words"))
    )


def _hash_windows(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic time on long texts."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.hash == prev_ngram.hash) | (ngram.hash == next_ngram.hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        ngram_hashes, lambda x, start: struct(x.alias("hash"), start.alias("start"))
    )
    all_distinct = size(array_distinct(ngram_hashes)) == size(ngram_hashes)
    return when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(sort_array(ngrams), find_repeated_starts), count_covered_words
        )
    )
