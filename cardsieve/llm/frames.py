"""DataFrame transformations shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)

from cardsieve.operators.facts import Facts
from cardsieve.scratch import materialize, new_folder, scratch_scope
from cardsieve.storage import write_parquet

# A word is a sequence of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def digest(*cols: Column | str) -> Column:
    """Hash the columns into a null-safe 128-bit join key. Null matches null and differs from every string."""
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    prefixed = [
        coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
        for col in string_cols
    ]
    return unhex(substring(sha2(concat(*prefixed), 256), 1, 32))


def evaluate_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(col)`, evaluating `col` only once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(col), lambda x: func(x))[0]


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols`, so their names cannot collide."""
    return df.select(
        struct("*").alias("row"), *(col.alias(name) for name, col in temp_cols.items())
    )


def unpack_rows(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing any columns with the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: F.col("row")[name] for name in names} | result_cols
    # Rename last, or a result expression could resolve to an input column instead of a temporary one.
    return packed_df.select(
        *(col.alias(f"_{i}") for i, col in enumerate(columns.values()))
    ).toDF(*columns)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join a lookup table, broadcasting it if its materialized size is small and salting hot keys otherwise."""
    lookup_df = lookup_df if stored else materialize(lookup_df)
    return (
        Facts(df).join(lookup_df, join_key, how, spread_by=salt_col, stored=True).rows
    )


def pack_and_join(
    docs: DataFrame, stored: DataFrame, on: str, **temp_cols: Column
) -> DataFrame:
    """Left-join the `packed` documents to a materialized table. Large groups of duplicates are salted."""
    facts = Facts(docs).transform(
        lambda df: packed(df, doc_id=F.col("doc_id"), **temp_cols)
    )
    return facts.join(stored, on, "left", spread_by="doc_id", stored=True).rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run the decorated transformation eagerly and keep only its result in the shared scratch directory.

    Intermediate tables are deleted on exit and shuffle files after each step, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = new_folder(spark, "rows")
        with scratch_scope(spark), _eager_shuffle_cleanup(spark):
            result = steps(df, *args, **kwargs)
            write_parquet(result, output_dir)
        return spark.read.schema(result.schema).parquet(output_dir)

    return wrapper


def stored_results(
    steps: Callable[..., Sequence[DataFrame]],
) -> Callable[..., list[DataFrame]]:
    """Like `stored_result`, for a function that returns multiple DataFrames."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> list[DataFrame]:
        spark = df.sparkSession
        output_dir = new_folder(spark, "tables")
        with scratch_scope(spark), _eager_shuffle_cleanup(spark):
            results = {
                f"{output_dir}/{i}": result
                for i, result in enumerate(steps(df, *args, **kwargs))
            }
            for path, result in results.items():
                write_parquet(result, path)
        return [
            spark.read.schema(result.schema).parquet(path)
            for path, result in results.items()
        ]

    return wrapper


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in `sum_cols`, grouped by `group_cols`.

    Rows are range-partitioned and each partition is offset by the total of the preceding ones, so
    groups can be arbitrarily large. `df` is scanned twice and should be materialized or cheap to compute.
    """
    partitioned = df.withColumns(dict(sum_cols)).repartitionByRange(
        *group_cols, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    partition_offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {name: F.sum(name).over(offset_window) - F.col(name) for name in sum_cols}
        )
        .withColumn("_opening", lit(True))
    )
    prefix_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(F.col("_opening").isNull(), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(prefix_window) for name in sum_cols})
        .where("_opening IS NULL")
        .drop("_range", "_opening")
    )


def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) spans within each document."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", count_if("opens").over(window))
        .groupBy(*group_cols, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session configures it explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
