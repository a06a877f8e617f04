"""Reader for semicolon-delimited feed files, read in line-aligned blocks and parsed in the JVM.

Spark's CSV source is unsuitable: it maps columns by position although column order varies by
office, it silently replaces invalid bytes, and it cannot reject an entire file. Reading in blocks
preserves its main benefit: a large file is split across many tasks.
"""

from __future__ import annotations

import codecs
import io
import posixpath
from collections.abc import Iterator
from functools import partial

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    first,
    get,
    left,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from cardsieve.operators.facts import Facts
from cardsieve.operators.keyed import union_all
from cardsieve.operators.sequences import Sequences
from cardsieve.schemas import FEED_FILE
from cardsieve.scratch import materialize
from cardsieve.sources.remote_files import for_each_file

FILE = ["folder", "file_name"]

# The number of bytes a task reads at a time, and the maximum record size it holds in memory.
BLOCK_BYTES_SETTING = "spark.cardsieve.textBlockBytes"
RECORD_BYTES_SETTING = "spark.cardsieve.maxRecordBytes"
DEFAULT_BYTES = {BLOCK_BYTES_SETTING: 4 << 20, RECORD_BYTES_SETTING: 64 << 20}

# A field is quoted only if it starts with a quote. Text after the closing quote is preserved.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_FORM = rf'(?:"{QUOTED_TEXT}"|(?!"))[^;]*+'
WHOLE_RECORD = rf"\A{FIELD_FORM}(?:;{FIELD_FORM})*+\z"


def read_delimited(files_df: DataFrame, root: str) -> DataFrame:
    """Parse delimited files into rows matching `schemas.FILE_ROW`.

    `files_df` is a file catalog that also has `directory`, `size` and `fields` (the required header
    names). A file yields only row 0, with null cells, if it is not valid UTF-8, lacks a required
    field, has an unclosed quote, has a line with more fields than its header, or has an oversized
    record.

    A first pass materializes one small metadata row per block, with the file's validation result,
    its column positions and the block's row offset. Data rows are therefore never materialized or
    shuffled here, except for files with multiline quoted fields.
    """
    offsets = sequence(
        lit(0),
        expr("greatest(size - 1, 0)"),
        lit(_get_byte_setting(files_df, BLOCK_BYTES_SETTING)),
    )
    blocks_df = files_df.select(
        *FEED_FILE, "directory", "fields", explode(offsets).alias("block")
    )
    metadata_df = materialize(_validate_files(_with_block_metadata(blocks_df, root)))

    single_line_df = metadata_df.where("NOT wrapped")
    records_df = _read_block_lines(single_line_df.where("readable"), root).select(
        "*", posexplode(_non_empty_lines()).alias("n", "text")
    )
    rows_df = _extract_file_rows(
        records_df.withColumns(
            {"row_no": expr("before + n"), "cells": _split_cells(col("text"))}
        ),
        single_line_df,
    )
    multiline_df = metadata_df.where("wrapped")
    return (
        rows_df
        if multiline_df.isEmpty()
        else rows_df.unionByName(_read_multiline_file_rows(multiline_df, root))
    )


def _get_byte_setting(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(DEFAULT_BYTES[conf_key])))


def _read_block_lines(blocks_df: DataFrame, root: str) -> DataFrame:
    """Add the `lines` that start in each block, or null if any is invalid UTF-8 or too long."""
    requests_df = blocks_df.select(struct("*").alias("block"))
    byte_limits = {
        "size": _get_byte_setting(blocks_df, BLOCK_BYTES_SETTING),
        "longest": _get_byte_setting(blocks_df, RECORD_BYTES_SETTING),
    }
    schema = requests_df.withColumn("content", lit(None).cast("binary")).schema
    content_df = for_each_file(
        requests_df, root, partial(_read_block, **byte_limits), schema, batch_rows=1
    )
    split_df = content_df.withColumn(
        "pieces", split(try_validate_utf8(col("content").cast("string")), "\n")
    )
    lines_expr = (
        "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')) AS lines"
    )
    return split_df.selectExpr("block.*", lines_expr)


def _read_block(
    filesystem: FileSystem, base: str, block: dict, size: int, longest: int
) -> Iterator[tuple]:
    path = posixpath.join(base, block["directory"], block["file_name"])
    offset = block["block"]
    with io.BufferedReader(filesystem.open_input_file(path)) as file:
        if offset:
            file.seek(offset - 1)
            file.readline(size + 1)
        content = file.read(offset + size - file.tell())
        line_remainder = (
            file.readline(longest) if content and not content.endswith(b"\n") else b""
        )
    content = (content + line_remainder).removeprefix(
        b"" if offset else codecs.BOM_UTF8
    )
    yield block, content if len(line_remainder) < longest else None


def _non_empty_lines() -> Column:
    return array_remove(transform("lines", _strip_carriage_return), "")


def _with_block_metadata(blocks_df: DataFrame, root: str) -> DataFrame:
    """Add each block's row offset (`before`) and the file-level statistics `_validate_files` needs."""
    block_stats_df = (
        _read_block_lines(blocks_df, root)
        .withColumn("records", _non_empty_lines())
        .select(
            *blocks_df.columns,
            array_size("records").alias("count"),
            get(transform(F.slice("records", 1, 1), _split_cells), 0).alias(
                "first_cells"
            ),
            array_max(
                transform("records", lambda text: F.size(_split_cells(text)))
            ).alias("widest"),
            exists("records", _has_unclosed_quote).alias("continues"),
        )
    )
    file_window = (
        Window.partitionBy(*FILE)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks_valid = bool_and(col("count").isNotNull()).over(file_window)
    return block_stats_df.select(
        *blocks_df.columns,
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("before"),
        first("first_cells", ignorenulls=True).over(file_window).alias("header"),
        F.max("widest").over(file_window).alias("width"),
        all_blocks_valid.alias("sound"),
        (all_blocks_valid & bool_or("continues").over(file_window)).alias("wrapped"),
    )


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Derive the field positions (`places`) and the `readable` flag from `header`, `width` and `sound`."""
    return (
        files_df.withColumn(
            "places", expr("transform(fields, f -> int(array_position(header, f)) - 1)")
        )
        .withColumn(
            "readable",
            expr(
                "(sound AND width <= size(header) AND array_min(places) >= 0) <=> true"
            ),
        )
        .drop("header", "width", "sound")
    )


def _extract_file_rows(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the required cells of each non-header record, plus row 0 for each unreadable file."""
    cells_expr = "transform(places, place -> nullif(get(cells, place), '')) AS cells"
    rejected_df = files_df.where("NOT readable AND block = 0").selectExpr(
        *FEED_FILE, "0L AS row_no"
    )
    # Exploding makes Spark split each record once, instead of once per selected cell.
    split_df = records_df.where("row_no > 0").withColumn(
        "cells", explode(array("cells"))
    )
    return union_all(
        [split_df.selectExpr(*FEED_FILE, "row_no", cells_expr), rejected_df]
    )


def _read_multiline_file_rows(blocks_df: DataFrame, root: str) -> DataFrame:
    """Read the rows of files in which a quoted field spans multiple lines."""
    block_lines_df = _read_block_lines(blocks_df, root)
    lines_df = materialize(
        block_lines_df.select(
            *FILE, "block", posexplode("lines").alias("line", "value")
        )
    )
    records_df = materialize(_rejoin_quoted_lines(lines_df))
    file_stats_df = records_df.groupBy(*FILE).agg(
        min_by("cells", "row_no").alias("header"),
        F.max(F.size("cells")).alias("width"),
        bool_and(col("cells").isNotNull()).alias("sound"),
    )
    files_df = materialize(
        _validate_files(blocks_df.where("block = 0").join(file_stats_df, FILE))
    )
    readable_records = Facts(records_df).join(
        files_df.where("readable"), FILE, spread_by="row_no", stored=True
    )
    return _extract_file_rows(readable_records.rows, files_df)


def _rejoin_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into non-empty records, numbered from 0. Malformed records have null cells.

    Each line either determines the quote state at its end on its own, or preserves or toggles the
    previous state. The state after a line is therefore the last known state plus the toggles since.
    """
    line_sequences = Sequences(Facts(lines_df), FILE, ["block", "line"])
    open_if_unquoted = _has_unclosed_quote(col("value"))
    open_if_quoted = _has_unclosed_quote(concat(lit('"'), "value"))
    toggles_df = line_sequences.with_running(
        {"flips": (open_if_unquoted & ~open_if_quoted).cast("int")}
    )
    known_state = struct(
        "block", "line", (col("flips") + open_if_unquoted.cast("int")).alias("offset")
    )
    boundaries_df = (
        line_sequences.of(toggles_df)
        .with_running(
            maxima={"known": when(open_if_unquoted == open_if_quoted, known_state)}
        )
        .select(
            *lines_df.columns,
            expr("1 - (flips + nvl(known.offset, 0)) % 2").alias("ends"),
        )
    )
    record_counts_df = line_sequences.of(boundaries_df).with_running(
        {"ended": col("ends")}
    )
    record_lines_df = materialize(
        record_counts_df.withColumn("record", expr("ended - ends"))
    )

    # An unmatched quote can span most of a file, so check record sizes before assembling records.
    exceeds_max_size = F.sum(octet_length("value") + 1) > _get_byte_setting(
        lines_df, RECORD_BYTES_SETTING
    )
    malformed_df = record_lines_df.groupBy(*FILE, "record").agg(
        (exceeds_max_size | (F.max("ends") == 0)).alias("broken")
    )
    malformed_df = materialize(
        malformed_df.where("broken").select(*FILE, "broken").distinct()
    )
    records_df = (
        Facts(record_lines_df)
        .join(malformed_df, FILE, "left", spread_by="line", stored=True)
        .rows.where("broken IS NULL")
        .groupBy(*FILE, "record")
        .agg(sort_array(collect_list(struct("block", "line", "value"))).alias("pieces"))
        .withColumn("text", _strip_carriage_return(array_join("pieces.value", "\n")))
        .where("text != ''")
        .select(*FILE, "record", _split_cells(col("text")).alias("cells"))
    )
    numbered_df = line_sequences.of(records_df, order=["record"]).numbered("number")
    return union_all(
        [
            numbered_df.selectExpr(*FILE, "number - 1 AS row_no", "cells"),
            malformed_df.selectExpr(*FILE, "0L AS row_no"),
        ]
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(WHOLE_RECORD)


def _split_cells(text: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(text, lit(";")), lit(rf"\G({FIELD_FORM});"), 1
    )
    return when(text.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, ";")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
