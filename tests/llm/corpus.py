"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "lang": "string",
    "n_chars": "bigint",
}

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key digest size count place places position score shard slot rank before start end words line host"
    " text_id class_id passages n_words kept part band label amount cut a.b _range"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text that is unlikely to match the text of any other seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuñя", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int) -> str:
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    return " ".join(
        generate_text((positions, i), 1) if i in positions else word
        for i, word in enumerate(words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in each column, texts with no words, a very long text, and duplicate rows and IDs."""
    return [
        (900, None, "odd"),
        (901, "", None),
        (902, " \t\n\r\n\x0b", "odd"),
        (903, "?!\x00#", "odd"),
        (None, generate_text("no id", 70), "odd"),
        (None, None, None),
        (904, generate_text("long", long_text_words), "odd"),
        *2 * [(905, generate_text("twice", 80), "odd")],
        (906, generate_text("one", 60), "odd"),
        (906, generate_text("other", 60) + " \U0001f600 İ", None),
    ]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding a column per conflicting name."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def tokenize_normalized(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def tokenize_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def shingles(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection
