"""Token ID shards that support random access, count and occurrence queries without decoding.

Each shard is a single-row, Zstandard-compressed Parquet file containing a wavelet matrix's bit planes
and rank tables, plus its document IDs and lengths. A small index stores each shard's start offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, xxhash64

from cardsieve.llm.encoding import TextEncoder
from cardsieve.llm.frames import text_or_empty, with_prefix_sums
from cardsieve.llm.wavelet import WaveletMatrix
from cardsieve.llm.words import counts_to_offsets, pieces
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.scratch import materialize
from cardsieve.storage import Location, write_parquet

SHARD_SCHEMA = (
    "shard long, n_tokens long, levels long, doc_ids array<long>, doc_tokens array<int>,"
    " planes binary, ranks binary"
)
INDEX_SCHEMA = "shard long, shard_start long"

_ENCODED_BYTES = 8 << 20

# Bin size, in tokens, for the range join between positions and shards.
_BLOCK_TOKENS = 1 << 16

# Maximum number of shard IDs to push down as a filter, letting the scan skip all other shard files.
_MOST_NAMED_SHARDS = 1000


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    shard_tokens: int = 1 << 21,
    order: Column | None = None,
) -> TokenShards:
    """Tokenize each text without truncation, append `eos_token_id`, and write shards to a new folder.

    Documents are sorted by `order` (default: `doc_id`, nulls first), with ties broken by text hash.
    Null or empty text yields only the EOS token, and duplicate rows are preserved. A shard ends
    with the document that brings it to at least `shard_tokens`, so documents are never split.
    Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, so the encoder added to this dict is cached too.
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Location(spark, tokenizer_file).read_bytes()}
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"].decode()
            )
        encoded = (
            _encode(b, tokenizer_bc.value["encoder"], eos_token_id)
            for b in pieces(batches, _ENCODED_BYTES)
        )
        for local_id, shard_docs in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            yield _build_shard(
                (TaskContext.get().partitionId() << 32) + local_id, shard_docs
            )

    sort_key = col("doc_id") if order is None else order
    rows = docs.select(
        sort_key.alias("place"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    shards = (
        rows.orderBy("place", "doc_id", xxhash64("text"))
        .drop("place")
        .mapInArrow(build_shards, SHARD_SCHEMA)
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(f"{folder}/shards")

    dataset = TokenShards(spark, folder)
    sizes = dataset.shards.select("shard", "n_tokens")
    index = with_prefix_sums(sizes, ["shard"], {"shard_start": col("n_tokens")})
    write_parquet(index.drop("n_tokens"), f"{folder}/index")
    return dataset


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based and global across all shards."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(
        self,
        column_ddl: str = "ids array<int>",
        convert: Callable[[pa.ListArray], pa.Array] = lambda ids: ids,
    ) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and token IDs, with `convert` applied to the IDs."""
        column_name = column_ddl.split()[0]

        def decode_documents(shard: _Shard) -> dict:
            ids = pa.ListArray.from_arrays(
                shard.bounds, shard.matrix.decode().astype(np.int32)
            )
            spans = {"start": shard.bounds[:-1], "n_tokens": np.diff(shard.bounds)}
            return {"doc_id": shard.doc_ids, **spans, column_name: convert(ids)}

        results = _query_shards(
            self.shards,
            decode_documents,
            f"doc_id long, start long, n_tokens long, {column_ddl}",
        )
        return self._counted_from_start(results, "start")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`, using two rank queries per bit plane and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            token_counts = np.fromiter(
                map(shard.matrix.count, unique_ids.tolist()), np.int64
            )
            return {"token_id": unique_ids, "occurrences": token_counts}

        results = _query_shards(
            self.shards, count_tokens, "token_id long, occurrences long"
        )
        return results.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` within that document."""

        def locate_token(shard: _Shard) -> dict:
            return shard.describe(shard.matrix.locate(token_id))

        results = _query_shards(
            self.shards, locate_token, "position long, doc_id long, offset long"
        )
        return self._counted_from_start(results, "position")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `doc_id`, `offset` and `token_id` for each distinct in-range `position`.

        The input can be any size, since deduplication limits each shard to one lookup per token.
        """
        first, last = (
            f"({bound}) div {_BLOCK_TOKENS}"
            for bound in ("shard_start", "shard_start + n_tokens - 1")
        )
        shard_ranges = self.index.join(self.shards.select("shard", "n_tokens"), "shard")
        lookups = materialize(
            positions.selectExpr("position", f"position div {_BLOCK_TOKENS} AS block")
            .distinct()
            .join(
                shard_ranges.withColumn(
                    "block", expr(f"explode(sequence({first}, {last}))")
                ),
                "block",
            )
            .withColumn("place", col("position") - col("shard_start"))
            .where("place BETWEEN 0 AND n_tokens - 1")
            .groupBy("shard")
            .agg(collect_list("place").alias("places"))
        )

        def read_tokens(shard: _Shard) -> dict:
            indices = shard.row["places"].flatten().to_numpy()
            tokens = map(
                shard.matrix.access,
                np.split(indices, range(_BLOCK_TOKENS, len(indices), _BLOCK_TOKENS)),
            )
            return shard.describe(indices) | {"token_id": np.concatenate(list(tokens))}

        shard_ids = [
            row.shard for row in lookups.select("shard").take(_MOST_NAMED_SHARDS + 1)
        ]
        shards = (
            self.shards.where(col("shard").isin(shard_ids))
            if len(shard_ids) <= _MOST_NAMED_SHARDS
            else self.shards
        )
        shards = shards.join(broadcast_if_small(lookups), "shard")
        results = _query_shards(
            shards,
            read_tokens,
            "position long, doc_id long, offset long, token_id long",
        )
        return self._counted_from_start(results, "position")

    def _counted_from_start(self, df: DataFrame, column: str) -> DataFrame:
        joined = df.join(broadcast_if_small(self.index), "shard")
        return joined.withColumn(column, col(column) + col("shard_start")).drop(
            "shard", "shard_start"
        )


class _Shard:
    """A single shard row, deserialized within a task."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row = row
        self.number, length, levels = (
            row[name][0].as_py() for name in ("shard", "n_tokens", "levels")
        )
        self.matrix = WaveletMatrix(
            length, levels, row["planes"][0].as_buffer(), row["ranks"][0].as_buffer()
        )
        self.doc_ids = row["doc_ids"].flatten()
        self.bounds = counts_to_offsets(row["doc_tokens"].flatten().to_numpy())

    def describe(self, positions: np.ndarray) -> dict:
        doc_idx = np.searchsorted(self.bounds, positions, side="right") - 1
        return {
            "position": positions,
            "doc_id": self.doc_ids.take(doc_idx),
            "offset": positions - self.bounds[doc_idx],
        }


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    """Apply `query_fn` to each shard and append the `shard` ID to its output columns."""

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                shard = _Shard(batch.slice(row_idx, 1))
                rows = pa.record_batch(query_fn(shard))
                yield rows.append_column("shard", pa.repeat(shard.number, len(rows)))

    return shards.mapInArrow(query_partition, f"{schema}, shard long")


def _encode(
    docs: pa.RecordBatch, encoder: TextEncoder, eos_token_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    sequences = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], eos_token_id)
    )
    return pa.record_batch({"doc_id": docs["doc_id"], "ids": sequences})


def _group_into_shards(
    encoded: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of documents per shard."""
    buffer, buffered_tokens = [], 0
    for docs in encoded:
        while len(docs):
            ends = np.cumsum(docs["ids"].value_lengths().to_numpy())
            n_docs = min(
                int(np.searchsorted(ends, shard_tokens - buffered_tokens)) + 1,
                len(docs),
            )
            buffer.append(docs[:n_docs])
            buffered_tokens = buffered_tokens + int(ends[n_docs - 1])
            docs = docs[n_docs:]
            if buffered_tokens >= shard_tokens:
                yield pa.concat_batches(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard(shard_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(docs["ids"].flatten().to_numpy())
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "levels": [matrix.levels],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "doc_tokens": pa.ListArray.from_arrays(
                [0, len(docs)], docs["ids"].value_lengths()
            ),
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )
