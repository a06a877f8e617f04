"""Tests for token shards: wavelet matrix results against NumPy, and a write/read round trip."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardsieve.llm import encoding, queries, token_shards
from cardsieve.llm.encoding import TextEncoder
from cardsieve.llm.token_shards import write_token_shards
from cardsieve.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import make_df

EDGE_CASE_FRAGMENTS = [
    *"  ..,,\n\t\x1c\x85\xa0    　aZ1é×я\U0001f600",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (512, 1), (1500, 300), (4096, 70_000)]
)
def test_wavelet_matrix_matches_numpy(length, largest):
    values = np.minimum(np.random.default_rng(length).zipf(1.2, length), largest)
    matrix = WaveletMatrix.build(values)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, 1, 2, largest, largest + 1, 1 << 20, *values[:20].tolist()}:
        assert matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        assert matrix.count(value) == np.sum(values == value)
        assert matrix.count(value, length // 3, length // 2) == np.sum(
            values[length // 3 : length // 2] == value
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_is_full(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 200)
    tokenizer_json = (tokenizer_dir / name).read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encodings_match()


def test_shards_round_trip_and_support_token_lookups(
    spark, tmp_path, monkeypatch, vocabulary, ids_of
):
    rows = [(n, generate_text(n, 40)) for n in range(30, 0, -1)] + make_edge_case_rows()
    shards = write_token_shards(
        documents(spark, rows), str(tmp_path), vocabulary, shard_tokens=1000
    )
    stored_docs = to_tuples(shards.documents().orderBy("start"))
    assert_same_rows(
        [(doc_id, ids) for doc_id, _, _, ids in stored_docs],
        [(row[0], ids_of(row[1])) for row in rows],
    )
    assert [row[0] or 0 for row in stored_docs] == sorted(row[0] or 0 for row in rows)
    assert [row[1] for row in stored_docs] == list(
        accumulate((row[2] for row in stored_docs[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) == shards.index.count() > 5

    token_rows = [
        (start + n, doc_id, n, token)
        for doc_id, start, _, ids in stored_docs
        for n, token in enumerate(ids)
    ]
    token = token_rows[500][3]
    assert_same_rows(
        shards.occurrences(token), [row[:3] for row in token_rows if row[3] == token]
    )
    expected_counts = [
        (token_id, sum(row[3] == token_id for row in token_rows))
        for token_id in (0, token, 70_000)
    ]
    assert_same_rows(shards.counts([0, token, 70_000, 0]), expected_counts)
    valid_positions = [0, 999, 1500, len(token_rows) - 1]
    positions_df = make_df(
        spark,
        {"position": "bigint"},
        [(n,) for n in (None, -1, *valid_positions, 999, len(token_rows))],
    )
    assert_same_rows(
        shards.tokens_at(positions_df), [token_rows[n] for n in valid_positions]
    )
    assert shards.tokens_at(positions_df.limit(0)).isEmpty()
    monkeypatch.setattr(token_shards, "_MOST_NAMED_SHARDS", 2)
    assert_same_rows(
        shards.tokens_at(spark.range(len(token_rows)).toDF("position")), token_rows
    )


def test_supports_custom_order_and_empty_input(spark, tmp_path, vocabulary):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    shards = write_token_shards(
        docs_df, str(tmp_path / "falling"), vocabulary, 7, order=-col("doc_id")
    )
    assert_same_rows(
        shards.documents().select("doc_id", "start", col("ids")[1]),
        [(2, 0, 7), (1, 2, 7)],
    )
    assert (
        write_token_shards(docs_df.limit(0), str(tmp_path / "none"), vocabulary)
        .documents()
        .isEmpty()
    )


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.wavelet_token_shards(spark, corpus_dir), expected)
