"""Tests comparing the wavelet matrix with a NumPy array, and the token store with the reference tokenizer."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from flatlens.llm import tokenizing
from flatlens.llm.batches import iter_text_chunks
from flatlens.llm.token_store import write_token_store
from flatlens.llm.wavelet import WaveletMatrix
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    table,
    vocabulary,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = TOKENIZER_DIR / "byte_bpe_50k.json"

# Fragments that could trigger an incorrect split: contractions, whitespace variants, symbols and a special token.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u2028\u3000.'-7éßà漢🙂\u0301sAt",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("length", "ids"),
    [(0, 1), (1, 1), (511, 2), (512, 300), (1_025, 50_257), (5_000, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, ids):
    values = np.random.default_rng(length).zipf(1.2, length) % ids
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.of(values).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for token in (0, 1, 2, ids - 1, *values[-3:].tolist(), 1 << 20, -1):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(values == token).tolist()
        )
        assert matrix.count(token) == np.count_nonzero(values == token)
        start, end = length // 3, length // 2
        assert matrix.count(token, start, end) == np.count_nonzero(
            values[start:end] == token
        )


@pytest.mark.parametrize(
    ("file", "special_as_text"),
    [
        (BYTE_BPE_PATH, False),
        (BYTE_BPE_PATH, True),
        (TOKENIZER_DIR / "word_bpe_49k.json", False),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(
    monkeypatch, file, special_as_text
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2_000)
    encoder = tokenizing.Encoder(file.read_text(), special_as_text)
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.encode_special_tokens = special_as_text

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    @settings(database=None, deadline=None, max_examples=500)
    def assert_encodings_match(texts):
        (chunk,) = iter_text_chunks(pa.array([text.encode() for text in texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(chunk)] == expected

    assert_encodings_match()


@pytest.fixture(scope="module")
def rows():
    rng, words = random.Random(7), vocabulary(500)
    generated_rows = [
        (doc_id, generate_text(rng, words, rng.randint(0, 150)) + ".\n")
        for doc_id in rng.sample(range(10**6), 300)
    ]
    return [
        *generated_rows,
        *EDGE_CASE_ROWS,
        (10**12, generate_text(rng, words, 400_000)),
    ]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    docs_df = corpus.with_clashing_columns(table(spark, rows), "shard", "ids")
    return write_token_store(
        docs_df,
        BYTE_BPE_PATH,
        str(tmp_path_factory.mktemp("tokens") / "store"),
        shard_tokens=5_000,
    )


@pytest.fixture(scope="module")
def documents(store):
    return sorted(store.documents().collect(), key=lambda row: row.start)


@pytest.fixture(scope="module")
def stream(documents):
    return np.frombuffer(b"".join(row.ids for row in documents), "<u4")


def test_all_rows_round_trip_in_doc_id_order(rows, store, documents):
    tokenizer = Tokenizer.from_file(str(BYTE_BPE_PATH))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in documents]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in documents] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in documents] == np.cumsum(
        [0, *(len(ids) for _, ids in actual[:-1])]
    ).tolist()
    assert [row.n_tokens for row in documents] == [len(ids) for _, ids in actual]
    assert (
        len(list(Path(store.path).glob("shards/*.zstd.parquet")))
        == store.index().count()
        > 10
    )


def test_token_counts_occurrences_and_range_reads_match_stream(
    store, documents, stream
):
    tokens = [0, 13, int(stream[-2]), 50_000]
    assert dict(store.count(tokens).collect()) == {
        token: np.count_nonzero(stream == token) for token in tokens
    }
    document_ends = {
        (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1)
        for row in documents
    }
    occurrences = set(collect_row_counts(store.occurrences(0)))
    assert (
        document_ends <= occurrences
        and sorted(position for *_, position in occurrences)
        == np.flatnonzero(stream == 0).tolist()
    )
    range_df = store.tokens_between(4_000, 16_000)
    assert sorted(range_df.collect()) == list(
        enumerate(stream[4_000:16_000].tolist(), 4_000)
    )
    assert store.tokens_between(len(stream), len(stream) + 5).isEmpty()


def test_documents_are_sorted_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(2_000).selectExpr("id * 7919 % 2000 AS doc_id", "'a' AS text")
    stored_df = write_token_store(
        docs_df, BYTE_BPE_PATH, str(tmp_path / "store"), shard_tokens=300
    ).documents()
    assert stored_df.filter("start = 2 * doc_id").count() == 2_000


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(table(spark, []), BYTE_BPE_PATH, str(tmp_path / "store"))
    assert store.documents().isEmpty() and store.occurrences(0).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(table(spark, EDGE_CASE_ROWS), BYTE_BPE_PATH, store.path)
