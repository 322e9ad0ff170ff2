"""Sharded storage for a tokenized corpus, supporting sequential reads, random access and token search.

A store is a directory. Each file under ``shards`` holds one Zstandard-compressed Parquet row: a sequence of complete
documents in ascending ``doc_id`` order, encoded as the bit planes and rank directories of a wavelet matrix, plus the
document ids and offsets. The small ``index`` table records each shard's ``start`` in the global token stream. Spark
writes both, so a store works on any file system and task retries leave no orphaned files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from flatlens.llm.batches import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from flatlens.llm.columns import utf8_bytes
from flatlens.llm.tokenizing import Encoder
from flatlens.llm.wavelet import WaveletMatrix
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.session import checkpoint_to_shared_dir

SHARD_TOKENS = 1 << 22

_SHARD_FIELDS = "n_tokens long, doc_ids array<long>, offsets array<long>, planes binary, ranks binary"
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read the index table, which lists each ``shard`` with its ``start`` and ``n_tokens``."""
        return self.spark.read.schema("shard long, start long, n_tokens long").parquet(
            f"{self.path}/index"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_shard(shard: _Shard) -> Iterator[dict]:
            token_ids = to_binary_array(
                shard.matrix.decode().astype("<u4"), 4 * shard.offsets
            ).cast(pa.binary())
            starts = shard.start + shard.offsets[:-1]
            yield {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": np.diff(shard.offsets),
                "ids": token_ids,
            }

        return self._per_shard(
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
            self.index(),
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return each ``token`` and its corpus ``count``, using two rank queries per plane instead of decoding."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [shard.matrix.count(token) for token in distinct_tokens]
            yield {
                "token": np.array(distinct_tokens, np.int64),
                "count": np.array(counts, np.int64),
            }

        shard_counts = self._per_shard(
            count_tokens, "token long, count long", self.index()
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, in-document ``offset`` and global ``position`` of each occurrence of ``token``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            offsets = positions - shard.offsets[doc_indices]
            yield {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
                "position": shard.start + positions,
            }

        return self._per_shard(
            find_occurrences, "doc_id long, offset long, position long", self.index()
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_range(shard: _Shard) -> Iterator[dict]:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + len(shard.matrix))
            )
            yield {
                "position": positions,
                "token": shard.matrix.access(positions - shard.start),
            }

        pruned_index = checkpoint_to_shared_dir(
            self.index().filter(
                (col("start") < end) & (expr("start + n_tokens") > start)
            )
        )
        return self._per_shard(read_range, "position long, token long", pruned_index)

    def _per_shard(
        self,
        read_shard: Callable[[_Shard], Iterable[dict]],
        schema: str,
        index: DataFrame,
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, length, doc_ids, offsets, planes, ranks in zip(
                    *batch.columns
                ):
                    matrix = WaveletMatrix.from_bytes(
                        length.as_py(), planes.as_buffer(), ranks.as_buffer()
                    )
                    shard = _Shard(
                        start.as_py(), doc_ids.values, offsets.values.to_numpy(), matrix
                    )
                    yield from map(pa.record_batch, read_shard(shard))

        limit_arrow_batch_size(self.spark)
        min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
        shards = _read_shards(self.spark, self.path).filter(
            col("shard").between(min_shard, max_shard)
        )
        indexed_shards = shards.join(
            broadcast_or_shuffle(index.select("shard", "start")), "shard"
        )
        shard_data = indexed_shards.select(
            "start", "n_tokens", "doc_ids", "offsets", "planes", "ranks"
        )
        return shard_data.mapInArrow(read_partition, schema)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard long, {_SHARD_FIELDS}").parquet(f"{path}/shards")


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str | Path,
    path: str,
    *,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
    special_as_text: bool = False,
) -> TokenStore:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new store at ``path``.

    Null and empty texts produce only ``end_id``. Every row is written, including duplicates. Null ids sort first, and
    ties on ``doc_id`` are broken by text hash. A shard is closed after the document that brings it to ``shard_tokens``,
    so a very long text produces an oversized shard. Only ``doc_id`` and ``text`` are read. Empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its segment cache are reused too.
        state = tokenizer_broadcast.value
        state.encoder = state.encoder or Encoder(state.definition, special_as_text)
        return map(
            _serialize_shard,
            _group_into_shards(
                _encode_documents(batches, state.encoder, end_id), shard_tokens
            ),
        )

    sorted_docs = docs.select(col("doc_id").cast("long"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    utf8_docs = sorted_docs.withColumn("text", utf8_bytes(make_valid_utf8("text")))
    shards = utf8_docs.mapInArrow(encode_partition, _SHARD_FIELDS).withColumn(
        "shard", monotonically_increasing_id()
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(f"{path}/shards")

    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    _read_shards(spark, path).select(
        "shard", start.alias("start"), "n_tokens"
    ).write.parquet(f"{path}/index")
    return TokenStore(spark, path)


_Document = tuple[int | None, np.ndarray]


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in map(
            encoder.encode, iter_text_chunks(batch["text"], _CHUNK_BYTES)
        ):
            # Arrow's allocator would otherwise keep the chunk's hash tables resident in a long-lived worker.
            pa.default_memory_pool().release_unused()
            for token_ids in RaggedArray(
                np.insert(encoded.values, encoded.offsets[1:], end_id),
                lengths_to_offsets(encoded.lengths + 1),
            ):
                yield next(doc_ids), token_ids


def _group_into_shards(
    documents: Iterator[_Document], shard_tokens: int
) -> Iterator[list[_Document]]:
    shard, n_tokens = [], 0
    for document in documents:
        shard.append(document)
        n_tokens += len(document[1])
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _serialize_shard(documents: list[_Document]) -> pa.RecordBatch:
    doc_ids, token_ids = zip(*documents)
    offsets = lengths_to_offsets([len(doc_tokens) for doc_tokens in token_ids])
    planes, ranks = WaveletMatrix.of(np.concatenate(token_ids)).to_bytes()
    int64_list_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "n_tokens": offsets[-1:],
            "doc_ids": pa.array([doc_ids], int64_list_type),
            "offsets": pa.array([offsets], int64_list_type),
            "planes": [planes],
            "ranks": [ranks],
        }
    )
