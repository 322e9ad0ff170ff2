"""Flat NumPy representations of text for operators that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flatlens.llm.columns import utf8_bytes

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` holds ``lengths[i]`` consecutive integers from ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the bytes between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[RaggedArray]:
    """Split a null-free binary array into chunks of at most ``max_bytes``. A longer text gets its own chunk."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, large_binary.offset + len(large_binary) + 1
    )[large_binary.offset :]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(large_binary):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield RaggedArray(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at :data:`BATCH_BYTES` unless the session already sets a limit. Larger rows are not split.

    A task holds several off-heap copies of its batch, in the JVM and in Python, and their allocators retain that
    memory afterwards. At Spark's default of 64 MB, this accounts for most of an executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[RaggedArray], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    text: Column,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 encoded texts and return a struct column with the given ``schema``."""

    @arrow_udf(schema)
    def compute_batch(texts: pa.Array) -> pa.Array:
        results = map(func, iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(result.values()), list(result))
                for result in results
            ]
        )

    return compute_batch(utf8_bytes(text))


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build the byte-to-class lookup table used by :func:`word_hashes`."""
    return bytes(classify(bytes([value])) for value in range(256))


def word_hashes(texts: RaggedArray, class_table: bytes) -> RaggedArray:
    """Return a 64-bit hash of each ASCII-lowercased word. A word is a run of bytes with the same non-zero class."""
    lowercased = texts.values.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(class_table), np.uint8)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    words = (
        to_binary_array(np.frombuffer(lowercased, np.uint8), boundaries)
        .filter(is_word)
        .dictionary_encode()
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return RaggedArray(
        hashes[words.indices.to_numpy()],
        np.searchsorted(boundaries[:-1][is_word], texts.offsets),
    )


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more item, using the two mixing steps of the SplitMix64 finaliser."""
    mixed = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9) + items
    return (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)


def ngram_hashes(
    words: RaggedArray, size: int, *, keep_short: bool = False
) -> RaggedArray:
    """Hash every n-gram of ``size`` words. With ``keep_short``, a shorter non-empty row yields one n-gram."""
    lengths = words.lengths
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, int(keep_short)))
    # Zero-pad each row to complete a short n-gram and stop it from running into the next row.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    hashes = padded
    for step in range(1, size):
        hashes = extend_hashes(hashes[:-1], padded[step:])
    starts = ragged_ranges(
        words.offsets[:-1] + (size - 1) * np.arange(len(words)), counts
    )
    return RaggedArray(hashes[starts.values], starts.offsets)
