"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, make_valid_utf8, struct, when

from flatlens.llm.batches import (
    RaggedArray,
    build_byte_class_table,
    apply_text_udf,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from flatlens.llm.columns import utf8_bytes
from flatlens.llm.rows import with_struct_fields

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_ORDER = 3
MAX_MODEL_BYTES = 128 * 1024 * 1024

# N-grams are generated for this many characters at a time, regardless of text length.
_SLICE_CHARACTERS = 1 << 16
_SPACE = ord(" ")
_LETTERS_OR_SPACE = build_byte_class_table(
    lambda byte: ord(byte) if byte.isalpha() or not byte.isascii() else _SPACE
)
# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language (sorted) and one column per hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and pad it with a space on each side. Return null if it contains no letters."""
    return when(
        text.rlike(r"\p{L}"), concat(lit(" "), lower(make_valid_utf8(text)), lit(" "))
    )


def _to_code_points(texts: RaggedArray) -> RaggedArray:
    """Decode texts to code points, collapsing each run of ASCII digits, punctuation and whitespace to one space."""
    cleaned_bytes = texts.values.tobytes().translate(_LETTERS_OR_SPACE)
    codes = np.frombuffer(cleaned_bytes.decode().encode("utf-32-le"), "<u4")
    continuation_bytes = np.flatnonzero(texts.values >> 6 == 0b10)
    offsets = texts.offsets - np.searchsorted(continuation_bytes, texts.offsets)
    is_extra_space = np.zeros(len(codes) + 1, bool)
    is_extra_space[1:-1] = (codes[1:] == _SPACE) & (codes[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return RaggedArray(
        codes[~is_extra_space[:-1]],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def _iter_ngram_slices(
    texts: RaggedArray, max_order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram of 1 to ``max_order`` characters, one slice at a time."""
    characters = _to_code_points(texts)
    for start in range(0, len(characters.values), _SLICE_CHARACTERS):
        codes = characters.values[start : start + _SLICE_CHARACTERS + max_order - 1]
        text_indices = RaggedArray(
            codes, np.clip(characters.offsets - start, 0, len(codes))
        ).owners
        hashes = np.ones(len(codes) + 1, np.uint32)
        rows, buckets = [], []
        for end_offset in range(min(max_order, len(codes))):
            hashes = (hashes[:-1] + codes[end_offset:]) * _MULTIPLIER
            hashes ^= hashes >> 15
            count = min(len(hashes), _SLICE_CHARACTERS)
            in_same_text = (
                text_indices[:count] == text_indices[end_offset : end_offset + count]
            )
            rows.append(text_indices[:count][in_same_text])
            buckets.append(hashes[:count][in_same_text] >> (32 - bucket_bits))
        yield np.concatenate(rows), np.concatenate(buckets)


def fit_languages(
    docs: DataFrame,
    max_order: int = MAX_ORDER,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = 0.1,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Fit the model from n-gram counts of ``text`` per ``lang``. Rows with no language or no letters are skipped.

    Counts are pre-aggregated per partition, so a dominant language causes no skew. Model size depends on the number
    of languages, not on corpus size. Raises ``ValueError`` if the model would exceed ``max_model_bytes``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    num_buckets = 1 << bucket_bits
    labelled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    if (
        num_languages := labelled.select("lang").distinct().count()
    ) * num_buckets * 8 > max_model_bytes:
        raise ValueError(
            f"{num_languages:,} languages with {num_buckets:,} buckets each exceed max_model_bytes."
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = Counter()
        ngram_counts = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    doc_counts[language] += np.count_nonzero(texts.lengths)
                    for _, buckets in _iter_ngram_slices(texts, max_order, bucket_bits):
                        ngram_counts[language] += np.bincount(
                            buckets, minlength=num_buckets
                        )
        for language, counts in ngram_counts.items():
            cells = np.append(counts, doc_counts[language])
            nonzero = np.flatnonzero(cells)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "cell": nonzero,
                    "count": cells[nonzero],
                }
            )

    totals = (
        labelled.withColumn("text", utf8_bytes(_normalize_text(col("text"))))
        .mapInArrow(count_partition, "lang string, cell long, count long")
        .groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    # The extra column after the last bucket holds each language's document count.
    cells = np.zeros((len(languages), num_buckets + 1))
    cells[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["cell"].to_numpy()
    ] = totals["count"].to_numpy()
    smoothed = cells[:, :-1] + smoothing
    doc_counts = cells[:, -1]
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_order,
    )


def _log_likelihoods(
    texts: RaggedArray, matrix: np.ndarray, max_order: int
) -> np.ndarray:
    """Multiply ``matrix`` by the texts' sparse n-gram counts, returning one row per language."""
    bucket_bits = matrix.shape[1].bit_length() - 1
    totals = np.zeros((len(matrix), len(texts)))
    for rows, buckets in _iter_ngram_slices(texts, max_order, bucket_bits):
        cells, counts = np.unique(rows << bucket_bits | buckets, return_counts=True)
        rows = cells >> bucket_bits
        buckets = cells & (matrix.shape[1] - 1)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for total, weights in zip(totals, matrix):
            total[rows[starts]] += np.add.reduceat(weights[buckets] * counts, starts)
    return totals


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full text (``lang_pred``) and its posterior probability (``score``).

    Ties resolve to the first language in sorted order. Texts that are null or contain no letters get ``und`` with a
    score of 0, as do all texts if the model has no languages.
    """
    if not model.languages:
        return with_struct_fields(
            docs, struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        )
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_order = model.max_order

    def predict(texts: RaggedArray) -> dict[str, np.ndarray | pa.Array]:
        log_joint = (
            _log_likelihoods(texts, broadcast_matrix.value, max_order)
            + log_priors[:, None]
        )
        has_letters = texts.lengths > 0
        label_indices = np.where(has_letters, log_joint.argmax(axis=0), len(labels) - 1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": pa.array(labels).take(label_indices),
            "score": posterior * has_letters,
        }

    return with_struct_fields(
        docs,
        apply_text_udf(
            predict, "lang_pred string, score double", _normalize_text(col("text"))
        ),
    )
