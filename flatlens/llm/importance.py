"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lit, log, lower

from flatlens.llm.batches import (
    RaggedArray,
    build_byte_class_table,
    ngram_hashes,
    apply_text_udf,
    iter_text_chunks,
    limit_arrow_batch_size,
    word_hashes,
)
from flatlens.llm.columns import uniform, utf8_bytes
from flatlens.llm.rows import document_key, pack_rows, unpack_rows, with_struct_fields
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.operators.ordering import number_rows
from flatlens.session import checkpoint_to_shared_dir

BUCKETS = 10_000

# Tokens are alphanumeric runs or punctuation runs. The latter are a strong signal of low-quality text.
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    lambda byte: (
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    )
)


def _bucketed_ngrams(texts: RaggedArray, num_buckets: int) -> list[RaggedArray]:
    tokens = word_hashes(texts, _TOKEN_BYTE_CLASSES)
    ngram_arrays = (tokens, ngram_hashes(tokens, 2))
    return [
        RaggedArray(
            ((ngrams.values >> 32) * np.uint64(num_buckets) >> 32).view(np.int64),
            ngrams.offsets,
        )
        for ngrams in ngram_arrays
    ]


def count_ngrams(docs: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                for ngrams in _bucketed_ngrams(texts, num_buckets):
                    counts += np.bincount(ngrams.values, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(utf8_bytes(lower("text")).alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    The target model is smoothed towards the raw one, so an empty target gives every document the same weight.
    """
    raw_counts = count_ngrams(raw, num_buckets)
    target_counts = count_ngrams(target, num_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_ngrams`` and ``log_weight``, computed over the full text. Texts without tokens get a null weight."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: RaggedArray) -> dict[str, np.ndarray | pa.Array]:
        ngram_arrays = _bucketed_ngrams(texts, len(broadcast_ratios.value))
        counts = sum(ngrams.lengths for ngrams in ngram_arrays)
        log_weights = sum(
            np.bincount(
                ngrams.owners, broadcast_ratios.value[ngrams.values], len(texts)
            )
            for ngrams in ngram_arrays
        )
        return {
            "n_ngrams": counts,
            "log_weight": pa.array(log_weights, pa.float64(), mask=counts == 0),
        }

    return with_struct_fields(
        docs,
        apply_text_udf(
            compute_weights, "n_ngrams long, log_weight double", lower("text")
        ),
    )


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key``, its 1-based ``rank``, and a ``selected`` flag for the top ``k`` rows.

    Rows need a ``log_weight`` and a ``key``, which seeds the noise and breaks ties. Rows with a null weight rank
    last and are never selected. Ranking uses a range-partitioned sort, so ``k`` can cover most of the corpus.
    """
    noise = -log(-log(uniform(lit(seed), "key")))
    perturbed = checkpoint_to_shared_dir(
        weighted.withColumn("gumbel_key", col("log_weight") + noise)
    )
    ranked = number_rows(perturbed, [], [desc_nulls_last("gumbel_key"), "key"], "rank")
    return ranked.withColumn("selected", (col("rank") <= k) & isnotnull("log_weight"))


def rank_documents(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``key`` and the columns of :func:`add_importance_weights` and :func:`gumbel_top_k` per row."""
    weighted = add_importance_weights(
        docs.select("doc_id", "text", document_key().alias("key")), log_ratios
    )
    return gumbel_top_k(weighted.drop("text"), k, seed)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble the ``target`` corpus, keeping all their columns.

    Null and empty texts are never sampled, so the result may be smaller. Duplicate rows are kept or dropped together,
    and each one counts towards ``k``.
    """
    ranked = rank_documents(docs, fit_log_ratios(target, docs, num_buckets), k, seed)
    selected_keys = broadcast_or_shuffle(
        checkpoint_to_shared_dir(ranked.filter("selected").select("key"))
    )
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(selected_keys, "key", "left_semi")
    )
