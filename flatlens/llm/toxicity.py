"""Toxicity scoring based on how much better a text compresses with a toxic dictionary than with a non-toxic one.

Toxic documents consist mostly of neutral words, so dictionaries built from each class's *frequent* content end up
similar. Each Zstandard dictionary instead holds *discriminative* words: those significantly more common in its class.
Texts and dictionaries encode every word as an eight-byte hash, so a short slur saves as many bytes as a long one, and
a harmless word that contains it as a substring saves nothing.

Each window of a text is compressed with both dictionaries and scores one hit per ``min_saving`` bytes saved by the
toxic one. The hit count of the highest-scoring passage is converted to a probability. The word significance threshold,
``min_saving`` and the logistic curve are all calibrated on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from flatlens.llm.batches import (
    RaggedArray,
    build_byte_class_table,
    ngram_hashes,
    apply_text_udf,
    ragged_ranges,
    iter_text_chunks,
    limit_arrow_batch_size,
    word_hashes,
)
from flatlens.llm.columns import utf8_bytes
from flatlens.llm.rows import (
    labelled_sample,
    pack_rows,
    unpack_rows,
    with_struct_fields,
)
from flatlens.operators.ordering import first_per_group, top_per_group
from flatlens.session import checkpoint_to_shared_dir

MAX_EXAMPLES = 20_000
DICTIONARY_WORDS = 8_192
WINDOW_WORDS = 32
PASSAGE_WINDOWS = 8

_FOLDS = 4
# A discriminative word must be at least this many times more common in its class than in the other.
_MIN_LIFT = 4
# Hyperparameter grid: the minimum G statistic for dictionary words, and the bytes saved per hit.
_EVIDENCE_THRESHOLDS = (8.0, 12.0, 18.0, 27.0, 40.0, 60.0)
_SAVING_THRESHOLDS = (1, 2, 3, 4, 5, 6)

_WORD_BYTE_CLASSES = build_byte_class_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)
_CODE_BYTES = 8
# Zstandard stores a block raw unless compression saves several bytes. Padding makes every window worth compressing.
_PADDING = b"\x01" * 32


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw-content Zstandard dictionaries and their calibration: logit = ``bias`` + ``slope`` * ln(1 + hits)."""

    ordinary: bytes
    toxic: bytes
    min_saving: int
    bias: float
    slope: float


def _encode_windows(texts: RaggedArray) -> tuple[list[bytes], np.ndarray]:
    """Return padded windows of word hashes covering all texts, and the offset of each text's first window."""
    words = word_hashes(texts, _WORD_BYTE_CLASSES)
    window_indices = ragged_ranges(
        np.zeros(len(words), np.int64), -(-words.lengths // WINDOW_WORDS)
    )
    starts = words.offsets[window_indices.owners] + window_indices.values * WINDOW_WORDS
    ends = np.minimum(starts + WINDOW_WORDS, words.offsets[window_indices.owners + 1])
    encoded = words.values.astype("<u8").tobytes()
    byte_ranges = zip((starts * _CODE_BYTES).tolist(), (ends * _CODE_BYTES).tolist())
    return [
        _PADDING + encoded[start:end] + _PADDING for start, end in byte_ranges
    ], window_indices.offsets


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    # The compressor doesn't index the first and the last bytes of a dictionary.
    padding = bytes(2 * _CODE_BYTES)
    dictionary = zstandard.ZstdCompressionDict(
        padding + dict_content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    # A hash chain finds every dictionary word, whereas the faster strategies miss some due to collisions.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=6,
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _compression_savings(
    windows: list[bytes], non_toxic_dict: bytes, toxic_dict: bytes
) -> np.ndarray:
    return np.maximum(
        _compressed_lengths(windows, non_toxic_dict)
        - _compressed_lengths(windows, toxic_dict),
        0,
    )


def _max_passage_hits(savings: RaggedArray, min_saving: int) -> np.ndarray:
    """Return each text's maximum hit count over any :data:`PASSAGE_WINDOWS` consecutive windows."""
    text_indices = savings.owners
    cumulative_hits = np.concatenate([[0], np.cumsum(savings.values // min_saving)])
    ends = np.minimum(
        np.arange(len(text_indices)) + PASSAGE_WINDOWS,
        savings.offsets[text_indices + 1],
    )
    max_hits = np.zeros(len(savings), np.int64)
    np.maximum.at(max_hits, text_indices, cumulative_hits[ends] - cumulative_hits[:-1])
    return max_hits


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``hits`` for the most toxic passage, a ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5).

    The full text is scanned, and a toxic passage scores the same regardless of document length. Null and empty texts
    have zero hits and get the same score as any other text with zero hits.
    """
    limit_arrow_batch_size(docs.sparkSession)
    dicts_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.ordinary, model.toxic)
    )
    min_saving = model.min_saving
    bias = model.bias
    slope = model.slope

    def score_batch(texts: RaggedArray) -> dict[str, np.ndarray]:
        windows, offsets = _encode_windows(texts)
        hits = _max_passage_hits(
            RaggedArray(_compression_savings(windows, *dicts_broadcast.value), offsets),
            min_saving,
        )
        scores = _sigmoid(bias + slope * np.log1p(hits))
        return {
            "hits": hits,
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
        }

    return with_struct_fields(
        docs,
        apply_text_udf(
            score_batch, "hits long, score double, predicted int", lower("text")
        ),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic and return the rest unchanged."""
    return unpack_rows(
        score_toxicity(pack_rows(docs, text=col("text")), model).filter("predicted = 0")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the texts of up to ``max_examples`` ids found in ``labels`` (``doc_id``, ``toxic``).

    Exact and near-duplicates count once. With no toxic examples, the model predicts every text as non-toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = _deduplicate_examples(
        labelled_sample(docs, labels, "toxic", max_examples)
    )
    word_stats = (
        _find_discriminative_words(examples)
        .toArrow()
        .sort_by([("evidence", "ascending"), ("word", "ascending")])
    )
    held_out_folds, is_toxic, evidence, words = (
        word_stats[name].to_numpy()
        for name in ("left_out", "label", "evidence", "word")
    )

    def build_dicts(fold: int, min_evidence: float) -> tuple[bytes, ...]:
        is_selected = (held_out_folds == fold) & (evidence >= min_evidence)
        return tuple(
            words[is_selected & (is_toxic == label)].astype("<i8").tobytes()
            for label in (False, True)
        )

    dicts_by_fold = [
        [build_dicts(fold, min_evidence) for min_evidence in _EVIDENCE_THRESHOLDS]
        for fold in range(_FOLDS)
    ]
    hit_histogram = (
        _out_of_fold_hits(examples, dicts_by_fold)
        .groupBy("level", "min_saving", "hits", "label")
        .count()
        .collect()
    )
    fits = {
        candidate: _fit_logistic_regression(
            sorted(row[2:] for row in hit_histogram if row[:2] == candidate)
        )
        for candidate in product(_EVIDENCE_THRESHOLDS, _SAVING_THRESHOLDS)
    }
    min_evidence, min_saving = min(fits, key=lambda candidate: fits[candidate][0])
    return ToxicityModel(
        *build_dicts(_FOLDS, min_evidence),
        min_saving,
        *fits[min_evidence, min_saving][1:],
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one ``text`` per label and near-duplicate cluster (same trigram MinHash), and assign it a ``fold``."""

    def compute_minhash(texts: RaggedArray) -> dict[str, np.ndarray]:
        trigrams = ngram_hashes(
            word_hashes(texts, _WORD_BYTE_CLASSES), 3, keep_short=True
        )
        return {
            "family": np.array(
                [row.min() if len(row) else 0 for row in trigrams], np.uint64
            ).view(np.int64)
        }

    lowercased = sample.select(utf8_bytes(lower("text")).alias("text"), "label")
    clustered = with_struct_fields(
        lowercased, apply_text_udf(compute_minhash, "family long", col("text"))
    )
    deduplicated = first_per_group(clustered, ["family", "label"], [xxhash64("text")])
    return checkpoint_to_shared_dir(
        deduplicated.select(
            "text", "label", pmod(xxhash64("family"), lit(_FOLDS)).alias("fold")
        )
    )


def _find_discriminative_words(examples: DataFrame) -> DataFrame:
    """Return the most discriminative words for each ``label``, with their G statistic as ``evidence``.

    Words are selected once per held-out fold (``left_out``) and once on all examples.
    """

    def extract_distinct_words(texts: RaggedArray) -> dict[str, pa.Array]:
        words = [
            np.unique(row).view(np.int64)
            for row in word_hashes(texts, _WORD_BYTE_CLASSES)
        ]
        return {"words": pa.array(words, pa.list_(pa.int64()))}

    words = apply_text_udf(extract_distinct_words, "words array<long>", col("text"))[
        "words"
    ]
    doc_words = examples.select("label", "fold", explode(words).alias("word"))
    count_exprs = [
        struct(
            lit(fold).alias("left_out"),
            lit(label).alias("label"),
            lit(share).alias("share"),
            count_if((col("fold") != fold) & (col("label") == label)).alias("own"),
            count_if((col("fold") != fold) & (col("label") != label)).alias("other"),
        )
        for label, share in _class_shares(examples).items()
        for fold in range(_FOLDS + 1)
    ]
    class_count = col("own")
    other_count = col("other")
    share = col("share")

    def deviance(count: Column, expected_share: Column) -> Column:
        return when(
            count > 0,
            2 * count * log(count / ((class_count + other_count) * expected_share)),
        ).otherwise(0.0)

    significant_words = (
        doc_words.groupBy("word")
        .agg(array(*count_exprs).alias("tallies"))
        .select("word", inline("tallies"))
        .withColumn(
            "evidence", deviance(class_count, share) + deviance(other_count, 1 - share)
        )
        .filter(
            (class_count * (1 - share) >= _MIN_LIFT * other_count * share)
            & (col("evidence") >= min(_EVIDENCE_THRESHOLDS))
        )
    )
    return top_per_group(
        significant_words,
        ["left_out", "label"],
        [desc("evidence"), "word"],
        DICTIONARY_WORDS,
        "rank",
    )


def _class_shares(examples: DataFrame) -> dict[bool, float]:
    """Return each class's expected share of a neutral word's occurrences: the larger of its text and byte shares."""
    totals = np.ones((2, 2))
    for label, *counts in (
        examples.groupBy("label").agg(F.count("*"), F.sum(length("text"))).collect()
    ):
        totals[int(label)] += counts
    return dict(zip((False, True), (totals / totals.sum(axis=0)).max(axis=1).tolist()))


def _out_of_fold_hits(
    examples: DataFrame, dicts_by_fold: list[list[tuple[bytes, ...]]]
) -> DataFrame:
    """Compute each example's ``hits`` for every hyperparameter candidate, using dictionaries built without its fold."""
    dicts_broadcast = examples.sparkSession.sparkContext.broadcast(dicts_by_fold)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, labels = (
                batch[name].to_numpy(zero_copy_only=False) for name in ("fold", "label")
            )
            for fold, label in product(range(_FOLDS), (False, True)):
                for texts in iter_text_chunks(
                    batch["text"].filter((folds == fold) & (labels == label))
                ):
                    yield _evaluate_candidates(
                        texts, label, dicts_broadcast.value[fold]
                    )

    return examples.mapInArrow(
        evaluate_partition, "level double, min_saving long, hits long, label boolean"
    )


def _evaluate_candidates(
    texts: RaggedArray, label: bool, dict_pairs: list[tuple[bytes, ...]]
) -> pa.RecordBatch:
    windows, offsets = _encode_windows(texts)
    savings = {
        pair: RaggedArray(_compression_savings(windows, *pair), offsets)
        for pair in set(dict_pairs)
    }
    hits = np.concatenate(
        [
            _max_passage_hits(savings[pair], min_saving)
            for pair, min_saving in product(dict_pairs, _SAVING_THRESHOLDS)
        ]
    )
    min_evidence, min_savings = (
        np.repeat(values, len(texts))
        for values in zip(*product(_EVIDENCE_THRESHOLDS, _SAVING_THRESHOLDS))
    )
    labels = np.full(len(hits), label)
    return pa.record_batch(
        {
            "level": min_evidence,
            "min_saving": min_savings,
            "hits": hits,
            "label": labels,
        }
    )


def _fit_logistic_regression(
    hit_histogram: list[tuple[int, bool, int]], l2_penalty: float = 0.01
) -> tuple[float, float, float]:
    """Fit a logistic regression to (hits, label, count) rows by Newton's method. Return log loss, bias and slope."""
    # A non-toxic pseudo-observation with zero hits anchors the fit when there are no examples.
    hits, labels, counts = np.array([(0, False, 1), *hit_histogram], float).T
    features = np.column_stack([np.ones_like(hits), np.log1p(hits)])
    weights = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (counts * (probs - labels)) + l2_penalty * weights
        )
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    return float(loss), *weights.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
