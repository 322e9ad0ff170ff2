"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each sparse vector is a row with an ``id``, distinct integer ``terms`` and integer ``weights``, which may be negative.
The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task indexes one shard
and runs one query block against it, so nothing is broadcast. The per-shard top-k results are then merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from flatlens.operators.ordering import first_per_group, top_per_group
from flatlens.session import checkpoint_to_shared_dir

SHARD_POSTINGS = 1 << 19

# Shards are indexed in geometrically growing segments. The early ones set a pruning threshold for the larger ones.
_FIRST_SEGMENT_ROWS = 128
_SEGMENT_GROWTH = 8
# By the Cauchy-Schwarz inequality, the inner product of two vectors within this bound cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


class _Postings(NamedTuple):
    """Posting list for one term in a segment: ascending row indices, their weights, and the min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    lowest: int
    highest: int


class _Segment(NamedTuple):
    ids: np.ndarray
    postings: dict[int, _Postings]


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors to sparse rows, using each index as the term and ``floor(scale * x)`` as its weight.

    A row is dropped if its vector or id is null, a component is null or non-finite, or the norm is large enough for
    scores to overflow. Shorter vectors are treated as zero-padded, so an empty vector scores 0.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return vectors.filter(
        isnotnull(id_column) & (squared_norm < _MAX_SQUARED_LENGTH)
    ).select(
        col(id_column).cast("long").alias("id"),
        transform(vector_column, lambda _, position: position).alias("terms"),
        transform(scaled, lambda x: floor(x)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Ties resolve to the smaller id, and rows with the query's own id are excluded. All other rows are candidates,
    including duplicates, and score 0 if they share no terms with the query. Queries are deduplicated by id, keeping the
    lexicographically greatest vector. Rows with a null ``id``, ``terms`` or ``weights`` are skipped, and any other
    columns are ignored.
    """
    vector_columns = ["id", "terms", "weights"]
    unique_queries = first_per_group(
        queries.select(*vector_columns).dropna(),
        ["id"],
        [desc("weights"), desc("terms")],
    )
    query_blocks, num_blocks = _partition_by_postings(
        unique_queries, "block", shard_postings
    )
    corpus_shards, num_shards = _partition_by_postings(
        corpus.select(*vector_columns).dropna(), "shard", shard_postings
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    shard_results = (
        query_blocks.withColumn("shard", explode_range(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            corpus_shards.withColumn("block", explode_range(num_blocks)).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search, "query_id long, id long, score long")
    )
    merged = top_per_group(
        shard_results, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return merged.select("query_id", "rank", "id", "score")


def _partition_by_postings(
    vectors: DataFrame, group_column: str, target_postings: int
) -> tuple[DataFrame, int]:
    """Hash checkpointed row ids into groups of about ``target_postings`` postings. Return the rows and group count."""
    indexed = checkpoint_to_shared_dir(
        vectors.withColumn(group_column, monotonically_increasing_id())
    )
    num_groups = math.ceil(
        (indexed.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / target_postings
    )
    return (
        indexed.withColumn(
            group_column, pmod(xxhash64(group_column), lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    segments = list(_build_segments(shard))
    results = [np.empty((3, 0), np.int64)]
    for query in block.to_pylist():
        top_ids = top_scores = np.empty(0, np.int64)
        for segment in segments:
            threshold = int(top_scores[-1]) if len(top_scores) == k else -math.inf
            rows, scores = _score_candidates(
                segment, query["terms"], query["weights"], threshold
            )
            not_self = segment.ids[rows] != query["id"]
            ids = np.append(top_ids, segment.ids[rows[not_self]])
            scores = np.append(top_scores, scores[not_self])
            top_indices = np.lexsort((ids, -scores))[:k]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
        results.append(
            np.stack([np.full_like(top_ids, query["id"]), top_ids, top_scores])
        )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _build_segments(shard: pa.Table) -> Iterator[_Segment]:
    start, size = 0, _FIRST_SEGMENT_ROWS
    while start < len(shard):
        chunk = shard.slice(start, size)
        terms, weights = (
            pc.list_flatten(chunk[name]).to_numpy().astype(np.int64)
            for name in ("terms", "weights")
        )
        rows = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["terms"]).to_numpy()
        )
        term_order = np.argsort(terms, kind="stable")
        unique_terms, term_starts = np.unique(terms[term_order], return_index=True)
        postings = {
            term: _Postings(
                rows[entries],
                weights[entries],
                int(weights[entries].min()),
                int(weights[entries].max()),
            )
            for term, entries in zip(
                unique_terms.tolist(), np.split(term_order, term_starts[1:])
            )
        }
        yield _Segment(chunk["id"].to_numpy().astype(np.int64), postings)
        start, size = start + size, size * _SEGMENT_GROWTH


def _score_candidates(
    segment: _Segment, terms: list[int], weights: list[int], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the segment rows that score at least ``threshold`` for one query."""
    posting_lists = [
        (max(0, weight * postings.lowest, weight * postings.highest), weight, postings)
        for term, weight in zip(terms, weights)
        if weight and (postings := segment.postings.get(term))
    ]
    posting_lists.sort(key=lambda entry: entry[0])
    # upper_bounds[i] is the max score of the i lowest-impact terms. They are non-essential if it's below the threshold.
    upper_bounds = [0, *accumulate(bound for bound, _, _ in posting_lists)]
    num_non_essential = sum(bound < threshold for bound in upper_bounds[1:])

    scores = np.zeros(len(segment.ids), np.int64)
    for _, weight, postings in posting_lists[num_non_essential:]:
        scores[postings.rows] += weight * postings.weights
    rows = np.flatnonzero(scores >= threshold - upper_bounds[num_non_essential])
    scores = scores[rows]

    for position in reversed(range(num_non_essential)):
        if not len(rows):
            break
        _, weight, postings = posting_lists[position]
        indices = np.minimum(postings.rows.searchsorted(rows), len(postings.rows) - 1)
        scores += weight * postings.weights[indices] * (postings.rows[indices] == rows)
        is_competitive = scores >= threshold - upper_bounds[position]
        rows = rows[is_competitive]
        scores = scores[is_competitive]
    return rows, scores
