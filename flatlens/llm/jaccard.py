"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under several global orderings.

1. Documents with identical shingles are deduplicated into a single *set*.
2. In ascending hash order, a set is kept only if enough of its extended prefix occurs in other prefixes. This takes
   one aggregation, generates no pairs, and prunes most of a corpus.
3. In rarest-first order, sets that share a prefix shingle and pass the size and positional filters become candidate
   pairs. Boilerplate sorts last in this order, so it generates no candidates.
4. A candidate pair must also share a prefix shingle in both ascending and descending hash order. Only then are the
   two sets intersected.

Clustering only needs enough edges to connect each group. Each set is first compared with one central *pivot*, which
connects a group of near-duplicates in linear time. All candidate pairs that still span two components are then verified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from flatlens.frames import with_expensive_column
from flatlens.llm.batches import limit_arrow_batch_size
from flatlens.llm.columns import uniform
from flatlens.llm.components import connected_components, replace_with_roots
from flatlens.llm.rows import document_key, pack_rows, unpack_rows
from flatlens.llm.scratch import Store, scratch_tables
from flatlens.llm.shingles import Similarity
from flatlens.llm.verdicts import join_verdicts
from flatlens.operators.joins import lookup_join, broadcast_or_shuffle, salted_join
from flatlens.session import checkpoint_to_shared_dir

# Retry with new pivots while more than this many comparisons per posting remain and each attempt eliminates at least
# this fraction of them.
_COMPARISONS_PER_POSTING = 4
_MIN_PROGRESS_RATIO = 0.25


@dataclass(frozen=True)
class _PrefixIndex:
    """Holds ``documents`` with their ``digest``, the prefiltered ``sets``, and ``postings`` of their rarest shingles."""

    documents: DataFrame
    sets: DataFrame
    postings: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows).

    ``component_id`` is the smallest id in the row's connected component, and ``is_first`` flags the document with that
    id. Null and empty texts match nothing. Rows are matched on text only: a repeated row counts as an ordinary
    duplicate, and ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = _build_index(docs, similarity, store)
        components = _find_components(index, similarity, store)
        roots_by_digest = replace_with_roots(
            index.sets.select("digest", "set_id"), "set_id", components
        )
        members = lookup_join(
            index.documents, roots_by_digest, ["digest"], spread_by=["key"]
        )
        # Identify a component by its root set id, falling back to the digest, or to the key for rows without words.
        group_key = struct(
            "set_id",
            when(isnull("set_id"), col("digest")).alias("digest"),
            when(col("n_shingles") == 0, col("key")).alias("key"),
        )
        assignments = store(
            members.select("key", "n_shingles", group_key.alias("group"))
        )
        first_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        group_stats = assignments.groupBy("group").agg(
            first_key.alias("first"), F.count("*").alias("rows")
        )
        with_stats = lookup_join(
            assignments, group_stats.filter("rows > 1"), ["group"], spread_by=["key"]
        )
        return checkpoint_to_shared_dir(
            with_stats.selectExpr(
                "key.doc_id",
                "n_shingles",
                "coalesce(first, key).doc_id AS component_id",
                "coalesce(rows, 1) AS component_size",
                "key = coalesce(first, key) AS is_first",
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    If several rows share both that id and its text, an arbitrary one is kept.
    """
    groups = near_duplicate_groups(docs, similarity).filter("component_size > 1")
    duplicate_keys = checkpoint_to_shared_dir(
        groups.groupBy("key", "is_first").count().filter("count > 1 OR NOT is_first")
    )
    packed = pack_rows(docs, key=document_key())
    deduped = join_verdicts(packed, duplicate_keys.select("key"), "left_anti")
    if not (tied_keys := duplicate_keys.filter("is_first").select("key")).isEmpty():
        deduped = deduped.unionByName(
            packed.join(
                broadcast_or_shuffle(tied_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return unpack_rows(deduped)


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``digest_a`` < ``digest_b``), and each row's ``doc_id`` and ``digest``.

    The first DataFrame grows quadratically with near-duplicate group size, so prefer :func:`near_duplicate_groups`.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = _build_index(docs, similarity, store)
        edges = _verify(
            _cross_component_pairs(_cross_component_postings(index.postings, store)),
            index.sets,
            similarity,
            store,
        )
        for side in ("a", "b"):
            digests = index.sets.selectExpr(
                f"set_id AS {side}", f"digest AS digest_{side}"
            )
            edges = lookup_join(edges, digests, [side], spread_by=["a", "b"])
        pairs = edges.selectExpr(
            "least(digest_a, digest_b) AS digest_a",
            "greatest(digest_a, digest_b) AS digest_b",
        )
        return checkpoint_to_shared_dir(pairs), checkpoint_to_shared_dir(
            index.documents.select("key.doc_id", "digest")
        )


def _build_index(docs: DataFrame, similarity: Similarity, store: Store) -> _PrefixIndex:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    text = col("text")
    documents = store(texts.select("key", inline(array(similarity.profile(text)))))
    distinct_sets = store(
        documents.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("key"))
    )

    candidate_sets = _prefilter_sets(texts, distinct_sets, similarity)
    set_ids = store(
        candidate_sets.select(
            "key", "digest", monotonically_increasing_id().alias("set_id")
        )
    )
    candidate_texts = texts.join(broadcast_or_shuffle(set_ids), "key").dropDuplicates(
        ["key"]
    )
    sets = store(
        candidate_texts.select(
            "set_id", "digest", similarity.shingles(text).alias("shingles")
        )
    )
    return _PrefixIndex(
        documents, sets, store(_build_prefix_postings(sets, similarity, store))
    )


def _prefilter_sets(
    texts: DataFrame, distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the ``distinct_sets`` that share enough of their screening prefix with other sets to allow a match.

    A shingle is unique to one owner (``private``) if its minimum and maximum owner are equal, which allows map-side
    aggregation before the shuffle. An owner is a short hash of the digest. Sets whose hashes collide are evaluated
    together, which can only add false positives.
    """
    owner = xxhash64("digest").alias("owner")
    prefixes = texts.select(
        inline(array(similarity.screening_prefix(col("text"))))
    ).select(owner, "shingles")
    postings = prefixes.select("owner", explode("shingles").alias("shingle"))
    owner_bounds = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owner_bounds.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )

    size = col("n_shingles")
    owner_window = Window.partitionBy("owner")
    shared_count = F.sum(similarity.screening_length(size)).over(
        owner_window
    ) - coalesce("private", lit(0))
    has_min_overlap = shared_count >= F.min(similarity.screening_overlap(size)).over(
        owner_window
    )
    with_counts = distinct_sets.select("*", owner).join(
        unique_counts.hint("merge"), "owner", "left"
    )
    return with_counts.withColumn("passes", has_min_overlap).filter("passes")


def _build_prefix_postings(
    sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Build a posting for each shared shingle in each set's rarest-first prefix.

    A posting carries the set's ``size`` and its ``reach``, the largest set size it can match from that position.
    Shingles unique to one set sort first and produce no candidates, so they are dropped and positions are counted
    from the end. Each set starts as its own ``component``.
    """
    postings = sets.select(
        "set_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_shingles = store(postings.groupBy("shingle").count().filter("count > 1"))
    with_counts = salted_join(
        postings,
        shared_shingles,
        ["shingle"],
        spread_by=["set_id"],
        how="inner",
        counts=shared_shingles,
    )
    reverse_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("shingle")
    )
    size = col("size")
    remaining = col("remaining")
    prefixes = with_counts.withColumn(
        "remaining", row_number().over(reverse_window)
    ).filter(remaining >= similarity.least_overlap(size))
    max_match_size = similarity.reach(size, remaining).alias("reach")
    return prefixes.select(
        "shingle", "set_id", "size", max_match_size, col("set_id").alias("component")
    )


def _find_components(
    index: _PrefixIndex, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the component root of every set that is connected to a set with a smaller id."""
    components = index.sets.selectExpr("set_id AS node", "set_id AS root").limit(0)

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        edges = store(_verify(pairs, index.sets, similarity, store))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components), store)
        )

    postings, comparisons = index.postings, math.inf
    comparison_budget = _COMPARISONS_PER_POSTING * postings.count()
    for attempt in count():
        components = verify_and_merge(_pivot_candidate_pairs(postings, attempt, store))
        postings = _cross_component_postings(
            replace_with_roots(postings, "component", components), store
        )
        prev_comparisons = comparisons
        comparisons = postings.filter("is_outsider").agg(F.sum("count")).first()[0] or 0
        if (
            comparisons <= comparison_budget
            or comparisons > (1 - _MIN_PROGRESS_RATIO) * prev_comparisons
        ):
            return (
                verify_and_merge(_cross_component_pairs(postings))
                if comparisons
                else components
            )


def _pivot_candidate_pairs(
    postings: DataFrame, attempt: int, store: Store
) -> DataFrame:
    """Pair each set with at most one candidate: the highest-scoring pivot among its prefix shingles.

    On the first attempt, a shingle's pivot is the set in which it appears earliest, which in a near-duplicate group
    is the set closest to the original. Later attempts choose pivots pseudo-randomly.
    """
    noise = uniform(lit(attempt), "set_id")
    score = noise if attempt else col("reach") / col("size") + noise * 1e-9
    pivot_aggs = {
        f"pivot_{name}": max_by(name, "promise")
        for name in ("set_id", "component", "size", "reach", "promise")
    }
    pivots = postings.withColumn("promise", score).groupBy("shingle")
    pivots = store(
        pivots.agg(
            F.count("*").alias("count"),
            *(expr.alias(name) for name, expr in pivot_aggs.items()),
        )
    )
    joined = salted_join(
        postings, pivots, ["shingle"], spread_by=["set_id"], how="inner", counts=pivots
    )
    candidates = joined.filter(
        "component != pivot_component AND size <= pivot_reach AND pivot_size <= reach"
    )
    return candidates.groupBy(col("set_id").alias("a")).agg(
        max_by("pivot_set_id", "pivot_promise").alias("b")
    )


def _cross_component_postings(postings: DataFrame, store: Store) -> DataFrame:
    """Return the postings that could still connect two components, with their posting list's length as ``count``.

    ``is_outsider`` is true unless the posting belongs to the most frequent component in its list.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("count"),
        max_by("component", "members").alias("leader"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    shared_shingles = store(
        shingle_stats.filter("components > 1 AND least_size <= greatest_reach")
    )
    base_postings = postings.select("shingle", "set_id", "size", "reach", "component")
    joined = salted_join(
        base_postings,
        shared_shingles,
        ["shingle"],
        spread_by=["set_id"],
        how="inner",
        counts=shared_shingles,
    )
    candidates = joined.filter("size <= greatest_reach AND least_size <= reach")
    return store(
        candidates.selectExpr(
            *base_postings.columns, "count", "component != leader AS is_outsider"
        )
    )


def _cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs that span two components.

    One side of the join is limited to ``is_outsider`` postings, which avoids self-joining a large component.
    """
    minority_postings = postings.filter("is_outsider").select(
        "shingle", struct("*").alias("other")
    )
    joined = salted_join(
        postings, minority_postings, ["shingle"], spread_by=["set_id"], how="inner"
    )
    candidates = joined.filter(
        "component != other.component AND size <= other.reach AND other.size <= reach"
        " AND (NOT is_outsider OR set_id < other.set_id)"
    )
    return candidates.selectExpr(
        "least(set_id, other.set_id) AS a", "greatest(set_id, other.set_id) AS b"
    ).distinct()


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) that pass both hash-order prefix filters and meet the Jaccard threshold."""
    candidates = with_shingles = store(pairs)
    for side in ("a", "b"):
        shingles = sets.selectExpr(f"set_id AS {side}", f"shingles AS set_{side}")
        with_shingles = salted_join(
            with_shingles,
            shingles,
            [side],
            ["a", "b"],
            "inner",
            counts=candidates.groupBy(side).count(),
        )
    a, b = col("set_a"), col("set_b")
    is_match = when(similarity.share_hash_prefixes(a, b), similarity.links(a, b))
    return (
        with_expensive_column(with_shingles, "is_link", is_match)
        .filter("is_link")
        .select("a", "b")
    )
