"""Test the Jaccard similarity join and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from flatlens.llm import jaccard
from flatlens.llm.components import connected_components, replace_with_roots
from flatlens.llm.scratch import scratch_tables
from flatlens.llm.shingles import Similarity
from flatlens.operators.joins import MAX_BROADCAST_ROWS, ROWS_PER_SPLIT
from flatlens.session import ensure_shared_dir
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    tokenize_lowercase,
    generate_text,
    table,
    vocabulary,
)

WORDS = vocabulary(5_000)


def shingles(text, size):
    words = tuple(tokenize_lowercase(text))
    return frozenset(
        words[start : start + size]
        for start in range(max(1, len(words) - size + 1))
        if words
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_connected_components(num_nodes, edges):
    component_by_node = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def generate_near_duplicates(seed):
    """Generate edited and truncated copies of texts, giving near-duplicate chains and many borderline pairs."""
    rng = random.Random(seed)
    boilerplate = rng.choices(WORDS, k=60)
    texts = [
        rng.choices(WORDS, k=rng.randint(1, 120)) + boilerplate * (i % 2)
        for i in range(60)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(40)]
    for _ in range(300):
        variant = rng.choice(texts)[rng.choice([0, 0, 1, 5, 20]) :] + rng.choices(
            WORDS, k=rng.choice([0, 1, 10])
        )
        for position in rng.sample(
            range(len(variant)), min(len(variant), rng.randint(0, 3))
        ):
            variant[position] = rng.choice(
                [variant[position].upper(), rng.choice(WORDS)]
            )
        texts.append(variant)
    return [
        (doc_id, rng.choice(" \n").join(text))
        for doc_id, text in zip(rng.sample(range(9_999), 400), texts)
    ]


@pytest.mark.parametrize(
    ("similarity", "as_if_large"), [(Similarity(), False), (Similarity(2, 60), True)]
)
def test_components_match_brute_force(
    spark, configure, monkeypatch, similarity, as_if_large
):
    if as_if_large:
        configure(MAX_BROADCAST_ROWS.setting, 0)
        configure(ROWS_PER_SPLIT.setting, 10)
        monkeypatch.setattr(jaccard, "_COMPARISONS_PER_POSTING", 0)
    rows = generate_near_duplicates(similarity.words)
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    component_by_node = find_connected_components(
        len(rows), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    expected = Counter(
        (row[0], len(shingle_set), min(rows[i][0] for i in component), len(component))
        for row, shingle_set, component in zip(rows, shingle_sets, component_by_node)
    )
    groups_df = jaccard.near_duplicate_groups(table(spark, rows), similarity)
    assert (
        collect_row_counts(
            groups_df, "doc_id", "n_shingles", "component_id", "component_size"
        )
        == expected
    )


def test_join_returns_each_similar_pair_of_distinct_shingle_sets_once(spark):
    rows = generate_near_duplicates(9)
    shingle_sets = [shingles(text, 5) for _, text in rows]
    pairs_df, membership_df = jaccard.similar_pairs(table(spark, rows))
    digest_by_doc_id = dict(membership_df.collect())
    digests = [digest_by_doc_id[doc_id] for doc_id, _ in rows]
    assert (
        len(set(digests))
        == len(set(shingle_sets))
        == len(set(zip(digests, shingle_sets)))
    )
    expected_pairs = {
        tuple(sorted((digests[i], digests[j])))
        for i, j in brute_force_similar_pairs(shingle_sets, 75)
        if shingle_sets[i] != shingle_sets[j]
    }
    assert len(expected_pairs) > 100 and collect_row_counts(pairs_df) == Counter(
        expected_pairs
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(10)
    prefix, suffix, other_suffix = (
        generate_text(rng, WORDS, count) for count in (200_000, 50_000, 50_000)
    )
    word_ranges = {1: (0, 104), 2: (0, 79), 3: (200, 305), 4: (200, 279)}
    rows = [
        (doc_id, " ".join(WORDS[start:end]))
        for doc_id, (start, end) in word_ranges.items()
    ]
    rows += [
        (5, f"{prefix} {suffix}"),
        (6, f"{prefix} {other_suffix}"),
        (7, f"x {prefix} {suffix}"),
    ]
    groups_df = jaccard.near_duplicate_groups(table(spark, rows))
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 5,
    }


def test_comparison_count_is_linear_for_large_groups_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(11)
    duplicate_text, near_duplicate_prefix, passage = (
        generate_text(rng, WORDS, 150) for _ in range(3)
    )
    text_factories = (
        lambda: duplicate_text,
        lambda: f"{near_duplicate_prefix} {generate_text(rng, WORDS, 5)}",
        lambda: f"{passage} {generate_text(rng, WORDS, 40)}",
    )
    comparison_counts = []
    original_verify = jaccard._verify

    def counting_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", counting_verify)
    groups_df = jaccard.near_duplicate_groups(
        table(spark, [(i, text_factories[i % 3]()) for i in range(3_000)])
    )
    assert (
        groups_df.filter(
            "component_id = IF(doc_id % 3 = 2, doc_id, doc_id % 3)"
        ).count()
        == 3_000
    )
    assert sum(comparison_counts) <= 1_000


def test_deduplication_keeps_one_row_per_group_and_all_texts_without_words(spark):
    duplicate_rows = [
        (8, "A  ROW that comes twice"),
        (9, "a text without an ID"),
        (None, "ONE id"),
    ]
    docs_df = corpus.with_clashing_columns(
        table(spark, EDGE_CASE_ROWS + duplicate_rows), "digest", "is_first"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_ROWS, duplicate_rows[1]} - {(None, "a text without an id")}
    )
    corpus.assert_clashing_columns_preserved(deduplicated_df, "digest", "is_first")


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    assert jaccard.drop_near_duplicates(table(spark, [])).isEmpty()
    assert not list(Path(ensure_shared_dir(spark)).glob("jaccard-*"))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(12)
    shuffled_nodes = rng.sample(range(200, 400), 200)
    edges = [
        *zip(range(199), range(1, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((450, leaf) for leaf in range(400, 500)),
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(800, edges))
        if node != min(component)
    }
    with scratch_tables(spark, "components") as store:
        assert collect_row_counts(
            connected_components(table(spark, edges * 2, "a long, b long"), store)
        ) == Counter(expected.items())


def test_skewed_component_is_spread_across_partitions(spark, configure):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure(ROWS_PER_SPLIT.setting, 50)
    configure("spark.sql.adaptive.enabled", False)
    members_df = spark.range(4_000).selectExpr(
        "id", "IF(id < 3000, 7, id) AS component"
    )
    resolved_df = replace_with_roots(
        members_df, "component", table(spark, [(7, 1)], "node long, root long")
    )
    assert collect_row_counts(resolved_df) == Counter(
        (i, 1 if i < 3_000 else i) for i in range(4_000)
    )
    assert (
        max(
            collect_row_counts(
                resolved_df.select(spark_partition_id(), "component")
            ).values()
        )
        < 1_000
    )
