"""Test importance weighting and Gumbel top-k sampling."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if

from flatlens.llm import importance
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    table,
    vocabulary,
)

WORDS = vocabulary(300)


def test_resampling_selects_documents_similar_to_target(spark):
    rng = random.Random(1)
    clean_rows = [(i, generate_text(rng, WORDS, 60)) for i in range(150)]
    noisy_rows = [
        (i, generate_text(rng, WORDS, 60).replace(" ", "$$$ | "))
        for i in range(150, 300)
    ]
    target_df = table(spark, [(i, generate_text(rng, WORDS, 200)) for i in range(200)])
    sampled_df = importance.importance_resample(
        table(spark, clean_rows + noisy_rows), target_df, k=100
    )
    assert collect_row_counts(sampled_df).total() == 100
    assert set(collect_row_counts(sampled_df)) <= set(clean_rows)


def test_log_weight_is_sum_of_unigram_and_bigram_log_ratios(spark):
    long_text = generate_text(random.Random(2), WORDS, 400_000)
    log_ratios = np.random.default_rng(0).normal(size=97)
    rows = [(1, "Ab, ab  AB!!"), (2, long_text)]
    weighted_by_id = {
        row.doc_id: row
        for row in importance.add_importance_weights(
            table(spark, rows), log_ratios
        ).collect()
    }
    assert [weighted_by_id[doc_id].n_ngrams for doc_id in (1, 2)] == [
        5 + 4,
        400_000 + 399_999,
    ]
    for row in rows:
        counts = importance.count_ngrams(table(spark, [row]), 97)
        assert weighted_by_id[row[0]].log_weight == pytest.approx(counts @ log_ratios)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS key", f"IF(id % 2 = 0, {math.log(3)}D, 0D) AS log_weight"
    )
    selected_df = importance.gumbel_top_k(weighted_df, 1_000).filter("selected")
    selected_count, high_weight_count = selected_df.agg(
        count("*"), count_if(col("key") % 2 == 0)
    ).first()
    assert selected_count == 1_000
    assert high_weight_count == pytest.approx(750, abs=50)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    equal_weights_df = spark.range(300).selectExpr("id AS key", "0D AS log_weight")
    baseline = collect_row_counts(
        importance.gumbel_top_k(equal_weights_df, 50), "key", "rank"
    )
    assert (
        collect_row_counts(
            importance.gumbel_top_k(equal_weights_df.repartition(7), 50), "key", "rank"
        )
        == baseline
    )
    assert (
        collect_row_counts(
            importance.gumbel_top_k(equal_weights_df, 50, seed=1), "key", "rank"
        )
        != baseline
    )


def test_resampling_excludes_only_texts_without_tokens(spark):
    docs_df = corpus.with_clashing_columns(
        table(spark, EDGE_CASE_ROWS), "log_weight", "rank"
    )
    sampled_df = importance.importance_resample(docs_df, docs_df, k=100)
    assert collect_row_counts(sampled_df, "doc_id", "text") == collect_row_counts(
        table(spark, [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()])
    )
    corpus.assert_clashing_columns_preserved(sampled_df, "log_weight", "rank")


def test_empty_tables(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    empty_df = table(spark, [])
    assert importance.importance_resample(empty_df, docs_df, k=3).isEmpty()
    assert importance.fit_log_ratios(empty_df, docs_df) == pytest.approx(0)
