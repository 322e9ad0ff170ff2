"""Tests for the named corpus queries, run on the sample tables."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from flatlens.llm import queries, queries_sql
from tests.llm.corpus import collect_row_counts
from tests.support import assert_same_rows, index_by_key, run_duckdb_query


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return dict(
        sorted(
            queries.read_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb_query(sql, data_dir))


def test_resampling_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, data_dir
):
    labeled_df = queries.quality_resampling(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    selection_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.2


def test_toxicity_recall_and_precision_on_holdout_set(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, dataset_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, dataset_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    toxic, predicted = np.array(
        [(row.toxic, row.predicted) for row in scores if row.held_out]
    ).T
    assert (
        toxic @ predicted > 0.9 * toxic.sum()
        and toxic @ predicted > 0.95 * predicted.sum()
    )


def test_language_prediction_accuracy_on_holdout_set(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    holdout_rows = (
        queries.language_predictions(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in holdout_rows)
    assert np.mean([row.lang == row.lang_pred for row in holdout_rows]) > 0.98


def test_source_mix_meets_target_sizes(spark, data_dir, texts):
    mix_df = queries.source_mix(spark, data_dir)
    assert index_by_key(mix_df, "doc_id").keys() == texts.keys()
    source_stats_df = mix_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    )
    assert source_stats_df.filter("abs(taken - target) > largest / 2").isEmpty()


def test_shard_sizes_are_balanced(spark, data_dir, texts):
    manifest = index_by_key(queries.shard_manifest(spark, data_dir), "doc_id")
    doc_metadata = {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in manifest.items()
    }
    assert doc_metadata == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shards, sizes = np.array(
        [(row["shard"], row["size"]) for row in manifest.values()]
    ).T
    assert np.bincount(shards, sizes) == pytest.approx(
        [sizes.sum() / 24] * 24, abs=int(sizes.max())
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted(
        collect_row_counts(queries.token_digests(spark, data_dir)).elements()
    ) == list(expected)
