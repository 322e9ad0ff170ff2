"""Test data mixing: per-source targets, tree-based shard assignment and the output documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id

from flatlens.llm import mixing
from flatlens.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from flatlens.llm.mixing import MixConfig
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    tokenize_lowercase,
    table,
)

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"
SMALL_BLOCKS = MixConfig(block_words=50, min_shards=5)


def test_multivariate_samples_follow_hypergeometric_distribution(spark):
    counts, num_samples = [5, 0, 3, 2], 20_000
    sample_col = sample_multivariate_hypergeometric(
        lit(counts).cast("array<bigint>"), lit(4), col("id")
    )
    frequencies = (
        spark.range(num_samples).groupBy(sample_col.alias("taken")).count().collect()
    )
    assert len(frequencies) == 11
    for sample, frequency in frequencies:
        expected = (
            num_samples * math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        )
        assert sum(sample) == 4 and frequency == pytest.approx(
            expected, abs=5 * math.sqrt(expected)
        )


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    population_size, num_successes, num_draws = (
        lit(n).cast("long") for n in (12 * 10**9, 90_000, 4 * 10**9)
    )
    samples_df = spark.range(400).select(
        sample_hypergeometric(
            population_size, num_successes, num_draws, col("id")
        ).alias("x")
    )
    mean, stddev = samples_df.agg(avg("x"), F.stddev("x")).first()
    assert mean == pytest.approx(30_000, abs=30)
    assert stddev == pytest.approx(math.sqrt(20_000), rel=0.15)


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_assigns_each_block_once_to_balanced_well_mixed_shards(spark, shards):
    quotas = {1: 6_000, 2: 3_072, 3: 1, 4: 0, 5: 930}
    blocks = mixing.assign_blocks_to_shards(
        table(spark, quotas.items(), "source_number int, quota long"), shards
    ).collect()
    assert sorted(row[:2] for row in blocks) == [
        (source, i) for source in quotas for i in range(quotas[source])
    ]
    shard_sizes = Counter(row.shard for row in blocks)
    first_source_counts = Counter(row.shard for row in blocks if row.source_number == 1)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert all(
        first_source_counts[shard]
        == pytest.approx(0.6 * size, abs=2.5 * math.sqrt(size))
        for shard, size in shard_sizes.items()
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    source_sizes = {"B": 10, "a": 90, "b": 500, "é": 0, None: 400}
    docs_df = table(
        spark,
        [
            (i, "w " * size, source)
            for i, (source, size) in enumerate(source_sizes.items())
        ],
        SOURCED,
    )
    weights_df = mixing.cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    # "a" exceeds its cap only after the excess from "B" and "é" has been redistributed.
    expected = {"B": 30, "a": 270, "b": 700 / 3, "é": 0, None: 1400 / 3}
    assert dict(
        mixing.plan_mix(docs_df, weights_df)
        .report()
        .select("source", "target")
        .collect()
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = rng.choices(["hot", "b", "c", None], [12, 1, 3, 4], k=600)
    generated_rows = [
        (i, f"d{i} " * rng.randint(1, 40), source) for i, source in enumerate(sources)
    ]
    return (
        generated_rows
        + [(*row, "c") for row in EDGE_CASE_ROWS]
        + [(999, "the same row", "same")] * 200
    )


@pytest.fixture(scope="module")
def weights(spark):
    return table(
        spark,
        {
            "hot": 10.0,
            "b": 40.0,
            None: 20.0,
            "same": 4.0,
            "c": 15.0,
            "absent": 9.0,
        }.items(),
        WEIGHTS,
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, rows, weights):
    report = (
        mixing.plan_mix(table(spark, rows, SOURCED), weights, SMALL_BLOCKS)
        .report()
        .collect()
    )
    assert Counter(row[:2] for row in report) == Counter(
        (row[0], len(tokenize_lowercase(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in report))
    for source_rows in rows_by_source.values():
        epochs = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.taken / row.size for row in source_rows if row.size} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert epochs <= 3


def test_mixed_documents_match_report_regardless_of_partitioning(spark, rows, weights):
    docs_df = corpus.with_clashing_columns(
        table(spark, rows, SOURCED), "size", "shard", "row_key"
    )
    mix = mixing.plan_mix(docs_df, weights, SMALL_BLOCKS)
    mixed_df = (
        mix.documents(docs_df).withColumn("partition", spark_partition_id()).cache()
    )
    corpus.assert_clashing_columns_preserved(mixed_df, "size", "row_key")
    ordered_rows = mixed_df.select(
        "doc_id", "text", "epoch", "shard", "partition"
    ).collect()
    word_counts = Counter()
    for row in ordered_rows:
        word_counts[row.doc_id] += len(tokenize_lowercase(row.text))
    assert word_counts == Counter(
        dict(mix.report().groupBy("doc_id").sum("taken").collect())
    )
    assert {row[-2:] for row in ordered_rows} == {(shard, shard) for shard in range(5)}

    reordered_df = table(spark, rows[::-1], SOURCED).repartition(3)
    rerun_df = mixing.plan_mix(reordered_df, weights, SMALL_BLOCKS).documents(
        reordered_df
    )
    assert rerun_df.select("doc_id", "text", "epoch", "shard").collect() == [
        row[:-1] for row in ordered_rows
    ]
    assert not re.search("Python|Arrow|Pandas", corpus.get_physical_plan(rerun_df))
    mixed_df.unpersist()


def test_handles_long_text_and_null_source_weight(spark):
    docs_df = table(
        spark, [(1, "w\n" * 500_000, "a"), (2, "w " * 400_000, "b")], SOURCED
    )
    report_df = mixing.plan_mix(
        docs_df, table(spark, [("a", 1.0), ("b", None)], WEIGHTS)
    ).report()
    assert collect_row_counts(report_df, "doc_id", "target", "taken") == {
        (1, 900_000, 1_000_000): 1,
        (2, 0, 0): 1,
    }


@pytest.mark.parametrize("empty", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, empty):
    docs_df = table(spark, empty, SOURCED)
    mix = mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)))
    assert mix.documents(docs_df).isEmpty()
    assert [(row.target, row.taken) for row in mix.report().collect()] == [
        (0, 0)
    ] * len(empty)
