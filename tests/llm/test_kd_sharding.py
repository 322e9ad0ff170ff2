"""Test the distributed k-d tree against an in-memory, sort-based reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import count_distinct, expr, length

from flatlens.llm import kd_sharding
from flatlens.operators.joins import MAX_BROADCAST_ROWS
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, table


def compute_kd_leaves(
    points: list[tuple], num_shards: int, global_ranges: list[float]
) -> list[list[tuple]]:
    """Split ``(id, size, *coordinates)`` points into ``num_shards`` k-d tree leaves, balanced by size."""
    if num_shards == 1:
        return [points]
    spreads = [
        (max(values) - min(values)) / global_range
        for values, global_range in zip(list(zip(*points))[2:], global_ranges)
    ]
    sorted_points = sorted(
        points, key=lambda point: point[2 + spreads.index(max(spreads))]
    )
    remaining_size = sum(point[1] for point in points) / num_shards * (num_shards // 2)
    split_index = 0
    while remaining_size > sorted_points[split_index][1] / 2:
        remaining_size = remaining_size - sorted_points[split_index][1]
        split_index = split_index + 1
    return compute_kd_leaves(
        sorted_points[:split_index], num_shards // 2, global_ranges
    ) + compute_kd_leaves(
        sorted_points[split_index:], num_shards - num_shards // 2, global_ranges
    )


@pytest.mark.parametrize("max_broadcast_rows", [1_000, 0])
def test_splits_at_weighted_median_of_widest_dimension(
    spark, configure, max_broadcast_rows
):
    configure(MAX_BROADCAST_ROWS.setting, max_broadcast_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    rows = [
        (i, "é" * rng.randint(0, 300), rng.gauss(0, 1e6), rng.expovariate(1))
        for i in range(900)
    ]
    points = [(doc_id, 2 * len(text) + 8, x, y) for doc_id, text, x, y in rows]
    docs_df = table(spark, rows, "doc_id long, text string, x double, y double")
    tree = kd_sharding.build_tree(
        docs_df, ["x", "y"], target_bytes=int(sum(point[1] for point in points) / 6.5)
    )

    global_ranges = [max(values) - min(values) for values in list(zip(*points))[2:]]
    expected = {
        (*point[:2], shard, slot): 1
        for shard, leaf in enumerate(compute_kd_leaves(points, 7, global_ranges))
        for slot, point in enumerate(sorted(leaf))
    }
    assert (
        collect_row_counts(tree.assign(docs_df), "doc_id", "size", "shard", "slot")
        == expected
    )


def test_only_hot_keys_are_split_across_shards(spark, tmp_path):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id DIV 6)) AS text"
    )
    tree = kd_sharding.build_tree(docs_df, ["text", length("text")], shards=8)
    kd_sharding.write_shards(docs_df, tree, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 8
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes = dict(output_df.groupBy("shard").sum("size").collect())
    assert output_df.count() == 9_000 and max(shard_sizes.values()) < 1.01 * min(
        shard_sizes.values()
    )
    multi_shard_df = (
        output_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert [row.text for row in multi_shard_df.collect()] == ["hot"]


def test_edge_case_rows_get_valid_shards_and_contiguous_slots(spark):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 500_000)]
    docs_df = corpus.with_clashing_columns(
        table(spark, rows), "shard", "size", "tie", "span"
    )
    dimensions = [
        expr("CASE doc_id WHEN -1 THEN double('nan') WHEN -2 THEN double('inf') END"),
        "doc_id",
        "key",
    ]
    assigned_df = kd_sharding.build_tree(docs_df, dimensions, shards=4).assign(docs_df)
    corpus.assert_clashing_columns_preserved(assigned_df, "tie", "span")
    assert collect_row_counts(assigned_df, "doc_id", "text") == collect_row_counts(
        table(spark, rows)
    )
    slots_by_shard = defaultdict(list)
    for row in assigned_df.collect():
        assert row.size == len((row.text or "").encode()) + 8 and 0 <= row.shard < 4
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [None, 2])
def test_tree_built_from_empty_table_routes_all_rows_to_first_shard(spark, shards):
    tree = kd_sharding.build_tree(table(spark, []), ["doc_id"], shards=shards)
    assert tree.assign(table(spark, [])).isEmpty()
    assert collect_row_counts(tree.route(table(spark, EDGE_CASE_ROWS)), "shard") == {
        (0,): len(EDGE_CASE_ROWS)
    }
