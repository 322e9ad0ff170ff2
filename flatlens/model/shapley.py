"""Exact Shapley values for the predictions of a gradient-boosted tree model.

A feature outside the coalition is marginalized over both branches of its splits, weighted by training row counts.
A leaf's weight is then a product with one factor per feature on its path: an indicator that the listing satisfies the
feature's splits if it is in the coalition, and their cover ratio (fraction of training rows) if not. The Shapley value
of a product is an integral of a polynomial, which Gauss-Legendre quadrature computes exactly, and it depends only on
which features' splits the listing satisfies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from flatlens.functions.literals import constant_array
from flatlens.markets import FLAG_FEATURES, NUMERIC_FEATURES, Market, in_market
from flatlens.model.regressors import tree_input_names
from flatlens.session import new_work_dir

# Pickle this module by value so that the library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _PathStep:
    """A branch on a root-to-leaf path: the split on an input ``column`` of a ``feature``, and its ``share`` of rows."""

    feature: int
    column: int
    threshold: float
    goes_left: bool
    share: float


_Leaf = tuple[float, tuple[_PathStep, ...]]


def price_drivers(
    inputs: DataFrame, pipeline: PipelineModel, market: Market
) -> DataFrame:
    """Compute each feature's ``contribution`` to the ``prediction`` of ln(1 + price) for the market's listings.

    A listing's contributions and the ``base_value`` add up to its prediction. All one-hot indicators of a categorical
    feature are treated as a single feature.
    """
    spark = inputs.sparkSession
    model = pipeline.stages[-1]
    features = [*NUMERIC_FEATURES, *market.categoricals, *FLAG_FEATURES]
    nodes = _load_tree_nodes(spark, model)
    input_names = tree_input_names(pipeline)
    split_indices = sorted(
        {node.split.featureIndex for node in nodes.values() if node.leftChild >= 0}
    ) or [0]
    feature_ids = [
        next(
            i
            for i, name in enumerate(features)
            if f"{input_names[index]}_".startswith(f"{name}_")
        )
        for index in split_indices
    ]
    leaves = list(
        _iter_leaves(
            nodes,
            model.treeWeights,
            dict(zip(split_indices, zip(feature_ids, range(len(split_indices))))),
        )
    )
    base_value = sum(
        value * np.prod([step.share for step in path]) for value, path in leaves
    )

    @arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(len(vectors), -1).T
        )
        values = _shapley_values(columns, leaves, len(features)).T
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * len(features), values.ravel()
        )

    slicer = VectorSlicer(
        inputCol=model.getFeaturesCol(), outputCol="tested", indices=split_indices
    )
    explained = slicer.transform(
        pipeline.transform(inputs.filter(in_market(market)))
    ).select(
        "market",
        "hash_id",
        "prediction",
        posexplode(compute_contributions(vector_to_array(col("tested")))).alias(
            "position", "contribution"
        ),
    )
    feature_col = constant_array(features, "string")[col("position")].alias("feature")
    base_value_col = lit(float(base_value)).alias("base_value")
    return explained.select(
        "market", "hash_id", feature_col, "prediction", base_value_col, "contribution"
    )


def _load_tree_nodes(
    spark: SparkSession, model: GBTRegressionModel
) -> dict[tuple[int, int], Row]:
    """Load the model's nodes, keyed by tree id and node id. MLlib exposes them only in the saved model data."""
    path = new_work_dir(spark, "trees")
    model.save(path)
    return {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }


def _iter_leaves(
    nodes: Mapping[tuple[int, int], Row],
    tree_weights: Sequence[float],
    inputs_by_index: Mapping[int, tuple[int, int]],
) -> Iterator[_Leaf]:
    """Yield each leaf's weighted value and path.

    ``inputs_by_index`` maps each vector index used in a split to its feature and column.
    """
    stack = [(tree_id, nodes[tree_id, 0], ()) for tree_id in range(len(tree_weights))]
    while stack:
        tree_id, node, path = stack.pop()
        if node.leftChild < 0:
            yield tree_weights[tree_id] * node.prediction, path
            continue
        split = (
            *inputs_by_index[node.split.featureIndex],
            node.split.leftCategoriesOrThreshold[0],
        )
        for child in (nodes[tree_id, node.leftChild], nodes[tree_id, node.rightChild]):
            step = _PathStep(
                *split,
                goes_left=child.id == node.leftChild,
                share=child.rawCount / node.rawCount,
            )
            stack.append((tree_id, child, (*path, step)))


def _shapley_values(
    columns: np.ndarray, leaves: Sequence[_Leaf], num_features: int
) -> np.ndarray:
    """Compute the Shapley values as a matrix with one row per feature and one column per listing."""
    values = np.zeros((num_features, columns.shape[1]))
    for leaf_value, path in leaves:
        path_features = sorted({step.feature for step in path})
        cover_ratios = np.ones(len(path_features))
        mismatch_masks = np.zeros(columns.shape[1], np.int64)
        for step in path:
            index = path_features.index(step.feature)
            cover_ratios[index] *= step.share
            mismatch_masks |= (
                (columns[step.column] <= step.threshold) != step.goes_left
            ) * (1 << index)
        if path_features:
            values[path_features] += (
                leaf_value * _leaf_shapley_table(cover_ratios)
            ).take(mismatch_masks, axis=1)
    return values


def _leaf_shapley_table(cover_ratios: np.ndarray) -> np.ndarray:
    """Compute each path feature's Shapley value of a leaf's weight, for every bitmask of features that fail a split."""
    num_features = len(cover_ratios)
    matches_path = 1 - (
        np.arange(1 << num_features) >> np.arange(num_features)[:, None] & 1
    )
    points, weights = np.polynomial.legendre.leggauss((num_features + 1) // 2)
    deltas = matches_path - cover_ratios[:, None]
    factors = cover_ratios[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    return deltas * ((factors.prod(axis=0) / factors) @ weights) / 2
