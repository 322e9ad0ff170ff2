"""Exact and approximate quantiles per group.

Spark's ``percentile`` collects every distinct value of a group in one task. That works for low-cardinality columns
such as floors or round prices, but not for the unit prices of a whole market. However, a quantile depends only on
the values at two adjacent ranks. Once these are known to lie in a narrow interval (a *bracket*), every value outside
it can be clamped to its bounds, which reduces cardinality without changing the quantile. Brackets are found with
distributed histograms. Every step reads a checkpoint of the distinct values and their counts, so the source is
scanned only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lit,
    max_by,
    percentile,
    percentile_approx,
    sort_array,
    struct,
    when,
    width_bucket,
)

from flatlens.functions.literals import constant_array
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.session import Threshold, checkpoint_to_shared_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate limit on the distinct values that one task holds per quantile.
MAX_EXACT_VALUES = Threshold("spark.flatlens.maxExactValues", 250_000)
HISTOGRAM_CELLS = 20_000

# The relative rank error of an approximate quantile is at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    *aggregates: Column,
    exact: bool = True,
) -> DataFrame:
    """Return one row per group with any extra ``aggregates`` and one double column per entry of ``levels``.

    Nulls are ignored. Exact quantiles are interpolated linearly at position ``p(n - 1)``. Approximate quantiles
    need no checkpoint and shuffle only a sketch for each group.
    """
    values_df = df.withColumn("_value", col(column).cast("double"))
    if not exact:
        percentiles = percentile_approx(
            "_value", [float(level) for level in levels.values()], SKETCH_ACCURACY
        )
        return values_df.groupBy(*keys).agg(
            *aggregates, *(percentiles[i].alias(name) for i, name in enumerate(levels))
        )

    # Pre-aggregate to spread skewed groups across the cluster. A second grouping set computes the aggregates in the same pass.
    value_keys = [*keys, "_value"]
    if not aggregates:
        return quantiles_from_counts(
            checkpoint_to_shared_dir(values_df.groupBy(*value_keys).count()),
            keys,
            "_value",
            levels,
        )
    counts_df = values_df.groupingSets([value_keys, keys], *value_keys).agg(
        count("*").alias("count"),
        grouping("_value").alias("_is_whole_group"),
        *aggregates,
    )
    passthrough_aggs = [
        max_by(name, "_is_whole_group").alias(name)
        for name in counts_df.columns[-len(aggregates) :]
    ]
    return quantiles_from_counts(
        checkpoint_to_shared_dir(counts_df), keys, "_value", levels, *passthrough_aggs
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact :func:`quantiles` from a materialized DataFrame of each group's distinct values and their ``count``."""
    probabilities = [float(level) for level in levels.values()]
    max_values = MAX_EXACT_VALUES.for_session_of(counts_df)
    values_df = counts_df.withColumn("_value", col(column).cast("double"))
    if counts_df.count() > max_values:
        reduced_df = _reduce_cardinality(
            values_df, keys, sorted(set(probabilities)), max_values
        )
        values_df = reduced_df.groupBy(
            *counts_df.drop(column, "count").columns, "_value"
        ).agg(F.sum("count").alias("count"))
    # The values are already distinct, so partial aggregation before the shuffle would only add overhead.
    percentiles = percentile("_value", probabilities, col("count"))
    grouped = values_df.repartition(*keys).groupBy(*keys)
    return grouped.agg(
        *aggregates, *(percentiles[i].alias(name) for i, name in enumerate(levels))
    )


def _reduce_cardinality(
    df: DataFrame, keys: Sequence[str], levels: Sequence[float], max_values: int
) -> DataFrame:
    """Clamp ``_value`` so that no group has far more than ``max_values`` distinct values, preserving its quantiles."""
    value = col("_value")
    finite_value = when(F.abs(value) < float("inf"), value)
    group_stats_df = df.groupBy(*keys).agg(
        count(value).alias("size"),
        F.min(finite_value).alias("low"),
        F.max(finite_value).alias("high"),
    )
    oversized_df = checkpoint_to_shared_dir(
        group_stats_df.filter(col("size") > max_values).select(
            struct(*keys).alias("_group"), "size", "low", "high"
        )
    )
    if oversized_df.isEmpty():
        return df

    keyed_df = df.withColumn("_group", struct(*keys))
    values_df = keyed_df.select("_group", "_value", "count").dropna(subset="_value")
    brackets_df = oversized_df.withColumn(
        "level", explode(constant_array(levels, "double"))
    )
    while True:
        brackets_df = checkpoint_to_shared_dir(_narrow_brackets(values_df, brackets_df))
        if brackets_df.filter(col("size") > max_values).isEmpty():
            break
    sorted_brackets = sort_array(collect_list(struct("level", "low", "high"))).alias(
        "_brackets"
    )
    bracketed_df = keyed_df.join(
        broadcast_or_shuffle(brackets_df.groupBy("_group").agg(sorted_brackets)),
        "_group",
        "left",
    )
    return bracketed_df.withColumn(
        "_value", _snap_to_brackets(value, len(levels))
    ).drop("_group", "_brackets")


def _narrow_brackets(values_df: DataFrame, brackets_df: DataFrame) -> DataFrame:
    """Build an equal-width histogram of each bracket and narrow the bracket to the bucket holding its quantile's ranks.

    The new ``size`` is the number of distinct values left in the bracket, or 0 once the values at both ranks are known.
    """
    value = col("_value")
    bucket = (
        when(value < col("low"), 0)
        .when(value > col("high"), HISTOGRAM_CELLS + 2)
        .otherwise(
            coalesce(width_bucket(value, "low", "high", HISTOGRAM_CELLS), lit(1))
        )
    )
    histogram_df = (
        values_df.join(broadcast_or_shuffle(brackets_df), "_group")
        .groupBy("_group", "level", bucket.alias("cell"))
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    histogram_window = Window.partitionBy("_group", "level")
    ranked_df = histogram_df.withColumns(
        {
            "position": col("level") * (F.sum("rows").over(histogram_window) - 1),
            "first_rank": F.sum("rows").over(histogram_window.orderBy("cell"))
            - col("rows"),
            "last_rank": F.sum("rows").over(histogram_window.orderBy("cell")) - 1,
        }
    )
    # If the two ranks fall in different buckets, they are the maximum of the lower one and the minimum of the upper one.
    bounds_df = ranked_df.filter(
        "first_rank <= ceil(position) AND last_rank >= floor(position)"
    ).selectExpr(
        "_group",
        "level",
        "size",
        "IF(last_rank = floor(position), greatest, least) AS low",
        "IF(first_rank = ceil(position), least, greatest) AS high",
    )
    return bounds_df.groupBy("_group", "level").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum(when(col("low") < col("high"), col("size")).otherwise(0)).alias("size"),
    )


def _snap_to_brackets(value: Column, num_brackets: int) -> Column:
    """Clamp a value outside all brackets up to the next bracket, or down to the last. No-op for rows without brackets."""
    brackets = [col("_brackets")[i] for i in range(num_brackets)]
    snapped = when(value > brackets[-1]["high"], brackets[-1]["high"])
    for bracket in brackets:
        snapped = snapped.when(value < bracket["low"], bracket["low"]).when(
            value <= bracket["high"], value
        )
    return snapped.otherwise(value)
