"""Ranking and row numbering without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from flatlens.operators.joins import lookup_join
from flatlens.session import checkpoint_to_shared_dir


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit
    before the shuffle. A skewed group then shuffles only ``limit`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number rows from 1 within groups of any size. Keys must be non-null and ``order_by`` must have no ties.

    The rows are range-sorted across the cluster and checkpointed, which keeps each row's partition and
    position stable. A row's number is its offset within the partition plus its group's row count in
    earlier partitions, so only those counts go through a window.
    """
    sorted_rows = checkpoint_to_shared_dir(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_partition": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy(*keys, "_partition").agg(
        count("*").alias("size"), F.min("_position").alias("start")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_partition")
    ) - col("size")
    offsets = partition_stats.select(
        *keys, "_partition", (preceding_rows - col("start") + 1).alias("_shift")
    )
    with_offsets = lookup_join(
        sorted_rows, offsets, [*keys, "_partition"], spread_by=["_position"]
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )
