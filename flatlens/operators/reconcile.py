"""Reconciliation of source tables with their replicas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from flatlens.frames import union_all
from flatlens.functions.literals import constant_array
from flatlens.markets import Market


def preview_table(df: DataFrame, market: Market, num_rows: int = 3) -> DataFrame:
    """Return the listings with the smallest ids, each with the table's row count and column names."""
    return (
        df.orderBy("hash_id")
        .limit(num_rows)
        .select(
            lit(market.table).alias("table_name"),
            "hash_id",
            "title",
            col(market.price_column).alias("price"),
            "district",
            lit(df.count()).cast("bigint").alias("table_rows"),
            constant_array(df.columns, "string").alias("column_names"),
        )
    )


def audit_copy(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and the replica's counts of null, missing, extra, duplicate and stale ids.

    Uses a union and an aggregation instead of a join, so a replica skewed toward one duplicate id or null ids
    is partially aggregated before the shuffle.
    """
    combined_df = source_df.selectExpr(
        "hash_id", "updated_at AS source_time", "1 AS in_source"
    ).unionByName(
        replica_df.selectExpr("hash_id", "updated_at AS copy_time", "1 AS in_copy"),
        allowMissingColumns=True,
    )
    per_listing_df = combined_df.groupBy("hash_id").agg(
        count("in_source").alias("in_source"),
        count("in_copy").alias("in_copy"),
        (F.max("copy_time") >= F.max("source_time")).alias("fresh"),
    )
    return per_listing_df.selectExpr(
        "sum(in_source) AS source_rows",
        "sum(in_copy) AS copy_rows",
        "sum(in_copy) FILTER (WHERE hash_id IS NULL) AS null_id_rows",
        "count(hash_id) FILTER (WHERE in_copy = 0) AS missing_ids",
        "count(hash_id) FILTER (WHERE in_source = 0) AS extra_ids",
        "count(hash_id) FILTER (WHERE in_copy > 1) AS repeated_ids",
        "count(hash_id) FILTER (WHERE in_source > 0 AND in_copy > 0 AND fresh IS NOT TRUE) AS stale_ids",
    ).fillna(0)


def reconcile(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Run :func:`audit_copy` on each named (source, replica) pair and flag whether row counts match, per table and overall."""
    audits_df = union_all(
        audit_copy(*pair).withColumn("table_name", lit(name))
        for name, pair in pairs.items()
    )
    flagged_df = audits_df.withColumn(
        "counts_match", col("source_rows") == col("copy_rows")
    )
    summary_df = flagged_df.agg(
        collect_list(struct("*")).alias("tables"),
        bool_and("counts_match").alias("all_match"),
    )
    return summary_df.select(inline("tables"), "all_match").select(
        "table_name",
        "source_rows",
        "copy_rows",
        "counts_match",
        "all_match",
        "null_id_rows",
        "missing_ids",
        "extra_ids",
        "repeated_ids",
        "stale_ids",
    )
