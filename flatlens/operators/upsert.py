"""Merge listing observations into one row per listing.

Each merge input row has the columns of a market's table plus two arrival columns, which break timestamp ties.
The merged row keeps the arrival values of the observations it was built from. This makes the merge associative,
commutative and idempotent: batches can be reordered, split or replayed without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by, struct
from pyspark.sql.types import StructField, StructType

from flatlens import schemas
from flatlens.markets import Market

# Columns updated from a listing's latest observation. All others keep their first observed values.
REFRESHED_COLUMNS = (
    "updated_at",
    "price",
    "price_per_m2",
    "price_note",
    "title",
    "description",
    "usable_area",
    "district",
    "address_full",
    "latitude",
    "longitude",
    "floor",
    "building_condition",
    "energy_class",
    "photo_count",
    "tags",
)

ARRIVAL_COLUMNS = ("first_arrival", "last_arrival")
# Re-ingesting a summary with a newer detail record produces a different row. The last two fields make it sort later.
ARRIVAL_SCHEMA = schemas.build_schema(
    record=schemas.LONG, slot=schemas.INT, detail_time=schemas.TIME, detail=schemas.LONG
)


def merge_input_schema(market: Market) -> StructType:
    return StructType(
        [
            *schemas.table_schema(market),
            *(StructField(name, ARRIVAL_SCHEMA) for name in ARRIVAL_COLUMNS),
        ]
    )


def add_arrival_columns(df: DataFrame, *fields: Column) -> DataFrame:
    """Set ``updated_at`` to ``scraped_at`` and both arrival columns to ``fields``, null-padded to :data:`ARRIVAL_SCHEMA`."""
    arrival = struct(*fields, *[lit(None)] * (len(ARRIVAL_SCHEMA) - len(fields))).cast(
        ARRIVAL_SCHEMA
    )
    return df.withColumns(
        {"updated_at": col("scraped_at"), **dict.fromkeys(ARRIVAL_COLUMNS, arrival)}
    )


def table_to_merge_input(table_df: DataFrame) -> DataFrame:
    """Add null arrival columns to a table. Nulls sort first, so these rows count as earliest when timestamps tie."""
    return table_df.withColumns(
        dict.fromkeys(ARRIVAL_COLUMNS, lit(None).cast(ARRIVAL_SCHEMA))
    )


def observations_to_merge_input(observations_df: DataFrame) -> DataFrame:
    return add_arrival_columns(observations_df, col("observation_id")).drop(
        "observation_id", "run_id"
    )


def merge_observations(
    observations_df: DataFrame, market: Market, *extra_keys: str
) -> DataFrame:
    """Merge observations into one row per listing and ``extra_keys``.

    Refreshed columns come from the latest observation and the rest from the earliest. Values are copied as is,
    including nulls. This is a single aggregation with a map-side combine, so even a heavily skewed listing
    shuffles only one row per input partition.
    """
    names = schemas.stored_column_names(market)
    refreshed_cols = [
        names[name] for name in REFRESHED_COLUMNS + market.extra_refreshed
    ]
    immutable_cols = [
        name
        for name in names.values()
        if name not in refreshed_cols and name != "hash_id"
    ]
    merged_df = observations_df.groupBy("hash_id", *extra_keys).agg(
        min_by(
            struct(*immutable_cols, "first_arrival"),
            struct("scraped_at", "first_arrival"),
        ).alias("earliest"),
        max_by(
            struct(*refreshed_cols, "last_arrival"),
            struct("updated_at", "last_arrival"),
        ).alias("latest"),
    )
    return merged_df.select(
        "hash_id", *extra_keys, "earliest.*", "latest.*"
    ).selectExpr(*names.values(), *ARRIVAL_COLUMNS, *extra_keys)


def upsert_listings(
    target_df: DataFrame, observations_df: DataFrame, market: Market
) -> DataFrame:
    """Return ``target_df`` with ``observations_df`` upserted: new listings inserted, existing ones updated, none deleted."""
    merge_input_df = table_to_merge_input(target_df).unionByName(
        observations_to_merge_input(observations_df)
    )
    return merge_observations(merge_input_df, market).drop(*ARRIVAL_COLUMNS)


def count_run_changes(target_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Count each crawl run's inserted, refreshed and outdated listings relative to ``target_df``.

    Observations are first aggregated to one row per listing and run, so later steps process at most as many
    rows per listing as there are runs.
    """
    deduplicated_df = observations_df.select(
        "observation_id", "run_id", "hash_id", "scraped_at"
    ).distinct()
    per_run_df = deduplicated_df.groupBy("hash_id", "run_id").agg(
        count("*").alias("observations"),
        F.min(struct("scraped_at", "observation_id")).alias("first_sighting"),
        F.max("scraped_at").alias("last_seen"),
    )
    first_runs_df = per_run_df.groupBy("hash_id").agg(
        min_by("run_id", "first_sighting").alias("first_run")
    )
    listings_df = first_runs_df.join(
        target_df.select("hash_id", "updated_at"), "hash_id", "left"
    )

    target_updated_at = col("updated_at")
    inserted_count = count_if(
        target_updated_at.isNull() & (col("run_id") == col("first_run"))
    )
    outdated_count = count_if(target_updated_at > col("last_seen"))
    return (
        per_run_df.join(listings_df, "hash_id")
        .groupBy("run_id")
        .agg(
            F.min("first_sighting.scraped_at").alias("started_at"),
            F.max("last_seen").alias("ended_at"),
            F.sum("observations").alias("observations"),
            count("*").alias("listings"),
            inserted_count.alias("inserted"),
            (count("*") - inserted_count - outdated_count).alias("refreshed"),
            outdated_count.alias("outdated"),
        )
    )
