"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens.markets import SALE
from flatlens.plans.workspace import new_warehouse
from flatlens.session import new_work_dir
from flatlens.sources.tables import DataFolder, LandingZone, read_markets
from flatlens.streaming import crawl, listings, requests, scores, summaries

LIVE_CRAWL_COLUMNS = (
    "market",
    "hash_id",
    "scraped_at",
    "updated_at",
    "price",
    "title",
    "description",
    "usable_area",
    "district",
    "floor",
    "building_type",
    "building_condition",
    "lift",
    "furnished",
    "telco",
    "photo_count",
    "seller_type",
    "seller_id",
)


def scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled ingest once and return the main columns of both listing tables."""
    warehouse = new_warehouse(spark, data_dir)
    if failures := listings.scheduled_ingest(
        LandingZone(spark, data_dir), warehouse, runs=1
    ):
        raise failures[0]
    return read_markets(spark, warehouse.table_paths()).select(
        "market",
        "hash_id",
        "scraped_at",
        "updated_at",
        "price",
        "title",
        "disposition",
        "usable_area",
        "district",
        "floor",
        "lift",
        "furnished",
        "photo_count",
        "seller_id",
        "tags",
    )


def live_crawl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the separate page and detail streams and return the main columns of both listing tables."""
    warehouse = new_warehouse(spark, data_dir)
    crawl.ingest_live_crawl(LandingZone(spark, data_dir), warehouse)
    return read_markets(spark, warehouse.table_paths()).select(*LIVE_CRAWL_COLUMNS)


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of parsed observations into the sale table and return the table."""
    observations_path = DataFolder(spark, data_dir).path("flat_observations")
    return listings.merge_new_observations(
        observations_path, new_warehouse(spark, data_dir), SALE
    )


def stream_refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sale listing scores from the stream of parsed observations and return them."""
    folder = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    return scores.refresh_scores(
        folder.path("flat_observations"), warehouse, folder.model_path(), SALE
    )


def stream_value_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valuation for each request in the stream."""
    folder = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "answers")
    requests_path = folder.path("valuation_requests")
    return requests.answer_new_requests(
        spark, requests_path, folder.table_paths(), folder.model_path(), output_dir
    )


def stream_district_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of parsed observations into counts and asking price statistics per day and district."""
    observations_path = DataFolder(spark, data_dir).path("flat_observations")
    return summaries.update_district_daily(
        spark, observations_path, new_work_dir(spark, "district-daily"), SALE
    )
