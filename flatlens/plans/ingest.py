"""Ingest queries over landed result pages, listing details and observations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flatlens.jobs import ingest as jobs
from flatlens.markets import RENT, SALE, Market, in_market
from flatlens.operators import attributes, crawl_audit, normalize, payloads, upsert
from flatlens.plans.workspace import new_warehouse
from flatlens.session import new_work_dir
from flatlens.sources.tables import DataFolder, LandingZone

_SUMMARY_ID_COLUMNS = ("fetch_id", "slot", "market", "hash_id")
_DETAIL_ID_COLUMNS = ("fetch_id", "market", "hash_id")


def ingest_sale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and upsert all landed sale pages, and return the updated sale table."""
    return _ingest(spark, data_dir, SALE)


def ingest_rental_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and upsert all landed rent pages, and return the updated rent table."""
    return _ingest(spark, data_dir, RENT)


def _ingest(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    warehouse = new_warehouse(spark, data_dir)
    jobs.ingest(LandingZone(spark, data_dir), warehouse, [market])
    return warehouse.table(market).rows()


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise valid sale summaries to the sale table schema, without merging them."""
    return _normalize(spark, data_dir, SALE)


def normalize_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise valid rent summaries to the rent table schema, without merging them."""
    return _normalize(spark, data_dir, RENT)


def _normalize(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    landing = LandingZone(spark, data_dir)
    pages = landing.pages().filter(in_market(market))
    details = landing.details().filter(in_market(market))
    return normalize.select_saved_rows(
        normalize.normalize(pages, details, landing.code_labels()), market
    )


def read_summaries(spark: SparkSession, data_dir: str, max_pages: int = 0) -> DataFrame:
    """Parse the landed result pages into one typed row per listing summary."""
    return payloads.read_summaries(
        LandingZone(spark, data_dir).pages(), max_pages
    ).drop("floor_text", "summary")


def read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parseable detail and the number of fetch attempts per listing and run."""
    return payloads.read_details(LandingZone(spark, data_dir).details())


def _priced_pairs(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    landing = LandingZone(spark, data_dir)
    pages = landing.pages()
    details = payloads.parse_details(landing.details())
    if labels:
        details = attributes.pivot_attributes(details, labels)
    return payloads.attach_details(
        payloads.filter_priced(payloads.read_summaries(pages)), details
    )


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each priced summary to its detail from the same crawl run."""
    joined = _priced_pairs(spark, data_dir)
    return joined.select(
        "fetch_id",
        "slot",
        "market",
        "run_id",
        "hash_id",
        "price",
        "detail_fetch_id",
        "detail_price",
    )


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the title, description, layout, URL, scrape time and tags of each priced summary."""
    resolved = normalize.resolve_identity(
        _priced_pairs(spark, data_dir), LandingZone(spark, data_dir).code_labels()
    )
    return resolved.select(
        *_SUMMARY_ID_COLUMNS,
        "title",
        "description",
        "disposition",
        "listing_url",
        "scraped_at",
        "is_new_listing",
        "tags",
    )


def resolve_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the address, district and coordinates of each priced summary."""
    resolved = normalize.resolve_location(_priced_pairs(spark, data_dir))
    return resolved.select(
        *_SUMMARY_ID_COLUMNS,
        "address_full",
        "district",
        "prague_district_num",
        "latitude",
        "longitude",
    )


def resolve_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the price, areas, unit price and price note of each priced summary."""
    resolved = normalize.resolve_price_area(
        _priced_pairs(spark, data_dir, normalize.PRICE_AREA_LABELS)
    )
    return resolved.selectExpr(
        *_SUMMARY_ID_COLUMNS,
        "price",
        "usable_area",
        "floor_area",
        "land_area",
        "price_per_m2 AS unit_price",
        "price_note",
    )


def integer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the floor, floor count, and construction and reconstruction years of each priced summary."""
    resolved = normalize.extract_integer_attributes(
        _priced_pairs(spark, data_dir, normalize.INTEGER_LABELS)
    )
    return resolved.select(
        *_SUMMARY_ID_COLUMNS,
        "floor",
        "floors_total",
        "year_built",
        "year_reconstructed",
    )


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_details(LandingZone(spark, data_dir).details())


def scalar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text attributes from each parseable detail."""
    extracted = attributes.extract_text_attributes(_details(spark, data_dir))
    return payloads.deduplicate_fetches(
        extracted.select(*_DETAIL_ID_COLUMNS, *attributes.TEXT_LABELS)
    )


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight boolean amenity flags from each parseable detail; null means not stated."""
    extracted = attributes.extract_amenity_flags(_details(spark, data_dir))
    return payloads.deduplicate_fetches(
        extracted.select(*_DETAIL_ID_COLUMNS, *attributes.FLAG_LABELS)
    )


def list_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the equipment and telecom lists from each parseable detail."""
    extracted = attributes.extract_list_attributes(_details(spark, data_dir))
    return payloads.deduplicate_fetches(
        extracted.select(*_DETAIL_ID_COLUMNS, *attributes.LIST_LABELS)
    )


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the building type, condition, ownership and furnishing codes of each parseable detail to labels."""
    decoded = attributes.decode_categories(
        _details(spark, data_dir), LandingZone(spark, data_dir).code_labels()
    )
    return payloads.deduplicate_fetches(
        decoded.select(*_DETAIL_ID_COLUMNS, *attributes.CODED_LABELS)
    )


def media_and_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the photo and seller fields from each parseable detail."""
    extracted = attributes.extract_media_seller(_details(spark, data_dir))
    return payloads.deduplicate_fetches(
        extracted.select(
            *_DETAIL_ID_COLUMNS,
            "photo_count",
            "main_photo_url",
            "seller_id",
            "seller_name",
            "seller_type",
        )
    )


def quarantine_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the summaries that fail validation and return them with their rejection reason."""
    _, quarantine = jobs.quarantine_summaries(
        LandingZone(spark, data_dir), new_warehouse(spark, data_dir)
    )
    return quarantine.drop("summary_json", "detail_fetch_id")


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, failed and saved summaries per crawl run."""
    pages = LandingZone(spark, data_dir).pages()
    outcomes = normalize.classify_summaries(
        payloads.read_summaries(pages), _details(spark, data_dir)
    )
    return crawl_audit.ingest_report(pages, outcomes)


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored column's non-null rate per crawl run, to detect columns that stop being populated."""
    landing = LandingZone(spark, data_dir)
    return crawl_audit.column_fill_rates(
        normalize.normalize(landing.pages(), landing.details(), landing.code_labels())
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and fetched page counts per crawl run."""
    return crawl_audit.page_coverage(LandingZone(spark, data_dir).pages())


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the backlog of missing pages and details to refetch for each crawl run."""
    return jobs.write_refetch_backlog(
        LandingZone(spark, data_dir), new_work_dir(spark, "refetch-backlog")
    )


def attribute_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each attribute label by value type."""
    return crawl_audit.attribute_label_profile(LandingZone(spark, data_dir).details())


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of parsed observations and return the updated sale table."""
    backlog_path = DataFolder(spark, data_dir).path("flat_observations")
    return jobs.merge_observations(backlog_path, new_warehouse(spark, data_dir), SALE)


def upsert_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and stale listings for each run in the backlog."""
    folder = DataFolder(spark, data_dir)
    return upsert.count_run_changes(folder.table(SALE), folder.observations())
