"""Descriptive market analytics queries that do not require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens.markets import RENT, SALE, Market
from flatlens.operators import (
    comparables,
    distributions,
    facets,
    features,
    history,
    reports,
    valuation,
)
from flatlens.sources.tables import DataFolder


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepare_served_listings(DataFolder(spark, data_dir).listings())


def _training(spark: SparkSession, data_dir: str, *markets: Market) -> DataFrame:
    return features.prepare_training_listings(
        DataFolder(spark, data_dir).listings(*markets)
    )


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listing count and mean price per district, ranked by descending price."""
    return reports.district_summary(DataFolder(spark, data_dir).listings())


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings that have a value for each key training feature."""
    return reports.completeness(DataFolder(spark, data_dir).listings())


def cheapest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cheapest 2+kk flats for sale with a lift and a balcony."""
    return reports.cheapest_matches(DataFolder(spark, data_dir).listings(SALE)).drop(
        "market"
    )


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a heat map of sale prices per square metre."""
    return distributions.heatmap_points(DataFolder(spark, data_dir).table(SALE))


def unit_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sale heat map into grid cells."""
    return distributions.unit_price_grid(DataFolder(spark, data_dir).table(SALE))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of sale prices and rents."""
    return distributions.price_histogram(DataFolder(spark, data_dir).listings())


def facet_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds of the dashboards' price and area sliders."""
    return facets.facet_ranges(
        features.filter_serving_population(DataFolder(spark, data_dir).listings())
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted values of each facet."""
    return facets.facet_values(_served(spark, data_dir))


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served listings that match each saved filter."""
    matches = facets.filter_listings(
        _served(spark, data_dir), DataFolder(spark, data_dir).saved_filters()
    )
    return matches.selectExpr(
        "filter_id", "hash_id", "market", "price", "usable_area AS area"
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the sale market by building condition and the rent market by furnishing."""
    return reports.category_breakdown(
        features.filter_serving_population(DataFolder(spark, data_dir).listings())
    )


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each district and neighbourhood."""
    return valuation.area_centroids(_served(spark, data_dir))


def unit_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's price or rent per square metre and its index relative to the market."""
    return distributions.unit_price_by_district(_served(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each served listing's five nearest neighbours with the same layout and estimate its price from them."""
    return comparables.comparable_listings(
        features.serving_features(DataFolder(spark, data_dir).listings())
    )


def price_heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each served listing a map colour, from green to red, by its price per square metre."""
    return distributions.price_heat_scale(_served(spark, data_dir)).select(
        "market",
        "hash_id",
        "latitude",
        "longitude",
        "unit_price",
        "heat",
        "red",
        "green",
        "blue",
        "alpha",
    )


def approx_heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served listing's heat value using a single-pass approximation of the 90th percentile."""
    scaled = distributions.price_heat_scale(_served(spark, data_dir), exact=False)
    return scaled.select("market", "hash_id", "unit_price", "low", "high", "heat")


def price_area_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and price of each training listing."""
    return distributions.price_area_points(
        features.filter_training_population(DataFolder(spark, data_dir).listings())
    )


def price_box_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the price for each room layout."""
    return distributions.price_box_stats(_training(spark, data_dir), ["disposition"])


def price_box_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the sale price for the top ten districts by listing count."""
    return distributions.price_box_top_districts(_training(spark, data_dir, SALE)).drop(
        "market"
    )


def rent_box_by_furnishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the rent for each furnishing level."""
    return distributions.price_box_by_furnishing(_training(spark, data_dir, RENT)).drop(
        "market"
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per district and for each market overall."""
    return distributions.approx_price_quartiles(_training(spark, data_dir))


def listing_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings first seen, last seen and active on each day."""
    return history.listing_volume_by_day(DataFolder(spark, data_dir).listings())


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's active listing count and the time on market of its withdrawn listings."""
    return history.time_on_market(DataFolder(spark, data_dir).listings())


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect asking price changes between observations of the same flat."""
    return history.price_changes(DataFolder(spark, data_dir).observations())


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each seller's inventory, active days, typical price and price cuts over all observations."""
    return history.seller_activity(DataFolder(spark, data_dir).observations())


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of listings and sellers per day and over a trailing seven-day window."""
    return history.approx_daily_reach(DataFolder(spark, data_dir).observations())
