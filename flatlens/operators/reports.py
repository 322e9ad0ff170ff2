"""Market reports: summaries of stored listings and dashboard panels built from scored listings.

Window functions for ranks and shares run only over aggregated rows, one per district or category.
Listing-level and seller-level rankings use the operators in ``ordering``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    trunc,
    when,
)

from flatlens import schemas
from flatlens.frames import single_row, union_all
from flatlens.functions import display
from flatlens.functions.numbers import whole_mean
from flatlens.markets import MARKETS, RENT, UNKNOWN, Market, by_market, in_market
from flatlens.operators.facets import filter_listings
from flatlens.operators.features import has_valid_price
from flatlens.operators.joins import broadcast_join_on_market
from flatlens.operators.ordering import number_rows, top_per_group
from flatlens.operators.quantiles import quantiles

KEY_FEATURES = {
    "has_price": "price",
    "has_area": "usable_area",
    "has_floor": "floor",
    "has_btype": "building_type",
    "has_energy": "energy_class",
    "has_geo": "latitude",
}

# Deltas are rounded to this many decimals for ranking, so that floating-point noise can't change the order.
_DELTA_DECIMALS = 9


def _listing_count() -> Column:
    return F.count("*").alias("listings")


def _underpriced_count() -> Column:
    return count_if(col("delta") < 0).alias("underpriced")


def _mean_in_report_units(column: str) -> Column:
    """Return the mean in millions for the sale market and in thousands for rentals."""
    return avg(column) / by_market(lambda market: market.report_unit)


def district_summary(df: DataFrame) -> DataFrame:
    """Return the listing count, mean price in whole crowns and descending price rank per district, including null."""
    districts_df = df.groupBy("market", "district").agg(
        _listing_count(), whole_mean(col("price")).alias("mean_price")
    )
    price_desc_window = Window.partitionBy("market").orderBy(
        desc_nulls_first("mean_price"), "district"
    )
    return districts_df.withColumn("price_rank", row_number().over(price_desc_window))


def completeness(
    df: DataFrame,
    columns: Mapping[str, str] = KEY_FEATURES,
    markets: Sequence[Market] = MARKETS,
) -> DataFrame:
    """One row per market, even an empty one, with the number of listings that have each of ``columns``."""
    counts = [
        F.count("*").alias("total"),
        *(F.count(column).alias(name) for name, column in columns.items()),
    ]
    return union_all(
        df.filter(in_market(market)).agg(lit(market.name).alias("market"), *counts)
        for market in markets
    )


def cheapest_matches(
    df: DataFrame,
    disposition: str = "2+kk",
    amenities: Sequence[str] = ("lift", "balcony"),
    count: int = 20,
) -> DataFrame:
    """Return each market's ``count`` cheapest listings matching the stored layout and all amenities, null prices last."""
    matches_df = df.filter(col("disposition") == disposition)
    for amenity in amenities:
        matches_df = matches_df.filter(col(amenity))
    return top_per_group(
        matches_df,
        ["market"],
        [asc_nulls_last("price"), "hash_id"],
        count,
        "price_rank",
    ).select(
        "market",
        "price_rank",
        "hash_id",
        "title",
        "price",
        "usable_area",
        "district",
        "listing_url",
    )


def category_breakdown(serving_df: DataFrame) -> DataFrame:
    """Return the share of each building condition among flats for sale, and of each furnishing level among rentals."""
    category = when(in_market(RENT), coalesce("furnished", lit(UNKNOWN))).otherwise(
        col("building_condition")
    )
    counts_df = (
        serving_df.groupBy("market", category.alias("category"))
        .agg(_listing_count())
        .dropna(subset="category")
    )
    market_window = Window.partitionBy("market")
    return counts_df.withColumns(
        {
            "share": col("listings") / F.sum("listings").over(market_window),
            "category_rank": row_number().over(
                market_window.orderBy(desc("listings"), "category")
            ),
        }
    )


def _kpis_by_group(groups_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute the four KPIs for every row of ``groups_df``, including groups with no listings."""
    kpis_df = scored_df.groupBy(*groups_df.columns).agg(
        _listing_count(),
        avg("usable_area").alias("mean_area"),
        _mean_in_report_units("price").alias("mean_price"),
        _mean_in_report_units("predicted_price").alias("mean_predicted"),
    )
    return groups_df.join(kpis_df, groups_df.columns, "left").fillna({"listings": 0})


def market_kpis(scored_df: DataFrame, market: Market) -> DataFrame:
    """Return one row with the count, mean area, mean price and mean prediction of the market's scored listings."""
    group_df = single_row(
        scored_df.sparkSession,
        {"market": market.name},
        schemas.build_schema(market=schemas.TEXT),
    )
    return _kpis_by_group(group_df, scored_df)


def filter_kpis(scored_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute the KPIs of the listings that match each filter."""
    return _kpis_by_group(
        filters_df.select("filter_id", "market"), filter_listings(scored_df, filters_df)
    )


def asking_vs_predicted(scored_df: DataFrame, *extra_counts: Column) -> DataFrame:
    """Return the listing count, any ``extra_counts``, and the mean asking and predicted price per non-null district."""
    return (
        scored_df.filter(isnotnull("district"))
        .groupBy("market", "district")
        .agg(
            _listing_count(),
            *extra_counts,
            _mean_in_report_units("price").alias("mean_asking"),
            _mean_in_report_units("predicted_price").alias("mean_predicted"),
        )
    )


def district_changes(
    scored_df: DataFrame, known_df: DataFrame, since: Column
) -> DataFrame:
    """Extend :func:`asking_vs_predicted` with counts of new and underpriced listings.

    A listing is new if it was first seen at or after ``since`` and is not in ``known_df``.
    """
    joined_df = scored_df.join(
        known_df.select("market", "hash_id", lit(True).alias("known")),
        ["market", "hash_id"],
        "left",
    )
    flagged_df = joined_df.withColumn(
        "is_new", isnull("known") & (col("scraped_at") >= since)
    )
    return asking_vs_predicted(
        flagged_df, count_if("is_new").alias("new_listings"), _underpriced_count()
    )


def listing_table(scored_df: DataFrame, market: Market) -> DataFrame:
    """Build the dashboard table for one market, with rows numbered by ``updated_at`` descending."""
    detail_cols = (
        "disposition",
        "district",
        "building_type",
        "floor",
        "building_condition",
        market.highlighted_column,
    )
    extra_cols = ("predicted_price", "delta_label", "lift")
    display_df = scored_df.select(
        "market",
        "updated_at",
        "hash_id",
        "title",
        "price",
        "usable_area",
        *detail_cols,
        *extra_cols,
    )
    return number_rows(
        display_df.filter(in_market(market)),
        ["market"],
        [desc("updated_at"), "hash_id"],
        "row_no",
    ).select(
        "row_no",
        "hash_id",
        "title",
        "price",
        display.price_text(col("price")).alias("price_text"),
        "usable_area",
        display.area_text(col("usable_area")).alias("area_text"),
        *detail_cols,
        *extra_cols,
        display.format_amount(col("predicted_price"), market.price_unit).alias(
            "predicted_text"
        ),
    )


def best_deals(scored_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most underpriced listings per non-null district, excluding placeholder prices."""
    candidates_df = scored_df.filter(
        (col("delta") < 0) & isnotnull("district") & has_valid_price()
    )
    sort_keys = [F.round("delta", _DELTA_DECIMALS), "hash_id"]
    return top_per_group(
        candidates_df, ["market", "district"], sort_keys, count, "deal_rank"
    ).select(
        "market",
        "district",
        "deal_rank",
        "hash_id",
        "title",
        "listing_url",
        "price",
        "predicted_price",
        "delta",
    )


def _price_ratios(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``ratio`` of asking to predicted price for listings with a valid price."""
    valid_df = scored_df.filter(isnotnull("delta") & has_valid_price())
    return valid_df.select(
        "market", *keys, "delta", expr("price / predicted_price").alias("ratio")
    )


def seller_pricing(scored_df: DataFrame) -> DataFrame:
    """Return each seller's listing count, underpriced count, median asking-to-predicted ratio and market share."""
    ratios_df = _price_ratios(scored_df.filter(isnotnull("seller_id")), "seller_id")
    stats_df = quantiles(
        ratios_df,
        ["market", "seller_id"],
        "ratio",
        {"median_ratio": 0.5},
        _listing_count(),
        _underpriced_count(),
    )
    with_totals_df = broadcast_join_on_market(
        stats_df, stats_df.groupBy("market").agg(F.sum("listings").alias("count"))
    )
    return with_totals_df.withColumn(
        "market_share", col("listings") / col("count")
    ).drop("count")


def monthly_price_index(scored_df: DataFrame) -> DataFrame:
    """Return the median ratio of asking to predicted price, grouped by the month in which listings were first seen.

    Unlike a mean price, the index is unaffected by changes in the mix of flats. Its drift shows when to retrain the model.
    """
    ratios_df = _price_ratios(
        scored_df, trunc(col("scraped_at").cast("date"), "month").alias("month")
    )
    return quantiles(
        ratios_df,
        ["market", "month"],
        "ratio",
        {"price_index": 0.5},
        _listing_count(),
        _underpriced_count(),
    )
