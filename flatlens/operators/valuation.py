"""Price estimates for user-submitted valuation requests, as opposed to listed flats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from flatlens.functions.numbers import clamp, exact_mean
from flatlens.functions.text import energy_rank
from flatlens.markets import (
    CATEGORICAL_FEATURES,
    DEFAULT_FLOOR,
    FALLBACK_POINT,
    RENT,
    UNKNOWN,
    by_market,
    in_market,
)
from flatlens.operators.features import add_center_distance, has_valid_price
from flatlens.operators.joins import lookup_join, broadcast_join_on_market
from flatlens.operators.quantiles import quantiles
from flatlens.operators.scoring import Models, predict
from flatlens.session import checkpoint_to_shared_dir

DEFAULT_FLAGS = {"lift": True, "garage": False, "has_outdoor": False}

# Confidence heuristic: a base score for a fully specified flat, with penalties for atypical size and unknown fields.
FULL_CONFIDENCE = 95
TYPICAL_AREA = 60
SQUARE_METRES_PER_POINT = 10
UNKNOWN_PENALTIES = {"district": 15, "disposition": 5, "building_condition": 5}
UNKNOWN_FURNISHING_PENALTY = 5
CONFIDENCE_RANGE = (40.0, 99.0)
HIGH_CONFIDENCE = 80
MEDIUM_CONFIDENCE = 60

# A price range spans these quantiles of the asking-to-predicted ratio, so 80% of listings fall within their range.
RANGE_QUANTILES = {"low": 0.1, "high": 0.9}
# With fewer listings than this, a district's quantiles are mostly noise.
MIN_RANGE_LISTINGS = 30


def area_centroids(serving_df: DataFrame) -> DataFrame:
    """Compute the mean coordinates of the served listings in each district and each neighbourhood."""
    places_df = serving_df.unpivot(
        ["market", "latitude", "longitude"],
        ["district", "neighborhood"],
        "place_kind",
        "place",
    )
    return (
        places_df.filter(col("place") != UNKNOWN)
        .groupBy("market", "place_kind", "place")
        .agg(
            count("*").alias("listings"),
            exact_mean(col("latitude")).alias("latitude"),
            exact_mean(col("longitude")).alias("longitude"),
        )
    )


def resolve_coordinates(requests_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add coordinates and their ``basis`` from the centroid of the most specific place named in each request.

    If that place has no listings, the fallback point is used; a neighbourhood does not fall back to its district.
    """
    has_neighborhood = col("neighborhood") != UNKNOWN
    keyed_df = requests_df.withColumns(
        {
            "place_kind": when(has_neighborhood, "neighborhood").otherwise("district"),
            "place": when(has_neighborhood, col("neighborhood")).otherwise(
                col("district")
            ),
        }
    )
    joined_df = lookup_join(
        keyed_df,
        centroids_df,
        ["market", "place_kind", "place"],
        spread_by=["request_id"],
    )
    has_centroid = isnotnull("listings")
    return joined_df.withColumns(
        {
            "basis": when(has_centroid, col("place_kind")).otherwise("default"),
            "latitude": when(has_centroid, col("latitude")).otherwise(
                FALLBACK_POINT[0]
            ),
            "longitude": when(has_centroid, col("longitude")).otherwise(
                FALLBACK_POINT[1]
            ),
        }
    ).drop("place_kind", "place", "listings")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop redelivered requests, which are exact duplicates."""
    return requests_df.distinct()


def fill_request_defaults(requests_df: DataFrame) -> DataFrame:
    """Fill missing request fields with their defaults. No other cleaning is applied."""
    area = coalesce(
        "usable_area", by_market(lambda market: market.default_request_area)
    )
    defaults = {
        "floor": DEFAULT_FLOOR,
        **DEFAULT_FLAGS,
        **dict.fromkeys(CATEGORICAL_FEATURES, UNKNOWN),
    }
    return requests_df.fillna(defaults).withColumn("usable_area", area)


def valuation_confidence(filled_df: DataFrame) -> DataFrame:
    """Add a ``confidence`` score and its ``band``. The score is a heuristic based on the request, not on model variance."""

    def penalty_if(is_unknown: Column, penalty: int) -> Column:
        return when(is_unknown, penalty).otherwise(0)

    score = (
        FULL_CONFIDENCE
        - F.abs(col("usable_area") - TYPICAL_AREA) / SQUARE_METRES_PER_POINT
    )
    for name, penalty in UNKNOWN_PENALTIES.items():
        score -= penalty_if(col(name) == UNKNOWN, penalty)
    score -= penalty_if(
        in_market(RENT) & (col("furnished") == UNKNOWN), UNKNOWN_FURNISHING_PENALTY
    )

    confidence = col("confidence")
    band = when(confidence >= HIGH_CONFIDENCE, "high").when(
        confidence >= MEDIUM_CONFIDENCE, "medium"
    )
    with_confidence_df = filled_df.withColumn(
        "confidence", clamp(score, *CONFIDENCE_RANGE)
    )
    return with_confidence_df.withColumn("band", band.otherwise("low"))


def value_requests(
    requests_df: DataFrame, centroids_df: DataFrame, models: Models
) -> DataFrame:
    """Add a predicted price and a confidence score to each request."""
    geocoded_df = add_center_distance(
        resolve_coordinates(fill_request_defaults(requests_df), centroids_df)
    )
    flags = {name: col(name).cast("int") for name in DEFAULT_FLAGS}
    features_df = geocoded_df.withColumns(
        {"energy_num": energy_rank(col("energy_class")), **flags}
    )
    return valuation_confidence(predict(features_df, models))


def add_price_range(
    valuations_df: DataFrame,
    scored_df: DataFrame,
    min_listings: int = MIN_RANGE_LISTINGS,
) -> DataFrame:
    """Add ``low_price`` and ``high_price`` from quantiles of the asking-to-predicted ratio in ``scored_df``.

    The ``range_basis`` is the valuation's district if it has at least ``min_listings`` listings with a valid price,
    and its whole market otherwise. Unlike the confidence score, the range is empirical, so it shows where the model is weak.
    """
    valid_df = scored_df.filter(isnotnull("delta") & has_valid_price())
    ratios_df = checkpoint_to_shared_dir(
        valid_df.selectExpr("market", "district", "price / predicted_price AS ratio")
    )

    def compute_ratio_bounds(df: DataFrame, *keys: str) -> DataFrame:
        quantiles_df = quantiles(
            df, keys, "ratio", RANGE_QUANTILES, count("*").alias("listings")
        )
        basis = lit(keys[-1]).alias("basis")
        return quantiles_df.select(
            *keys, struct(basis, "listings", *RANGE_QUANTILES).alias(f"_{keys[-1]}")
        )

    district_bounds_df = compute_ratio_bounds(
        ratios_df.filter(col("district") != UNKNOWN), "market", "district"
    )
    eligible_districts_df = district_bounds_df.filter(
        col("_district.listings") >= min_listings
    )
    with_district_df = lookup_join(
        valuations_df,
        eligible_districts_df,
        ["market", "district"],
        spread_by=["request_id"],
    )
    with_bounds_df = broadcast_join_on_market(
        with_district_df, compute_ratio_bounds(ratios_df, "market")
    )
    bounds = coalesce("_district", "_market")
    return with_bounds_df.withColumns(
        {
            "low_price": col("predicted_price") * bounds["low"],
            "high_price": col("predicted_price") * bounds["high"],
            "range_basis": bounds["basis"],
            "range_listings": bounds["listings"],
        }
    ).drop("_district", "_market")
