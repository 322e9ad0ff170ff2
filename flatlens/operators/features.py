"""Clean stored listings and build features for model training and dashboards.

The two populations differ intentionally. *Training* filters outliers aggressively and imputes coordinates, so
that the model learns from plausible listings. *Serving* keeps almost everything that can be shown on a map.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from flatlens.frames import union_all
from flatlens.functions import geo, text
from flatlens.markets import (
    CATEGORICAL_FEATURES,
    CITY_CENTER,
    DEFAULT_FLOOR,
    FALLBACK_POINT,
    FEATURES,
    MARKETS,
    MIN_AREA,
    RENT,
    SHARED_CATEGORICALS,
    UNKNOWN,
    Market,
    by_market,
    in_market,
)
from flatlens.operators.joins import broadcast_join_on_market
from flatlens.operators.quantiles import quantiles

# Placeholders for missing values found in stored layouts and address suffixes.
INVALID_LAYOUTS = ("0", "None")
INVALID_NEIGHBORHOODS = ("", "None", "none", "null", "nan")

# Columns modified by fill_defaults.
DEFAULTED_COLUMNS = ("floor", "latitude", "longitude", *CATEGORICAL_FEATURES)


def fill_area_from_title(listings: DataFrame) -> DataFrame:
    """Cast ``usable_area`` to double and fill nulls from the title. A stored 0 is preserved."""
    stored_area = col("usable_area")
    area = coalesce(stored_area.cast("double"), text.extract_area(col("title")))
    return listings.withColumns(
        {"usable_area": area, "area_from_title": stored_area.isNull()}
    )


def has_valid_price() -> Column:
    """Return whether the price exceeds the market's minimum realistic price."""
    return col("price") > by_market(lambda market: market.min_real_price)


def _in_training_price_band() -> Column:
    return has_valid_price() & (
        col("price") <= by_market(lambda market: market.max_training_price)
    )


def filter_training_population(listings: DataFrame) -> DataFrame:
    """Keep listings whose price and area are within their market's training bounds."""
    area = col("usable_area")
    with_area = fill_area_from_title(listings.filter(_in_training_price_band()))
    return with_area.filter(
        (area > MIN_AREA) & (area <= by_market(lambda market: market.max_training_area))
    )


def filter_serving_population(listings: DataFrame) -> DataFrame:
    """Keep listings within the serving price cap that have a title, a latitude and an area above ``MIN_AREA``."""
    within_price_cap = col("price") <= by_market(
        lambda market: market.max_serving_price
    )
    eligible = listings.filter(
        within_price_cap & isnotnull("title") & isnotnull("latitude")
    )
    return fill_area_from_title(eligible).filter(col("usable_area") > MIN_AREA)


def training_funnel(
    listings: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """One row per market, even an empty one: what each training cut removes and whether enough is left."""
    with_area = fill_area_from_title(listings).withColumn(
        "priced", _in_training_price_band()
    )
    in_band = col("priced")
    area = col("usable_area")

    def build_funnel(market: Market) -> DataFrame:
        return with_area.filter(in_market(market)).agg(
            lit(market.name).alias("market"),
            count("*").alias("total_rows"),
            count_if(in_band).alias("in_price_band"),
            count_if(in_band & col("area_from_title") & area.isNotNull()).alias(
                "area_from_title"
            ),
            count_if(in_band & area.isNull()).alias("no_area"),
            count_if(in_band & (area <= MIN_AREA)).alias("too_small"),
            count_if(in_band & (area > market.max_training_area)).alias("too_large"),
            count_if(
                in_band & (area > MIN_AREA) & (area <= market.max_training_area)
            ).alias("kept"),
            (count_if(in_band) >= market.min_training_rows).alias("may_train"),
        )

    return union_all(map(build_funnel, markets))


def has_enough_training_data(listings: DataFrame, market: Market) -> bool:
    """Return whether the market has enough listings in the training price band. The scan stops at the minimum."""
    prices = listings.filter(in_market(market) & _in_training_price_band()).select(
        "price"
    )
    return len(prices.take(market.min_training_rows)) == market.min_training_rows


def repair_disposition(listings: DataFrame) -> DataFrame:
    """Read the layout from the title, as the site's code is often missing. Rentals keep a real stored one."""
    stored = col("disposition")
    valid_layout = when(in_market(RENT) & ~stored.isin(*INVALID_LAYOUTS), stored)
    return listings.withColumn(
        "disposition",
        coalesce(valid_layout, text.extract_layout(col("title")), lit(UNKNOWN)),
    )


def grade_energy(listings: DataFrame) -> DataFrame:
    """Normalize ``energy_class`` to its letter grade and add its rank as ``energy_num``."""
    energy = col("energy_class")
    graded = listings.withColumn(
        "energy_class", coalesce(text.extract_energy_grade(energy), lit(UNKNOWN))
    )
    return graded.withColumn("energy_num", text.energy_rank(energy))


def derive_neighborhood(listings: DataFrame, ignored: Sequence[str] = ()) -> DataFrame:
    """Extract the neighborhood from the address, using null if it is missing or in ``ignored``."""
    extracted = listings.withColumn(
        "neighborhood", text.extract_neighborhood(col("address_full"))
    )
    return (
        extracted.replace(list(ignored), None, "neighborhood") if ignored else extracted
    )


def encode_amenities(listings: DataFrame) -> DataFrame:
    """Encode lift, garage and any outdoor space as binary features. Missing values become 0."""
    flags = {
        "lift": "lift",
        "garage": "garage",
        "has_outdoor": "balcony OR terrace OR loggia",
    }
    return listings.withColumns(
        {name: expr(f"IF({condition}, 1, 0)") for name, condition in flags.items()}
    )


def fill_categories(listings: DataFrame) -> DataFrame:
    """Fill missing categorical features with ``Unknown``. Features unused by the market's model are set to null."""

    def fill_category(name: str) -> Column:
        value = coalesce(name, lit(UNKNOWN))
        market_names = [
            market.name for market in MARKETS if name in market.categoricals
        ]
        return (
            value
            if name in SHARED_CATEGORICALS
            else when(col("market").isin(*market_names), value)
        )

    return listings.withColumns(
        {name: fill_category(name) for name in CATEGORICAL_FEATURES}
    )


def impute_medians(
    listings: DataFrame, fallbacks: Mapping[str, float], *, exact: bool = True
) -> DataFrame:
    """Impute each column in ``fallbacks`` with its market median, or with its fallback if all values are null."""
    as_doubles = listings.withColumns(
        {name: col(name).cast("double") for name in fallbacks}
    )
    unpivoted = as_doubles.unpivot("market", list(fallbacks), "column", "value")
    medians = (
        quantiles(
            unpivoted, ["market", "column"], "value", {"median": 0.5}, exact=exact
        )
        .groupBy("market")
        .agg(
            map_from_entries(collect_list(struct("column", "median"))).alias("_medians")
        )
    )
    imputed = {
        name: coalesce(name, col("_medians")[name], lit(value))
        for name, value in fallbacks.items()
    }
    return (
        broadcast_join_on_market(as_doubles, medians)
        .withColumns(imputed)
        .drop("_medians")
    )


def impute_coordinates(listings: DataFrame, *, exact: bool = True) -> DataFrame:
    return impute_medians(
        listings, dict(zip(("latitude", "longitude"), FALLBACK_POINT)), exact=exact
    )


def add_center_distance(
    rows: DataFrame, center: tuple[float, float] = CITY_CENTER
) -> DataFrame:
    """Add ``distance_to_center_km``, which is null if either coordinate is null."""
    haversine = geo.haversine_to_point(
        col("latitude").cast("double"), col("longitude").cast("double"), center
    )
    with_haversine = rows.withColumn("_haversine", haversine)
    return with_haversine.withColumn(
        "distance_to_center_km", geo.haversine_to_km(col("_haversine"))
    ).drop("_haversine")


def add_unit_price(listings: DataFrame) -> DataFrame:
    """Add the unrounded price per square meter. Unlike the stored value, it also covers areas parsed from titles."""
    return listings.withColumn("unit_price", try_divide("price", "usable_area"))


def add_label(listings: DataFrame) -> DataFrame:
    """Add the training label, ln(1 + price). The log transform makes errors relative rather than absolute."""
    return listings.withColumn("label", log1p("price"))


def prepare_training_listings(listings: DataFrame) -> DataFrame:
    """Return the training population with text cleaned and categories filled, before any imputation."""
    return (
        filter_training_population(listings)
        .transform(repair_disposition)
        .transform(grade_energy)
        .transform(derive_neighborhood, INVALID_NEIGHBORHOODS)
        .transform(encode_amenities)
        .transform(fill_categories)
    )


def training_features(listings: DataFrame, *, exact: bool = True) -> DataFrame:
    """Build the training table with all model features, the price and the label."""
    features = add_center_distance(
        impute_coordinates(prepare_training_listings(listings), exact=exact)
    )
    return add_label(features).selectExpr(
        "market", "hash_id", "price", *FEATURES, "label"
    )


def prepare_served_listings(listings: DataFrame) -> DataFrame:
    """Clean the serving population and add derived columns for dashboards, without imputing missing values."""
    return (
        filter_serving_population(listings)
        .transform(repair_disposition)
        .transform(grade_energy)
        .transform(derive_neighborhood)
        .transform(encode_amenities)
        .transform(add_center_distance)
        .transform(add_unit_price)
    )


def fill_defaults(listings: DataFrame) -> DataFrame:
    """Fill the defaults needed to score served listings. A missing longitude is left for the model to impute."""
    coordinates = {name: col(name).cast("double") for name in ("latitude", "longitude")}
    return fill_categories(listings).withColumns(
        {"floor": coalesce("floor", lit(DEFAULT_FLOOR)), **coordinates}
    )


def serving_features(listings: DataFrame) -> DataFrame:
    """Build the model features for every served listing, along with its price and unit price."""
    return fill_defaults(prepare_served_listings(listings)).selectExpr(
        "market", "hash_id", "price", *FEATURES, "unit_price"
    )
