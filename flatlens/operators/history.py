"""Historical metrics: price changes, seller activity and daily volumes.

The stored tables keep only each listing's current state; history comes from the observations. These can be
heavily skewed toward one listing or seller, so no operator here sends all observations for a hot key to a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from flatlens import schemas
from flatlens.markets import PLACEHOLDER_PRICE, UNKNOWN
from flatlens.operators.joins import (
    find_hot_keys,
    broadcast_join_on_market,
    add_split_counts,
)
from flatlens.operators.ordering import number_rows
from flatlens.operators.quantiles import quantiles
from flatlens.session import checkpoint_to_shared_dir

OBSERVATION_ORDER = ("scraped_at", "observation_id")

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
REACH_SKETCH_BITS = 14
REACH_WINDOW_DAYS = 7

# Crawls occasionally miss a day, so a listing counts as withdrawn only after this long without an observation.
WITHDRAWN_AFTER_DAYS = 7

# The last two columns allow the mean to be updated incrementally.
DISTRICT_DAILY = schemas.build_schema(
    day=schemas.DATE,
    district=schemas.TEXT,
    observations=schemas.LONG,
    flagged_new=schemas.LONG,
    mean_price=schemas.DOUBLE,
    min_price=schemas.LONG,
    max_price=schemas.LONG,
    priced=schemas.LONG,
    price_total=DecimalType(38, 0),
)


def price_changes(observations: DataFrame) -> DataFrame:
    """Return one row per price change between a listing's consecutive observations, ignoring placeholder prices."""
    priced = observations.filter(col("price") > PLACEHOLDER_PRICE).select(
        "hash_id", *OBSERVATION_ORDER, "price"
    )
    hot_keys = find_hot_keys(priced.groupBy("hash_id").count(), ["hash_id"])
    if hot_keys is None:
        with_previous = _add_previous_by_window(priced)
    else:
        with_splits = add_split_counts(priced, ["hash_id"], hot_keys)
        regular, skewed = (
            with_splits.filter(condition).drop("_splits")
            for condition in ("_splits = 1", "_splits > 1")
        )
        with_previous = _add_previous_by_window(regular).unionByName(
            _add_previous_by_self_join(skewed)
        )
    return with_previous.filter(col("price") != col("previous.price")).selectExpr(
        "observation_id",
        "hash_id",
        "previous.scraped_at AS previous_seen_at",
        "scraped_at AS changed_at",
        "previous.price AS old_price",
        "price AS new_price",
        "(price - previous.price) / previous.price AS relative_change",
    )


def _add_previous_by_window(observations: DataFrame) -> DataFrame:
    """Add the ``previous`` observation. Duplicates are harmless: they sort together and produce no price change."""
    window = Window.partitionBy("hash_id").orderBy(*OBSERVATION_ORDER)
    return observations.withColumn(
        "previous", lag(struct("scraped_at", "price")).over(window)
    )


def _add_previous_by_self_join(observations: DataFrame) -> DataFrame:
    """Add ``previous`` by self-joining on distributed row numbers, for listings too skewed for a window."""
    numbered = number_rows(
        observations.distinct(), ["hash_id"], OBSERVATION_ORDER, "position"
    )
    previous = numbered.selectExpr(
        "hash_id", "position + 1 AS position", "struct(scraped_at, price) AS previous"
    )
    return numbered.join(previous, ["hash_id", "position"]).drop("position")


def seller_activity(observations: DataFrame) -> DataFrame:
    """Aggregate per seller: observations, listings, active days, median price and listings with a net price drop."""
    deduplicated = checkpoint_to_shared_dir(
        observations.filter(isnotnull("seller_id"))
        .select("seller_id", "hash_id", *OBSERVATION_ORDER, "price")
        .distinct()
    )
    priced_sort_key = when(isnotnull("price"), struct(*OBSERVATION_ORDER))
    listing_counts = (
        deduplicated.groupBy("seller_id", "hash_id")
        .agg(
            (max_by("price", priced_sort_key) < min_by("price", priced_sort_key)).alias(
                "cheaper"
            )
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("listings"), count_if("cheaper").alias("cheaper_listings")
        )
    )
    active_days = deduplicated.groupBy("seller_id").agg(
        count_distinct(col("scraped_at").cast("date")).alias("active_days")
    )
    prices = quantiles(
        deduplicated,
        ["seller_id"],
        "price",
        {"median_price": 0.5},
        count("*").alias("observations"),
    )
    sellers = prices.join(listing_counts, "seller_id").join(active_days, "seller_id")
    return sellers.select(
        "seller_id",
        "observations",
        "listings",
        "active_days",
        "median_price",
        "cheaper_listings",
    )


def listing_volume_by_day(listings: DataFrame) -> DataFrame:
    """Count the listings first seen, last seen and active per market and calendar day, with no date gaps.

    Each listing contributes two events rather than one row per active day; the active count is their running sum.
    """
    spans = listings.selectExpr(
        "market",
        "CAST(scraped_at AS date) AS opened",
        "CAST(updated_at AS date) AS closed",
    )
    events = spans.withColumn("in_order", col("opened") <= col("closed")).unpivot(
        ["market", "in_order"], ["opened", "closed"], "event", "event_day"
    )
    is_open_event = col("event") == "opened"
    is_valid_span = col("in_order")
    daily_counts = events.groupBy("market", "event_day").agg(
        count_if(is_open_event).alias("first_seen"),
        count_if(~is_open_event).alias("last_seen"),
        count_if(is_open_event & is_valid_span).alias("opened"),
        count_if(~is_open_event & is_valid_span).alias("closed"),
    )

    window = Window.partitionBy("market").orderBy("event_day")
    intervals = daily_counts.withColumns(
        {
            "overnight": F.sum(col("opened") - col("closed")).over(window),
            "quiet_until": coalesce(
                date_sub(lead("event_day").over(window), 1), "event_day"
            ),
        }
    )
    is_event_day = (col("day") == col("event_day")).cast("bigint")
    return intervals.withColumn(
        "day", explode(sequence("event_day", "quiet_until"))
    ).select(
        "market",
        "day",
        (col("first_seen") * is_event_day).alias("first_seen"),
        (col("last_seen") * is_event_day).alias("last_seen"),
        (col("overnight") + col("closed") * is_event_day).alias("on_offer"),
    )


def time_on_market(
    listings: DataFrame, withdrawn_after_days: int = WITHDRAWN_AFTER_DAYS
) -> DataFrame:
    """Return active and withdrawn counts and the median days to withdrawal per district, including null districts.

    Listings are never deleted, so one counts as withdrawn once it lags its market's latest update by enough days.
    """
    latest_updates = listings.groupBy("market").agg(F.max("updated_at").alias("latest"))
    is_withdrawn = datediff("latest", "updated_at") > withdrawn_after_days
    days_on_market = greatest(datediff("updated_at", "scraped_at"), lit(0))
    with_latest = broadcast_join_on_market(listings, latest_updates)
    return quantiles(
        with_latest.withColumn("days", when(is_withdrawn, days_on_market)),
        ["market", "district"],
        "days",
        {"median_days": 0.5},
        count_if(isnull("days")).alias("on_offer"),
        count("days").alias("withdrawn"),
    )


def select_dated_observations(observations: DataFrame) -> DataFrame:
    """Select the observation columns needed for the daily summary."""
    return observations.select(
        "observation_id",
        col("scraped_at").cast("date").alias("day"),
        coalesce("district", lit(UNKNOWN)).alias("district"),
        "is_new_listing",
        "price",
    )


def add_to_district_daily(summary: DataFrame, new_observations: DataFrame) -> DataFrame:
    """Merge new, deduplicated rows from :func:`select_dated_observations` into a :data:`DISTRICT_DAILY` summary.

    Prices are summed exactly, so the mean does not depend on the order in which observations are added.
    """
    increments = new_observations.selectExpr(
        "day",
        "district",
        "1 AS observations",
        "IF(is_new_listing, 1, 0) AS flagged_new",
        "price AS min_price",
        "price AS max_price",
        "IF(price IS NULL, 0, 1) AS priced",
        "price AS price_total",
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("observations", "flagged_new", "priced", "price_total")
    )
    return (
        summary.drop("mean_price")
        .unionByName(increments)
        .groupBy("day", "district")
        .agg(
            *totals,
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .withColumn(
            "mean_price", try_divide(col("price_total").cast("double"), "priced")
        )
        .select(*DISTRICT_DAILY.names)
    )


def approx_daily_reach(observations: DataFrame) -> DataFrame:
    """Estimate distinct listings and sellers for each day with observations and for its trailing 7-day window.

    Observations are scanned once into daily HyperLogLog sketches, which are unioned for the weekly estimates.
    """
    daily = observations.groupBy(col("scraped_at").cast("date").alias("seen_on")).agg(
        count("*").alias("landed_rows"),
        hll_sketch_agg("hash_id", REACH_SKETCH_BITS).alias("listings"),
        hll_sketch_agg("seller_id", REACH_SKETCH_BITS).alias("sellers"),
    )
    windows = daily.withColumn(
        "day", explode(sequence("seen_on", date_add("seen_on", REACH_WINDOW_DAYS - 1)))
    )
    is_same_day = col("day") == col("seen_on")
    sketch_cols = ("listings", "sellers")
    return (
        windows.groupBy("day")
        .agg(
            F.max(when(is_same_day, col("landed_rows"))).alias("landed_rows"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_cols
            ),
        )
        .dropna(subset="landed_rows")
    )
