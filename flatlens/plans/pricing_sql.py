"""The results of the pricing queries, in DuckDB SQL over views named after the tables."""

from __future__ import annotations

from flatlens.markets import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from flatlens.plans.features_sql import (
    LISTINGS,
    HAS_VALID_PRICE,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    union_markets,
    center_distance,
    serving_features,
)
from flatlens.plans.ingest_sql import INGESTED_FLATS, INGESTED_RENTALS
from flatlens.plans.market_sql import AREA_CENTROIDS, FILTERED_LISTINGS

# Tests every term t against every row of features f, which the library itself never does.
_TERM_MATCHES = " ".join(
    [
        "CASE t.feature WHEN 'intercept' THEN true",
        *(
            f"WHEN '{name}' THEN f.{name} > t.threshold"
            for name in NUMERIC_FEATURES + FLAG_FEATURES
        ),
        *(f"WHEN '{name}' THEN f.{name} = t.category" for name in CATEGORICAL_FEATURES),
        "END",
    ]
)
_WEIGHT = f"sum(CASE WHEN {_TERM_MATCHES} THEN t.weight ELSE 0 END)"


def _predicted(features: str, key: str = "hash_id") -> str:
    return f"""
WITH f AS MATERIALIZED ({features})
SELECT * FROM f LEFT JOIN (
    SELECT market, {key}, exp({_WEIGHT}) - 1 AS predicted_price FROM f JOIN model_terms t USING (market) GROUP BY ALL
) USING (market, {key})"""


def scored(listings: str) -> str:
    """The served ``listings`` as stored, with their prediction and delta."""
    return f"""
WITH stored AS MATERIALIZED ({listings})
SELECT stored.*, predicted_price, (stored.price - predicted_price) / nullif(predicted_price, 0) AS delta,
       printf('%+.0f', delta * 100) || CASE WHEN delta < 0 THEN '% [green]' ELSE '% [red]' END AS delta_label
FROM stored JOIN ({_predicted(serving_features("FROM stored"))}) USING (market, hash_id)"""


_SCORED = scored(LISTINGS)
_UNIT = "CASE market WHEN 'sale' THEN 1e6 ELSE 1e3 END"
_MEANS = f"avg(price) / {_UNIT} AS mean_asking, avg(predicted_price) / {_UNIT} AS mean_predicted"

SCORES = f"SELECT market, hash_id, price, predicted_price, delta, delta_label FROM ({_SCORED})"

ASKING_VS_PREDICTED = f"""
SELECT market, district, count(*) AS listings, {_MEANS}
FROM ({_SCORED}) WHERE district IS NOT NULL GROUP BY market, district"""

FILTER_KPIS = f"""
SELECT filter_id, market, count(hash_id) AS listings, avg(area) AS mean_area, avg(price) / {_UNIT} AS mean_price,
       avg(predicted_price) / {_UNIT} AS mean_predicted
FROM saved_filters LEFT JOIN ({FILTERED_LISTINGS}) USING (filter_id, market)
LEFT JOIN (SELECT market, hash_id, predicted_price FROM ({_SCORED})) USING (market, hash_id)
GROUP BY filter_id, market"""

BEST_DEALS = f"""
SELECT market, district,
       CAST(row_number() OVER (PARTITION BY market, district ORDER BY round(delta, 9), hash_id) AS INT) AS deal_rank,
       hash_id, title, listing_url, price, predicted_price, delta
FROM ({_SCORED}) WHERE delta < 0 AND district IS NOT NULL AND {HAS_VALID_PRICE} QUALIFY deal_rank <= 10"""

SELLER_PRICING = f"""
SELECT market, seller_id, count(*) AS listings, count(*) FILTER (delta < 0) AS underpriced,
       median(price / predicted_price) AS median_ratio,
       count(*) / sum(count(*)) OVER (PARTITION BY market) AS market_share
FROM ({_SCORED}) WHERE delta IS NOT NULL AND seller_id IS NOT NULL AND {HAS_VALID_PRICE} GROUP BY market, seller_id"""

MONTHLY_PRICE_INDEX = f"""
SELECT market, CAST(date_trunc('month', scraped_at) AS DATE) AS month, count(*) AS listings,
       count(*) FILTER (delta < 0) AS underpriced, median(price / predicted_price) AS price_index
FROM ({_SCORED}) WHERE delta IS NOT NULL AND {HAS_VALID_PRICE} GROUP BY ALL"""

_FLATS_AS_RENTALS = f"""
SELECT * REPLACE ('rent' AS market, 'Unknown' AS furnished, 'Unknown' AS location_type)
FROM ({SERVING_FEATURES}) WHERE market = 'sale' AND price > 100000"""

RENTAL_YIELDS = f"""
SELECT hash_id, district, price, predicted_price AS predicted_rent, 12 * predicted_price / price AS gross_yield
FROM ({_predicted(_FLATS_AS_RENTALS)})"""

FEATURE_CONTRIBUTIONS = f"""
SELECT *, effect - avg(effect) OVER (PARTITION BY market, feature) AS contribution
FROM (
    SELECT market, hash_id, feature, {_WEIGHT} AS effect
    FROM ({SERVING_FEATURES}) f JOIN model_terms t USING (market) WHERE feature <> 'intercept' GROUP BY ALL
)"""

MODEL_COVERAGE = f"""
WITH counted AS (
    SELECT market, feature, category, count(*) AS n
    FROM ({SERVING_FEATURES}) UNPIVOT (category FOR feature IN ({", ".join(CATEGORICAL_FEATURES)})) GROUP BY ALL
)
SELECT market, feature, count(*) AS categories, count(*) - count(weight) AS uncovered_categories,
       first(category ORDER BY n DESC, category) FILTER (weight IS NULL) AS top_uncovered,
       CAST(sum(n) AS BIGINT) AS listings, CAST(sum(if(weight IS NULL, n, 0)) AS BIGINT) AS uncovered_listings,
       uncovered_listings / listings AS uncovered_share
FROM counted LEFT JOIN model_terms USING (market, feature, category) GROUP BY market, feature"""

_ERRORS = f"""
SELECT *, price - predicted_price AS e FROM ({_predicted(TRAINING_FEATURES)}) WHERE predicted_price IS NOT NULL"""

MODEL_ACCURACY = f"""
SELECT market, count(*) AS listings, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(abs(e) / price) AS mape,
       coalesce(1 - sum(e * e) / nullif(sum(pow(price - mean_price, 2)), 0), 0) AS r2
FROM (SELECT *, avg(price) OVER (PARTITION BY market) AS mean_price FROM ({_ERRORS})) GROUP BY market"""

ERROR_BY_DISTRICT = f"""
SELECT market, district, count(*) AS listings, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(abs(e) / price) AS mape
FROM ({_ERRORS}) GROUP BY ALL"""


def _market_table(market: str, highlighted: str, *choices: str) -> str:
    filters = " ".join(
        f"AND ({passes} OR count(*) FILTER ({passes}) OVER () = 0)"
        for passes in choices
    )
    return f"""
SELECT row_number() OVER (ORDER BY updated_at DESC, hash_id) AS row_no, hash_id, title, price,
       format('{{:,}}', price) AS price_text, area AS usable_area,
       printf('%.1f m²', area) AS area_text,
       layout AS disposition, district, building_type, floor, building_condition, {highlighted},
       predicted_price, delta_label, CAST(lift IS TRUE AS INT) AS lift
FROM (
    SELECT * FROM ({_SCORED}) WHERE market = '{market}' QUALIFY area <= floor(max(area) OVER ()) {filters}
)"""


_OPENING_CHOICES = (
    "district <> 'Unknown'",
    "coalesce(building_condition, 'None') NOT IN ('', 'nan')",
)

SALE_MARKET_TABLE = _market_table("sale", "ownership_type", *_OPENING_CHOICES)

RENT_MARKET_TABLE = _market_table(
    "rent", "furnished", *_OPENING_CHOICES, "furnished NOT IN ('', 'nan', 'Unknown')"
)

_REQUESTS = f"""
SELECT DISTINCT * REPLACE (
    coalesce(usable_area, CASE market WHEN 'sale' THEN 40 ELSE 50 END) AS usable_area, coalesce(floor, 2) AS floor,
    CAST(lift IS NOT FALSE AS INT) AS lift, CAST(garage IS TRUE AS INT) AS garage,
    CAST(has_outdoor IS TRUE AS INT) AS has_outdoor,
    {", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in CATEGORICAL_FEATURES)}
)
FROM valuation_requests"""

_RATED_REQUESTS = f"""
SELECT *, least(greatest(
           95 - abs(usable_area - 60) / 10 - if(district = 'Unknown', 15, 0) - if(disposition = 'Unknown', 5, 0)
              - if(building_condition = 'Unknown', 5, 0) - if(market = 'rent' AND furnished = 'Unknown', 5, 0),
       40), 99) AS confidence,
       CASE WHEN confidence >= 80 THEN 'high' WHEN confidence >= 60 THEN 'medium' ELSE 'low' END AS band
FROM ({_REQUESTS})"""

_PLACED_REQUESTS = f"""
SELECT r.*, coalesce(c.place_kind, 'default') AS basis, if(c.place IS NULL, 50.088, c.latitude) AS latitude,
       if(c.place IS NULL, 14.420, c.longitude) AS longitude
FROM ({_RATED_REQUESTS}) r LEFT JOIN ({AREA_CENTROIDS}) c
  ON c.market = r.market AND c.place_kind = if(r.neighborhood = 'Unknown', 'district', 'neighborhood')
 AND c.place = if(r.neighborhood = 'Unknown', r.district, r.neighborhood)"""

_REQUEST_FEATURES = f"""
SELECT *, {center_distance("latitude", "longitude")} AS distance_to_center_km,
       coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], energy_class), 4) AS energy_num
FROM ({_PLACED_REQUESTS})"""

VALUED_REQUESTS = _predicted(_REQUEST_FEATURES, "request_id")

REQUEST_CONFIDENCE = (
    f"SELECT request_id, market, confidence, band FROM ({_RATED_REQUESTS})"
)

REQUEST_COORDINATES = (
    f"SELECT request_id, market, basis, latitude, longitude FROM ({_PLACED_REQUESTS})"
)

VALUATIONS = f"""
SELECT request_id, market, usable_area, latitude, longitude, distance_to_center_km, predicted_price, confidence
FROM ({VALUED_REQUESTS})"""

_RATIO_QUANTILES = """{'basis': basis, 'listings': count(*),
 'low': quantile_cont(price / predicted_price, 0.1), 'high': quantile_cont(price / predicted_price, 0.9)}"""

VALUATION_RANGES = f"""
WITH judged AS MATERIALIZED (SELECT * FROM ({_SCORED}) WHERE delta IS NOT NULL AND {HAS_VALID_PRICE}),
districts AS (
    SELECT market, district, {_RATIO_QUANTILES} AS near FROM (SELECT *, 'district' AS basis FROM judged)
    WHERE district <> 'Unknown' GROUP BY market, district, basis HAVING count(*) >= 30
),
markets AS (SELECT market, {_RATIO_QUANTILES} AS wide FROM (SELECT *, 'market' AS basis FROM judged) GROUP BY market, basis)
SELECT request_id, market, predicted_price, predicted_price * chosen.low AS low_price,
       predicted_price * chosen.high AS high_price, chosen.basis AS range_basis, chosen.listings AS range_listings
FROM (
    SELECT request_id, market, predicted_price, coalesce(near, wide) AS chosen
    FROM ({VALUED_REQUESTS}) LEFT JOIN districts USING (market, district) LEFT JOIN markets USING (market)
)"""

DAILY_DISTRICT_REPORT = f"""
SELECT market, district, count(*) AS listings, count(*) - count(known) AS new_listings,
       count(*) FILTER (delta < 0) AS underpriced, {_MEANS}
FROM ({scored(union_markets(f"({INGESTED_FLATS})", f"({INGESTED_RENTALS})"))})
LEFT JOIN (SELECT market, hash_id, true AS known FROM ({LISTINGS})) USING (market, hash_id)
WHERE district IS NOT NULL GROUP BY market, district"""
