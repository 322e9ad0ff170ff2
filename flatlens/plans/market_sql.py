"""Expected results of the market queries, as DuckDB SQL over views named after the tables."""

from __future__ import annotations

from flatlens.plans.features_sql import (
    ALL_MARKETS,
    LISTINGS,
    SERVED_LISTINGS,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    TRAINING_LISTINGS,
)

DISTRICT_SUMMARY = f"""
SELECT *, CAST(row_number() OVER (
           PARTITION BY market ORDER BY mean_price DESC NULLS FIRST, district NULLS FIRST
       ) AS INT) AS price_rank
FROM (
    SELECT market, district, count(*) AS listings,
           CAST(sign(sum(price)) * ((2 * abs(sum(price)) + count(price)) // (2 * count(price))) AS BIGINT) AS mean_price
    FROM ({LISTINGS}) GROUP BY market, district
)"""

COLUMN_COMPLETENESS = f"""
SELECT market, count(hash_id) AS total, count(price) AS has_price, count(usable_area) AS has_area,
       count(floor) AS has_floor, count(building_type) AS has_btype, count(energy_class) AS has_energy,
       count(latitude) AS has_geo
FROM {ALL_MARKETS} LEFT JOIN ({LISTINGS}) USING (market) GROUP BY market"""

CHEAPEST_MATCHES = """
SELECT CAST(row_number() OVER (ORDER BY price NULLS LAST, hash_id) AS INT) AS price_rank,
       hash_id, title, price, usable_area, district, listing_url
FROM flats WHERE disposition = '2+kk' AND lift AND balcony QUALIFY price_rank <= 20"""

HEATMAP_POINTS = """
SELECT hash_id, latitude, longitude, price_per_m2
FROM flats WHERE latitude IS NOT NULL AND price_per_m2 >= 50000 AND price_per_m2 <= 300000"""

UNIT_PRICE_GRID = f"""
SELECT CAST(floor(latitude * 200) AS INT) AS lat_cell, CAST(floor(longitude * 200) AS INT) AS lon_cell,
       count(*) AS listings, avg(price_per_m2) AS mean_unit_price,
       min(price_per_m2) AS min_unit_price, max(price_per_m2) AS max_unit_price
FROM ({HEATMAP_POINTS}) WHERE longitude IS NOT NULL GROUP BY ALL"""

PRICE_HISTOGRAM = f"""
SELECT *, listings / sum(listings) OVER (PARTITION BY market) AS share,
       sum(listings) OVER (PARTITION BY market ORDER BY bin_start)
           / sum(listings) OVER (PARTITION BY market) AS cumulative_share
FROM (
    SELECT market, price // width * width AS bin_start, count(*) AS listings
    FROM (SELECT *, CASE market WHEN 'sale' THEN 500000 ELSE 2000 END AS width FROM ({LISTINGS}) WHERE price > 1)
    GROUP BY ALL
)"""

FACET_RANGES = f"""
SELECT market, min(price) AS min_price, max(price) AS max_price,
       CAST(floor(min(area)) AS BIGINT) AS min_area, CAST(floor(max(area)) AS BIGINT) AS max_area
FROM ({SERVED_LISTINGS}) GROUP BY market"""

_KNOWN_FURNISHING = "market = 'rent' AND furnished NOT IN ('', 'nan', 'Unknown')"

FACET_VALUES = f"""
WITH served AS ({SERVED_LISTINGS}), choices (market, facet, facet_value) AS (
    SELECT market, 'district', district FROM served WHERE district <> 'Unknown'
    UNION SELECT market, 'neighborhood', locality FROM served WHERE locality <> 'Unknown'
    UNION SELECT market, 'condition', coalesce(building_condition, 'None') AS c FROM served WHERE c NOT IN ('', 'nan')
    UNION SELECT market, 'energy', grade FROM served
    UNION SELECT market, 'furnishing', furnished FROM served WHERE {_KNOWN_FURNISHING}
)
SELECT *, CAST(row_number() OVER (PARTITION BY market, facet ORDER BY facet_value) AS INT) AS value_no FROM choices"""

FILTERED_LISTINGS = f"""
WITH served AS ({SERVED_LISTINGS})
SELECT filter_id, hash_id, market, price, area
FROM saved_filters JOIN served USING (market)
WHERE price BETWEEN coalesce(min_price, price) AND coalesce(max_price, price)
  AND area BETWEEN coalesce(min_area, area) AND coalesce(max_area, area)
  AND (coalesce(len(districts), 0) = 0 OR list_contains(districts, district))
  AND (coalesce(len(conditions), 0) = 0 OR list_contains(conditions, coalesce(building_condition, 'None')))
  AND (coalesce(len(energy_classes), 0) = 0 OR list_contains(energy_classes, grade))
  AND (market = 'sale' OR furnishings IS NULL OR list_contains(furnishings, coalesce(furnished, 'Unknown'))
       OR NOT EXISTS (SELECT 1 FROM served WHERE {_KNOWN_FURNISHING}))
  AND (need_lift IS NOT TRUE OR lift) AND (need_garage IS NOT TRUE OR garage)"""

CATEGORY_BREAKDOWN = f"""
SELECT market, category, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share,
       CAST(row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, category) AS INT) AS category_rank
FROM (
    SELECT market, CASE market WHEN 'sale' THEN building_condition ELSE coalesce(furnished, 'Unknown') END AS category
    FROM ({SERVED_LISTINGS})
)
WHERE category IS NOT NULL GROUP BY market, category"""

AREA_CENTROIDS = f"""
SELECT market, place_kind, place, count(*) AS listings, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM (
    SELECT market, latitude, longitude, unnest(['district', 'neighborhood']) AS place_kind,
           unnest([district, locality]) AS place
    FROM ({SERVED_LISTINGS})
)
WHERE place <> 'Unknown' GROUP BY ALL"""

UNIT_PRICE_BY_DISTRICT = f"""
SELECT market, district, count(*) AS listings, avg(price / area) AS mean_unit_price,
       median(price / area) AS median_unit_price, median_unit_price / any_value(market_median) AS price_index
FROM (
    SELECT *, median(price / area) OVER (PARTITION BY market) AS market_median
    FROM ({SERVED_LISTINGS}) WHERE price > 1 AND district IS NOT NULL
)
GROUP BY market, district"""

PRICE_HEAT_SCALE = f"""
SELECT market, hash_id, latitude, longitude, price / area AS unit_price,
       least(greatest((unit_price - low) / (high - low + 0.00001), 0), 1) AS heat,
       CAST(CASE WHEN heat < 0.5 THEN floor(510 * heat) ELSE 255 END AS INT) AS red,
       CAST(CASE WHEN heat < 0.5 THEN 255 ELSE floor(510 * (1 - heat)) END AS INT) AS green, 0 AS blue, 160 AS alpha
FROM (
    SELECT *, min(price / area) OVER in_market AS low, quantile_cont(price / area, 0.9) OVER in_market AS high
    FROM ({SERVED_LISTINGS}) WINDOW in_market AS (PARTITION BY market)
)"""

PRICE_AREA_POINTS = f"""
SELECT market, hash_id, area, price, usable_area IS NULL AS area_from_title FROM ({TRAINING_LISTINGS})"""


def _price_boxes(group_keys: str, predicate: str) -> str:
    return f"""
SELECT {group_keys}, count(*) AS listings, q1, median, q3, min(price) FILTER (inside) AS whisker_low,
       max(price) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(price, 0.25) OVER box AS q1, quantile_cont(price, 0.5) OVER box AS median,
           quantile_cont(price, 0.75) OVER box AS q3,
           price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ({TRAINING_FEATURES}) WHERE {predicate} WINDOW box AS (PARTITION BY {group_keys})
)
GROUP BY ALL"""


PRICE_BOX_BY_LAYOUT = _price_boxes("market, disposition", "true")

PRICE_BOX_TOP_DISTRICTS = f"""
SELECT district, CAST(row_number() OVER (ORDER BY listings DESC, district) AS INT) AS district_rank,
       * EXCLUDE (district)
FROM ({_price_boxes("district", "market = 'sale'")}) QUALIFY district_rank <= 10"""

RENT_BOX_BY_FURNISHING = f"""
SELECT * FROM ({_price_boxes("furnished", "market = 'rent'")}) QUALIFY count(*) OVER () >= 2"""

LISTING_VOLUME_BY_DAY = f"""
WITH spans AS (
    SELECT market, CAST(scraped_at AS DATE) AS first_day, CAST(updated_at AS DATE) AS final_day FROM ({LISTINGS})
), calendar AS (
    SELECT market, CAST(unnest(generate_series(
               min(least(first_day, final_day)), max(greatest(first_day, final_day)), INTERVAL 1 DAY
           )) AS DATE) AS day
    FROM spans GROUP BY market
)
SELECT market, day, count(*) FILTER (first_day = day) AS first_seen, count(*) FILTER (final_day = day) AS last_seen,
       count(*) FILTER (day BETWEEN first_day AND final_day) AS on_offer
FROM calendar JOIN spans USING (market) GROUP BY ALL"""

TIME_ON_MARKET = f"""
SELECT market, district, count(*) FILTER (unseen <= 7) AS on_offer, count(*) FILTER (unseen > 7) AS withdrawn,
       median(greatest(date_diff('day', scraped_at, updated_at), 0)) FILTER (unseen > 7) AS median_days
FROM (SELECT *, date_diff('day', updated_at, max(updated_at) OVER (PARTITION BY market)) AS unseen FROM ({LISTINGS}))
GROUP BY market, district"""

PRICE_CHANGES = """
SELECT observation_id, hash_id, lag(scraped_at) OVER history AS previous_seen_at, scraped_at AS changed_at,
       lag(price) OVER history AS old_price, price AS new_price, (new_price - old_price) / old_price AS relative_change
FROM (SELECT DISTINCT observation_id, hash_id, scraped_at, price FROM flat_observations WHERE price > 1)
WINDOW history AS (PARTITION BY hash_id ORDER BY scraped_at, observation_id)
QUALIFY old_price <> new_price"""

SELLER_ACTIVITY = """
SELECT seller_id, count(*) AS observations, count(DISTINCT hash_id) AS listings,
       count(DISTINCT CAST(scraped_at AS DATE)) AS active_days, median(price) AS median_price,
       count(DISTINCT hash_id) FILTER (cheaper) AS cheaper_listings
FROM (
    SELECT *, last_value(price IGNORE NULLS) OVER history < first_value(price IGNORE NULLS) OVER history AS cheaper
    FROM (SELECT DISTINCT observation_id, seller_id, hash_id, scraped_at, price FROM flat_observations)
    WHERE seller_id IS NOT NULL
    WINDOW history AS (PARTITION BY seller_id, hash_id ORDER BY scraped_at, observation_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
GROUP BY seller_id"""

COMPARABLE_LISTINGS = f"""
WITH usable AS (
    SELECT *, radians(latitude) AS north, radians(longitude) AS east FROM ({SERVING_FEATURES})
    WHERE price > CASE market WHEN 'sale' THEN 100000 ELSE 3000 END AND disposition <> 'Unknown'
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    SELECT market, a.hash_id, b.hash_id AS other, b.unit_price, CAST(round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
           )))) AS INT) AS metres
    FROM usable a JOIN usable b USING (market, disposition) WHERE a.hash_id <> b.hash_id AND metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY market, a.hash_id ORDER BY metres, other) <= 5
), compared AS (
    SELECT market, hash_id, list(other ORDER BY metres, other) AS ids, max(metres) AS farthest_m,
           median(unit_price) AS typical
    FROM nearest GROUP BY market, hash_id
)
SELECT market, hash_id, price, coalesce(ids, []) AS comparable_ids, farthest_m,
       usable_area * typical AS comparable_price, price / comparable_price AS price_ratio
FROM usable LEFT JOIN compared USING (market, hash_id)"""
