"""Expected results of the feature queries, in DuckDB SQL over views named after the tables."""

from __future__ import annotations

from flatlens.plans.ingest_sql import LAYOUT, SPACE


def union_markets(flats: str = "flats", rentals: str = "rentals") -> str:
    """Build SQL that unions the sale and rent tables and derives area, layout, energy grade and locality."""
    return f"""
SELECT *,
       coalesce(CAST(usable_area AS DOUBLE), TRY_CAST(regexp_extract(title, '([0-9]+){SPACE}*m', 1) AS DOUBLE)) AS area,
       coalesce(CASE WHEN market = 'rent' AND disposition NOT IN ('0', 'None') THEN disposition END,
                nullif(regexp_extract(title, '{LAYOUT}'), ''), 'Unknown') AS layout,
       coalesce(nullif(regexp_extract(energy_class, '[A-G]'), ''), 'Unknown') AS grade,
       CASE WHEN contains(address_full, '-')
            THEN regexp_replace(string_split(address_full, '-')[-1], '^{SPACE}+|{SPACE}+$', '', 'g') END AS locality
FROM (
    SELECT 'sale' AS market, * FROM {flats}
    UNION ALL BY NAME
    SELECT 'rent' AS market, * RENAME (monthly_rent AS price, rent_per_m2 AS price_per_m2) FROM {rentals}
)"""


def served(listings_sql: str) -> str:
    return f"""
SELECT * FROM ({listings_sql})
WHERE price <= CASE market WHEN 'sale' THEN 45000000 ELSE 100000 END
  AND title IS NOT NULL AND latitude IS NOT NULL AND area > 10"""


def center_distance(latitude: str, longitude: str) -> str:
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({latitude} - 50.087) / 2), 2)
        + cos(radians({latitude})) * cos(radians(50.087)) * pow(sin(radians({longitude} - 14.421) / 2), 2)))"""


def _features(floor: str, latitude: str, longitude: str, neighborhood: str) -> str:
    return f"""
    market, hash_id, price, area AS usable_area, {floor} AS floor, {latitude} AS latitude, {longitude} AS longitude,
    {center_distance(latitude, longitude)} AS distance_to_center_km,
    CASE grade WHEN 'Unknown' THEN 4 ELSE ascii(grade) - 64 END AS energy_num,
    layout AS disposition, coalesce(district, 'Unknown') AS district,
    coalesce({neighborhood}, 'Unknown') AS neighborhood, coalesce(building_type, 'Unknown') AS building_type,
    coalesce(building_condition, 'Unknown') AS building_condition,
    CASE market WHEN 'sale' THEN coalesce(ownership_type, 'Unknown') END AS ownership_type,
    CASE market WHEN 'rent' THEN coalesce(furnished, 'Unknown') END AS furnished,
    CASE market WHEN 'rent' THEN coalesce(location_type, 'Unknown') END AS location_type,
    CAST(lift IS TRUE AS INT) AS lift, CAST(garage IS TRUE AS INT) AS garage,
    CAST((balcony OR terrace OR loggia) IS TRUE AS INT) AS has_outdoor"""


def serving_features(listings_sql: str) -> str:
    columns = _features(
        "coalesce(floor, 2)",
        "CAST(latitude AS DOUBLE)",
        "CAST(longitude AS DOUBLE)",
        "locality",
    )
    return f"SELECT {columns}, price / area AS unit_price FROM ({served(listings_sql)})"


LISTINGS = union_markets()

SERVED_LISTINGS = served(LISTINGS)

HAS_VALID_PRICE = "price > CASE market WHEN 'sale' THEN 100000 ELSE 3000 END"
_PRICE_BAND = f"{HAS_VALID_PRICE} AND price <= CASE market WHEN 'sale' THEN 35000000 ELSE 100000 END"
_MAX_AREA = "CASE market WHEN 'sale' THEN 250 ELSE 300 END"

TRAINING_LISTINGS = f"SELECT * FROM ({LISTINGS}) WHERE {_PRICE_BAND} AND area > 10 AND area <= {_MAX_AREA}"

_TRAINING_NEIGHBORHOOD = (
    "CASE WHEN locality NOT IN ('', 'None', 'none', 'null', 'nan') THEN locality END"
)

TRAINING_FEATURES = f"""
SELECT {_features("floor", "lat", "lon", _TRAINING_NEIGHBORHOOD)}, ln(1 + price) AS label
FROM (
    SELECT *,
           coalesce(CAST(latitude AS DOUBLE), median(CAST(latitude AS DOUBLE)) OVER in_market, 50.088) AS lat,
           coalesce(CAST(longitude AS DOUBLE), median(CAST(longitude AS DOUBLE)) OVER in_market, 14.420) AS lon
    FROM ({TRAINING_LISTINGS}) WINDOW in_market AS (PARTITION BY market)
)"""

SERVING_FEATURES = serving_features(LISTINGS)

ALL_MARKETS = "(VALUES ('sale'), ('rent')) markets (market)"

TRAINING_FUNNEL = f"""
SELECT market, count(hash_id) AS total_rows, count(*) FILTER (priced) AS in_price_band,
       count(area) FILTER (priced AND usable_area IS NULL) AS area_from_title,
       count(*) FILTER (priced AND area IS NULL) AS no_area, count(*) FILTER (priced AND area <= 10) AS too_small,
       count(*) FILTER (priced AND area > {_MAX_AREA}) AS too_large,
       in_price_band - no_area - too_small - too_large AS kept, market = 'sale' OR in_price_band >= 20 AS may_train
FROM {ALL_MARKETS} LEFT JOIN (SELECT *, {_PRICE_BAND} AS priced FROM ({LISTINGS})) USING (market)
GROUP BY market"""

NUMERIC_SCALING = f"""
WITH long AS (
    SELECT *, coalesce(median(x) OVER (PARTITION BY market, feature), 0) AS fill_value
    FROM (
        SELECT market, usable_area, CAST(floor AS DOUBLE) AS floor, latitude, longitude, distance_to_center_km,
               CAST(energy_num AS DOUBLE) AS energy_num
        FROM ({TRAINING_FEATURES})
    ) UNPIVOT INCLUDE NULLS (
        x FOR feature IN (usable_area, floor, latitude, longitude, distance_to_center_km, energy_num)
    )
)
SELECT market, feature, count(*) - count(x) AS null_rows, fill_value, avg(coalesce(x, fill_value)) AS mean_value,
       CASE WHEN count(DISTINCT x) > 1 THEN stddev_pop(coalesce(x, fill_value)) ELSE 1 END AS spread
FROM long GROUP BY market, feature, fill_value"""

_CATEGORICALS = "disposition district neighborhood building_type building_condition ownership_type furnished location_type"
_UNPIVOT_CATEGORIES = (
    f"UNPIVOT (category FOR feature IN ({', '.join(_CATEGORICALS.split())}))"
)

CATEGORY_VOCABULARY = f"""
SELECT market, feature, category, count(*) AS listings,
       CAST(5 + row_number() OVER (
           PARTITION BY market ORDER BY list_position({_CATEGORICALS.split()}, feature), category
       ) AS INT) AS vector_index
FROM ({TRAINING_FEATURES}) {_UNPIVOT_CATEGORIES}
GROUP BY market, feature, category"""


def _scaled(feature: str) -> str:
    stats = f"scaling['{feature}']"
    return f"(coalesce({feature}, {stats}.fill_value) - {stats}.mean_value) / {stats}.spread"


FEATURE_VECTORS = f"""
WITH inputs AS ({SERVING_FEATURES}), vocabulary AS ({CATEGORY_VOCABULARY}), indicators AS (
    SELECT market, hash_id, list(vector_index ORDER BY vector_index) AS hot
    FROM (SELECT * FROM inputs {_UNPIVOT_CATEGORIES}) JOIN vocabulary USING (market, feature, category)
    GROUP BY ALL
), sizes AS (
    SELECT market, CAST(count(*) + 9 AS INT) AS vector_size FROM vocabulary GROUP BY market
), scalings AS (
    SELECT market, map(list(feature), list(s)) AS scaling FROM ({NUMERIC_SCALING}) s GROUP BY market
)
SELECT market, hash_id, vector_size, {_scaled("usable_area")} AS z_area, {_scaled("floor")} AS z_floor,
       {_scaled("latitude")} AS z_latitude, {_scaled("longitude")} AS z_longitude,
       {_scaled("distance_to_center_km")} AS z_distance, {_scaled("energy_num")} AS z_energy,
       list_concat(hot, list_where([vector_size - 3, vector_size - 2, vector_size - 1],
                                   [lift = 1, garage = 1, has_outdoor = 1])) AS ones
FROM inputs JOIN sizes USING (market) JOIN scalings USING (market) LEFT JOIN indicators USING (market, hash_id)"""
