"""Expected final tables of the streaming queries, as DuckDB SQL over views named after the input tables."""

from __future__ import annotations

from flatlens.plans.features_sql import union_markets
from flatlens.plans.ingest_sql import (
    FLATS_WITH_OBSERVATIONS,
    INGESTED_FLATS,
    INGESTED_RENTALS,
)
from flatlens.plans.pricing_sql import VALUED_REQUESTS, scored

INGESTED_LISTINGS = f"""
SELECT market, hash_id, scraped_at, updated_at, price, title, disposition, usable_area, district, floor, lift,
       furnished, photo_count, seller_id, tags
FROM ({union_markets(f"({INGESTED_FLATS})", f"({INGESTED_RENTALS})")})"""

_DESCRIPTIVE_COLUMNS = """title, description, usable_area, district, floor, building_type, building_condition, lift, furnished,
       telco, photo_count, seller_type, seller_id"""

LISTINGS_WITH_FINAL_DETAILS = f"""
SELECT 'sale' AS market, hash_id, scraped_at, updated_at, price, {_DESCRIPTIVE_COLUMNS} FROM ({INGESTED_FLATS})
UNION ALL
SELECT 'rent', hash_id, scraped_at, updated_at, monthly_rent, {_DESCRIPTIVE_COLUMNS} FROM ({INGESTED_RENTALS})"""

REFRESHED_SCORES = f"""
SELECT hash_id, updated_at, price, predicted_price, delta, delta_label
FROM ({scored(union_markets(f"({FLATS_WITH_OBSERVATIONS})"))}) WHERE market = 'sale'"""

ANSWERS = f"SELECT request_id, market, requested_at, predicted_price, confidence, band FROM ({VALUED_REQUESTS})"

DISTRICT_DAILY = """
SELECT CAST(scraped_at AS DATE) AS day, coalesce(district, 'Unknown') AS district, count(*) AS observations,
       count(*) FILTER (is_new_listing) AS flagged_new, avg(price) AS mean_price, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT DISTINCT observation_id, scraped_at, district, is_new_listing, price FROM flat_observations)
GROUP BY ALL"""
