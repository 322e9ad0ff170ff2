"""Expected results of the ingest queries, in DuckDB SQL over views named after the tables."""

from __future__ import annotations

from flatlens.markets import RENT, SALE, Market
from flatlens.schemas import table_schema

SPACE = r"[\s\x0B\x{85}\p{Z}]"
LAYOUT = r"[0-9]\+(?:kk|1)|Atypický"

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_READABLE = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)


def _extract_typed(json: str, path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string({json}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json}, '{path}') IN {json_types} THEN {value} END"


def _string(json: str, path: str = "$") -> str:
    return _extract_typed(json, path, "('VARCHAR')", "VARCHAR")


def _integer(json: str, path: str, sql_type: str = "BIGINT") -> str:
    return _extract_typed(json, path, "('BIGINT', 'UBIGINT')", sql_type)


def _number(json: str, path: str = "$", sql_type: str = "DOUBLE") -> str:
    return _extract_typed(json, path, _NUMERIC_TYPES, sql_type)


def _text(json: str) -> str:
    return _extract_typed(
        json, "$", "('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE')", "VARCHAR"
    )


def _attribute(label: str) -> str:
    """Build SQL for the JSON value of the first item named ``label``; SQL NULL if missing or JSON null."""
    value_path = "CASE WHEN json_type(i, '$.value') = 'ARRAY' THEN '$.value[0].value' ELSE '$.value' END"
    first_match = f"[json_extract(i, {value_path}) FOR i IN items IF json_extract_string(i, '$.name') = '{label}'][1]"
    return f"CAST(nullif(CAST({first_match} AS VARCHAR), 'null') AS JSON)"


def _null_if_falsy(json: str) -> str:
    return f"""CASE WHEN CAST({json} AS VARCHAR) NOT IN ('null', '""', '0', '0.0', 'false') THEN {json} END"""


_PAGES = f"SELECT DISTINCT *, {_READABLE} AS readable FROM result_pages"

_SUMMARIES = f"""
SELECT *, {_integer("summary", "$.hash_id")} AS hash_id, {_string("summary", "$.name")} AS name,
       {_string("summary", "$.locality")} AS locality, {_number("summary", "$.price")} AS price,
       {_string("summary", "$.price")} AS price_text,
       {_integer("summary", "$.category_sub_cb", "INT")} AS category_sub_cb,
       {_extract_typed("summary", "$.new_today", "('BOOLEAN')", "BOOLEAN")} AS new_today,
       {_number("summary", "$.gps.lat")} AS latitude, {_number("summary", "$.gps.lon")} AS longitude
FROM (
    SELECT fetch_id, CAST(generate_subscripts(estates, 1) AS INT) AS slot, market, run_id, page, fetched_at,
           unnest(estates) AS summary
    FROM (SELECT *, json_extract(CASE WHEN readable THEN body END, '$._embedded.estates[*]') AS estates FROM ({_PAGES}))
)"""

_DETAILS = f"""
SELECT *, json_extract(detail, '$.items[*]') AS items
FROM (SELECT DISTINCT * EXCLUDE (body), CASE WHEN {_READABLE} THEN body END AS detail FROM listing_details)
WHERE detail IS NOT NULL"""

_LATEST_DETAILS = f"""
SELECT * FROM ({_DETAILS})
QUALIFY row_number() OVER (PARTITION BY market, run_id, hash_id ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

_PAIRS = f"""
SELECT s.*, d.fetch_id AS detail_fetch_id, d.detail, d.items
FROM ({_SUMMARIES}) s LEFT JOIN ({_LATEST_DETAILS}) d USING (market, run_id, hash_id)
WHERE s.price > 1"""

_DETAIL_LOCALITY = f"coalesce({_string('detail', '$.locality')}, {_string('detail', '$.locality.value')})"

TYPED_SUMMARIES = f"SELECT * EXCLUDE (summary) FROM ({_SUMMARIES})"

CHOSEN_DETAILS = f"""
SELECT market, run_id, hash_id, attempts, fetch_id, fetched_at, {_string("detail", "$.name.value")} AS title,
       {_string("detail", "$.text.value")} AS description, {_DETAIL_LOCALITY} AS locality,
       {_integer("detail", "$.price_czk.value_raw")} AS price, CAST(len(items) AS INT) AS item_count
FROM (SELECT market, run_id, hash_id, count(DISTINCT fetch_id) AS attempts FROM listing_details GROUP BY ALL)
LEFT JOIN ({_LATEST_DETAILS}) USING (market, run_id, hash_id)"""

PAIRED_SUMMARIES = f"""
SELECT fetch_id, slot, market, run_id, hash_id, price, detail_fetch_id,
       {_integer("detail", "$.price_czk.value_raw")} AS detail_price
FROM ({_PAIRS})"""

_IDENTITIES = f"""
SELECT fetch_id, slot, market, hash_id,
       coalesce(nullif(name, ''), {_string("detail", "$.name.value")}, CASE market WHEN 'rent' THEN '' END) AS title,
       {_string("detail", "$.text.value")} AS description,
       coalesce(CASE market WHEN 'rent' THEN nullif(regexp_extract(title, '{LAYOUT}'), '') END, c.label,
                CAST(coalesce(category_sub_cb, 0) AS VARCHAR)) AS disposition,
       'https://listings.example/detail/' || CASE market WHEN 'sale' THEN 'prodej' ELSE 'pronajem' END
           || '/byt/' || coalesce(category_sub_cb, 0) || '/' || hash_id AS listing_url,
       fetched_at AS scraped_at, coalesce(new_today, false) AS is_new_listing,
       [t FOR t IN [{_string("l", "$.name")} FOR l IN json_extract(summary, '$.labels[*]')] IF t <> ''] AS tags
FROM pairs LEFT JOIN code_labels c ON c.code_list = 'layout' AND c.code = coalesce(category_sub_cb, 0)"""

_LOCATIONS = f"""
SELECT * EXCLUDE (digits, lat, lon), TRY_CAST(digits AS INT) AS prague_district_num,
       TRY_CAST(lat AS DECIMAL(10, 7)) AS latitude, TRY_CAST(lon AS DECIMAL(10, 7)) AS longitude,
       (digits IS NULL) <> (prague_district_num IS NULL) OR (lat IS NULL) <> (latitude IS NULL)
           OR (lon IS NULL) <> (longitude IS NULL) AS location_overflow
FROM (
    SELECT fetch_id, slot, market, hash_id,
           nullif(CASE WHEN market = 'rent' AND json_type(detail, '$.locality') = 'OBJECT' THEN {_DETAIL_LOCALITY}
                       ELSE coalesce(nullif(locality, ''), {_DETAIL_LOCALITY}) END, '') AS address_full,
           nullif(regexp_replace(regexp_extract(address_full, 'Praha{SPACE}*(?:[0-9]+|-východ|-západ)?'),
                                 '{SPACE}+$', ''), '') AS district,
           nullif(regexp_extract(district, '[0-9]+'), '') AS digits,
           {_number("summary", "$.gps.lat", "VARCHAR")} AS lat, {_number("summary", "$.gps.lon", "VARCHAR")} AS lon
    FROM pairs
)"""

_LISTED_AREA = _null_if_falsy("json_extract(summary, '$.usable_area')")

_PRICES_AND_AREAS = rf"""
WITH stated AS (
    SELECT *, {_attribute("Plocha")} AS area, {_attribute("Užitná plocha")} AS usable,
           {_attribute("Užitná ploch")} AS rental, {_attribute("Poznámka k ceně")} AS note
    FROM pairs
), chosen AS (
    SELECT *, [
        CASE market WHEN 'sale' THEN coalesce({_LISTED_AREA}, {_null_if_falsy("area")}, {_null_if_falsy("usable")})
                    ELSE coalesce({_null_if_falsy("rental")}, {_null_if_falsy("usable")}, {_null_if_falsy("area")}, {_LISTED_AREA}) END,
        {_attribute("Podlahová plocha")},
        CASE market WHEN 'sale' THEN {_attribute("Plocha pozemku")} END
    ] AS areas
    FROM stated
), numbers AS (
    SELECT *, [CASE WHEN json_type(a) IN {_NUMERIC_TYPES} OR regexp_full_match({_string("a")}, '-?[0-9]+(\.[0-9]+)?')
                    THEN json_extract_string(a, '$') END FOR a IN areas] AS digits,
           [TRY_CAST(d AS DECIMAL(8, 2)) FOR d IN digits] AS stored,
           TRY_CAST({_number("summary", "$.price", "DECIMAL(38, 0)")} AS BIGINT) AS whole_price,
           CAST(whole_price AS HUGEINT) * 10000 AS dividend,
           nullif(CAST(abs(stored[1]) * 100 AS HUGEINT), 0) AS divisor,
           dividend // divisor
               + CAST(2 * (dividend % divisor) + (dividend // divisor) % 2 > divisor AS INT) AS hundredths
    FROM chosen
)
SELECT fetch_id, slot, market, hash_id, whole_price AS price,
       stored[1] AS usable_area, stored[2] AS floor_area, stored[3] AS land_area,
       TRY_CAST(CAST(hundredths * sign(stored[1]) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(10, 2)) AS unit_price,
       coalesce(CASE market WHEN 'rent' THEN {_text(_null_if_falsy("note"))} END,
                {_string("detail", "$.price_czk.name")}) AS price_note,
       list_count(areas) > list_count(digits) AS bad_area,
       list_count(digits) > list_count(stored) OR whole_price IS NULL
           OR (hundredths IS NULL) <> (unit_price IS NULL) AS price_area_overflow
FROM numbers"""

_INTEGERS = f"""
SELECT fetch_id, slot, market, hash_id, stored[1] AS floor, stored[2] AS floors_total, stored[3] AS year_built,
       stored[4] AS year_reconstructed, list_count(digits) > list_count(stored) AS integer_overflow
FROM (
    SELECT *, [nullif(regexp_extract(json_extract_string(v, '$'), '^{SPACE}*(-?[0-9]+)', 1), '') FOR v IN [
               coalesce({_null_if_falsy(_attribute("Podlaží"))}, json_extract(summary, '$.floor')),
               {_attribute("Počet podlaží")},
               CASE market WHEN 'sale' THEN {_attribute("Rok stavby")} END,
               CASE market WHEN 'sale' THEN {_attribute("Rok rekonstrukce")} END
           ]] AS digits,
           [TRY_CAST(d AS INT) FOR d IN digits] AS stored
    FROM pairs
)"""

IDENTITIES = f"WITH pairs AS ({_PAIRS}) {_IDENTITIES}"

LOCATIONS = (
    f"WITH pairs AS ({_PAIRS}) SELECT * EXCLUDE (location_overflow) FROM ({_LOCATIONS})"
)

PRICES_AND_AREAS = f"""
WITH pairs AS ({_PAIRS}) SELECT * EXCLUDE (bad_area, price_area_overflow) FROM ({_PRICES_AND_AREAS})"""

FLOORS_AND_YEARS = (
    f"WITH pairs AS ({_PAIRS}) SELECT * EXCLUDE (integer_overflow) FROM ({_INTEGERS})"
)


def _flag(label: str) -> str:
    return f"lower(json_extract_string({_attribute(label)}, '$')) IN ('ano', 'true', '1', 'yes')"


def _list(label: str) -> str:
    predicate = f"json_extract_string(i, '$.name') = '{label}' AND coalesce(json_type(i, '$.value'), 'ARRAY') = 'ARRAY'"
    return f"""coalesce([
        CASE CAST(json_extract(e, '$.value') AS VARCHAR) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
             WHEN 'null' THEN 'None' ELSE coalesce(json_extract_string(e, '$.value'), '') END
        FOR e IN json_extract([i FOR i IN items IF {predicate}][1], '$.value[*]')], [])"""


def _decoded(code_list: str, label: str) -> str:
    value = _attribute(label)
    code = (
        f"CASE WHEN CAST({value} AS VARCHAR) = 'true' THEN 1 ELSE {_number(value)} END"
    )
    lookup = f"SELECT map(list(CAST(code AS DOUBLE)), list(label)) FROM code_labels WHERE code_list = '{code_list}'"
    return f"coalesce(({lookup})[{code}], {_text(value)})"


_TEXT_COLUMNS = f"""
    {_text(_attribute("Energetická náročnost budovy"))} AS energy_class, {_text(_attribute("Topení"))} AS heating,
    {_text(_attribute("Voda"))} AS water, {_text(_attribute("Odpad"))} AS sewage,
    CASE market WHEN 'sale' THEN {_text(_attribute("Věcné břemeno"))} END AS encumbrance,
    CASE market WHEN 'rent' THEN {_text(_attribute("Umístění objektu"))} END AS location_type,
    CASE market WHEN 'rent' THEN {_text(_attribute("Elektřina"))} END AS electricity,
    CASE market WHEN 'rent' THEN {_text(_attribute("Datum nastěhování"))} END AS move_in_date"""

_FLAG_COLUMNS = f"""
    {_flag("Výtah")} AS lift, {_flag("Sklep")} AS cellar, {_flag("Garáž")} AS garage, {_flag("Parkování")} AS parking,
    CASE WHEN market = 'rent' AND {_flag("Balkón")} THEN true ELSE {_flag("Balkon")} END AS balcony,
    {_flag("Terasa")} AS terrace, {_flag("Lodžie")} AS loggia, {_flag("Plyn")} AS gas"""

_LIST_COLUMNS = (
    f"{_list('Vybavení bytu')} AS equipment_details, {_list('Telekomunikace')} AS telco"
)

_CATEGORY_COLUMNS = f"""
    {_decoded("building_type", "Stavba")} AS building_type,
    {_decoded("building_condition", "Stav objektu")} AS building_condition,
    CASE market WHEN 'sale' THEN {_decoded("ownership_type", "Vlastnictví")} END AS ownership_type,
    {_decoded("furnished", "Vybavení")} AS furnished"""

_MEDIA_COLUMNS = f"""
    CAST(coalesce(json_array_length(detail, '$._embedded.images'), 0) AS INT) AS photo_count,
    {_string("detail", "$._embedded.images[0]._links.view.href")} AS main_photo_url,
    {_integer("detail", "$._embedded.seller.user_id")} AS seller_id,
    coalesce(nullif({_string("detail", "$._embedded.seller.user_name")}, ''),
             {_string("detail", "$._embedded.seller.official_name")}) AS seller_name,
    CASE CAST(json_extract(detail, '$._embedded.seller.is_agency') AS VARCHAR) WHEN 'true' THEN 'agency'
         ELSE 'private' END AS seller_type"""

TEXT_ATTRIBUTES = f"SELECT fetch_id, market, hash_id, {_TEXT_COLUMNS} FROM ({_DETAILS})"

AMENITY_FLAGS = f"SELECT fetch_id, market, hash_id, {_FLAG_COLUMNS} FROM ({_DETAILS})"

LIST_ATTRIBUTES = f"SELECT fetch_id, market, hash_id, {_LIST_COLUMNS} FROM ({_DETAILS})"

DECODED_CATEGORIES = (
    f"SELECT fetch_id, market, hash_id, {_CATEGORY_COLUMNS} FROM ({_DETAILS})"
)

MEDIA_AND_SELLERS = (
    f"SELECT fetch_id, market, hash_id, {_MEDIA_COLUMNS} FROM ({_DETAILS})"
)

_RESOLVED = f"""
WITH pairs AS MATERIALIZED ({_PAIRS})
SELECT *, CASE WHEN hash_id IS NULL THEN 'no_key' WHEN bad_area THEN 'bad_area'
               WHEN location_overflow OR price_area_overflow OR integer_overflow THEN 'overflow' END AS reason
FROM (SELECT fetch_id, slot, market, run_id, hash_id, detail_fetch_id, detail, items FROM pairs)
JOIN (SELECT * EXCLUDE (market, hash_id) FROM ({_IDENTITIES})) USING (fetch_id, slot)
JOIN (SELECT * EXCLUDE (market, hash_id) FROM ({_LOCATIONS})) USING (fetch_id, slot)
JOIN (SELECT * EXCLUDE (market, hash_id) FROM ({_PRICES_AND_AREAS})) USING (fetch_id, slot)
JOIN (SELECT * EXCLUDE (market, hash_id) FROM ({_INTEGERS})) USING (fetch_id, slot)"""

REJECTED_SUMMARIES = f"""
SELECT fetch_id, slot, market, run_id, hash_id, reason FROM ({_RESOLVED}) WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, slot, market, run_id, hash_id, 'bad_price' FROM ({_SUMMARIES})
WHERE json_type(summary, '$.price') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')"""

RUN_OUTCOMES = f"""
WITH outcomes AS (
    SELECT s.market, s.run_id, s.hash_id, p.detail_fetch_id,
           CASE WHEN q.reason IS NOT NULL THEN 'failed' WHEN s.price > 1 THEN 'saved' ELSE 'skipped' END AS outcome
    FROM ({_SUMMARIES}) s
    LEFT JOIN ({REJECTED_SUMMARIES}) q USING (fetch_id, slot)
    LEFT JOIN ({_PAIRS}) p USING (fetch_id, slot)
)
SELECT market, run_id, count(outcome) AS collected, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'saved') AS saved,
       count(DISTINCT hash_id) FILTER (outcome = 'saved') AS saved_listings,
       count(*) FILTER (outcome = 'saved' AND detail_fetch_id IS NULL) AS saved_without_detail
FROM (SELECT DISTINCT market, run_id FROM result_pages) LEFT JOIN outcomes USING (market, run_id)
GROUP BY ALL"""

PAGE_COVERAGE = f"""
WITH fetches AS ({_PAGES}), sizes AS (
    SELECT market, run_id, greatest(coalesce({_integer("page_one", "$.result_size")}, 0), 0) AS result_size
    FROM (SELECT *, CASE WHEN readable THEN body END AS page_one FROM fetches WHERE readable AND page = 1)
    QUALIFY row_number() OVER (PARTITION BY market, run_id ORDER BY fetched_at, fetch_id) = 1
), expected AS (
    SELECT *, (result_size + 59) // 60 AS expected_pages FROM sizes
)
SELECT market, run_id, result_size, expected_pages, count(DISTINCT page) AS fetched_pages,
       count(DISTINCT page) FILTER (readable) AS readable_pages,
       expected_pages - count(DISTINCT page) FILTER (readable AND page BETWEEN 1 AND expected_pages) AS missing_pages
FROM fetches LEFT JOIN expected USING (market, run_id)
GROUP BY market, run_id, result_size, expected_pages"""

REFETCH_BACKLOG = f"""
WITH wanted AS (
    SELECT market, run_id, 'page' AS kind, unnest(generate_series(1, coalesce(expected_pages, 1))) AS target
    FROM ({PAGE_COVERAGE})
    UNION
    SELECT market, run_id, 'detail', hash_id FROM ({_SUMMARIES}) WHERE price > 1 AND hash_id IS NOT NULL
), landed AS (
    SELECT market, run_id, 'page' AS kind, page AS target, fetch_id, {_READABLE} AS readable FROM result_pages
    UNION
    SELECT market, run_id, 'detail', hash_id, fetch_id, {_READABLE} FROM listing_details
)
SELECT market, run_id, kind, target, count(fetch_id) AS attempts
FROM wanted LEFT JOIN landed USING (market, run_id, kind, target)
GROUP BY ALL HAVING count(*) FILTER (readable) = 0"""

LABEL_PROFILE = f"""
SELECT market, coalesce({_string("item", "$.name")}, '') AS label,
       CASE coalesce(json_type(item, '$.value'), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS value_kind,
       count(*) AS occurrences, count(DISTINCT fetch_id) AS details, count(DISTINCT hash_id) AS listings,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT market, fetch_id, hash_id, fetched_at, unnest(items) AS item FROM ({_DETAILS}))
GROUP BY ALL"""


def _normalized(market: Market) -> str:
    return f"""
SELECT {", ".join(table_schema(market).names)}, fetch_id, slot
FROM (
    SELECT * RENAME (price AS {market.price_column}, unit_price AS {market.unit_price_column}),
           scraped_at AS updated_at, 'CZK' AS currency, CAST(NULL AS VARCHAR) AS municipality,
           CAST(NULL AS VARCHAR) AS neighborhood, CAST(NULL AS VARCHAR) AS street,
           {_TEXT_COLUMNS}, {_FLAG_COLUMNS}, {_LIST_COLUMNS}, {_CATEGORY_COLUMNS}, {_MEDIA_COLUMNS}
    FROM ({_RESOLVED}) WHERE reason IS NULL AND market = '{market.name}'
)"""


def _merged(market: Market, source_sql: str, tiebreaker: str) -> str:
    """Build SQL for the market's table after upserting ``source_sql``; ``tiebreaker`` orders equal timestamps."""
    update_columns = (
        "updated_at price monthly_rent price_per_m2 rent_per_m2 price_note title description usable_area district"
        " address_full latitude longitude floor building_condition energy_class photo_count tags"
    ).split() + (["furnished"] if market == RENT else [])
    column_names = table_schema(market).names
    select_list = ", ".join(
        f"{'latest' if name in update_columns else 'earliest'}.{name}"
        for name in column_names
    )
    return f"""
WITH versions AS MATERIALIZED (
    SELECT * FROM {market.table} UNION ALL BY NAME SELECT *, {tiebreaker} AS arrival FROM ({source_sql})
), earliest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY scraped_at, arrival NULLS FIRST) = 1
), latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY hash_id ORDER BY updated_at DESC, arrival DESC NULLS LAST) = 1
)
SELECT {select_list} FROM earliest JOIN latest USING (hash_id)"""


def _fill_rates(market: Market) -> str:
    column_names = table_schema(market).names
    return f"""
SELECT '{market.name}' AS market, run_id, unnest({column_names}) AS column_name, count(*) AS saved,
       unnest([{", ".join(f"count({name})" for name in column_names)}]) AS filled
FROM ({_normalized(market)}) JOIN (SELECT DISTINCT fetch_id, run_id FROM result_pages) USING (fetch_id)
GROUP BY run_id"""


NORMALIZED_SALES = _normalized(SALE)

NORMALIZED_RENTALS = _normalized(RENT)

COLUMN_FILL_RATES = f"SELECT *, filled / saved AS fill_rate FROM ({_fill_rates(SALE)} UNION ALL {_fill_rates(RENT)})"

INGESTED_FLATS = _merged(SALE, NORMALIZED_SALES, "[fetch_id, slot]")

INGESTED_RENTALS = _merged(RENT, NORMALIZED_RENTALS, "[fetch_id, slot]")

FLATS_WITH_OBSERVATIONS = _merged(
    SALE, "SELECT *, scraped_at AS updated_at FROM flat_observations", "observation_id"
)

RUN_CHANGES = """
WITH sightings AS (
    SELECT *, first_value(run_id) OVER (PARTITION BY hash_id ORDER BY scraped_at, observation_id) AS first_run,
           max(scraped_at) OVER (PARTITION BY hash_id, run_id) AS last_in_run
    FROM flat_observations
)
SELECT run_id, min(s.scraped_at) AS started_at, max(s.scraped_at) AS ended_at,
       count(DISTINCT observation_id) AS observations, count(DISTINCT hash_id) AS listings,
       count(DISTINCT hash_id) FILTER (f.updated_at IS NULL AND run_id = first_run) AS inserted,
       count(DISTINCT hash_id) FILTER (coalesce(f.updated_at <= last_in_run, run_id <> first_run)) AS refreshed,
       count(DISTINCT hash_id) FILTER (f.updated_at > last_in_run) AS outdated
FROM sightings s LEFT JOIN flats f USING (hash_id)
GROUP BY run_id"""
