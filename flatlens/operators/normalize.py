"""Normalize summaries and their details into typed listing rows.

When both a summary and its detail provide a column, the ``resolve_*`` operators apply the market's source
precedence. A value that can't be stored becomes null and sets an error flag, which
:func:`classify_summaries` uses to determine the outcome. Malformed input never fails a task.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from flatlens import schemas
from flatlens.frames import with_expensive_column
from flatlens.functions import text
from flatlens.functions.json_values import (
    Json,
    first_non_empty,
    is_filled,
    scalar,
    scalar_text,
)
from flatlens.functions.literals import look_up
from flatlens.functions.numbers import is_plain_decimal, price_per_area
from flatlens.markets import (
    DEFAULT_CURRENCY,
    PLACEHOLDER_PRICE,
    RENT,
    SALE,
    Market,
    by_market,
    in_market,
)
from flatlens.operators import attributes, payloads, upsert
from flatlens.operators.attributes import CodeLabels

DEFAULT_BASE_URL = "https://listings.example"

# The site's labels for attributes that are numeric or overlap with summary fields.
# The rental usable area label is not a typo: the site omits its last letter.
PRICE_AREA_LABELS = {
    "stated_area": "Plocha",
    "stated_usable_area": "Užitná plocha",
    "stated_rental_area": "Užitná ploch",
    "stated_floor_area": "Podlahová plocha",
    "stated_land_area": "Plocha pozemku",
    "stated_price_note": "Poznámka k ceně",
}
INTEGER_LABELS = {
    "stated_floor": "Podlaží",
    "stated_floors_total": "Počet podlaží",
    "stated_year_built": "Rok stavby",
    "stated_year_reconstructed": "Rok rekonstrukce",
}

QUARANTINE_SCHEMA = schemas.build_schema(
    fetch_id=schemas.LONG,
    slot=schemas.INT,
    market=schemas.TEXT,
    run_id=schemas.LONG,
    hash_id=schemas.LONG,
    reason=schemas.TEXT,
    summary_json=schemas.TEXT,
    detail_fetch_id=schemas.LONG,
)


def _summary() -> Json:
    return Json(col("summary"))


def _exact_decimal(column: str, json_field: Json, decimal_type: str) -> Column:
    """Return the double ``column`` as a decimal, rounded half up from the original digits in ``json_field``."""
    return when(isnotnull(column), json_field.cast(decimal_type))


def _any_overflow(raw_values: dict[str, Column]) -> Column:
    """Return whether any cast overflowed, leaving a null column for a non-null raw value."""
    return reduce(
        operator.or_,
        (number.isNotNull() & isnull(name) for name, number in raw_values.items()),
    )


def resolve_identity(
    pairs: DataFrame, code_labels: CodeLabels, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add the title, layout, URL, observation timestamp, new-listing flag and tags."""
    is_rent = in_market(RENT)
    title = coalesce(text.null_if_empty(col("name")), "detail_title", when(is_rent, ""))
    code = coalesce("category_sub_cb", lit(0))
    code_text = code.cast("string")
    layout_label = look_up(code_labels.get("layout", {}), code, "int", "string")
    url_prefix = by_market(
        lambda market: f"{base_url}/detail/{market.url_segment}/byt/"
    )
    label_names = transform(
        _summary().at("labels").elements(),
        lambda label: Json(label).at("name").string(),
    )
    return pairs.withColumns(
        {
            "title": title,
            "disposition": coalesce(
                when(is_rent, text.extract_layout(title)), layout_label, code_text
            ),
            "listing_url": concat(
                url_prefix, code_text, lit("/"), col("hash_id").cast("string")
            ),
            "scraped_at": col("fetched_at"),
            "is_new_listing": coalesce("new_today", lit(False)),
            "tags": coalesce(F.filter(label_names, lambda name: name != ""), array()),
        }
    )


def resolve_location(pairs: DataFrame) -> DataFrame:
    """Add the address, the district extracted from it, the district number and the coordinates.

    The summary's address takes precedence, except for rentals whose detail provides it as a JSON object.
    """
    prefer_detail = in_market(RENT) & col("locality_is_object")
    default_address = coalesce(text.null_if_empty(col("locality")), "detail_locality")
    address = text.null_if_empty(
        when(prefer_detail, col("detail_locality")).otherwise(default_address)
    )
    digits = text.first_match(col("district"), "[0-9]+")
    resolved = (
        pairs.withColumn("address_full", address)
        .withColumn("district", text.extract_district(col("address_full")))
        .withColumns(
            {
                "prague_district_num": digits.try_cast("int"),
                "latitude": _exact_decimal(
                    "latitude",
                    _summary().at("gps", "lat"),
                    schemas.COORDINATE.simpleString(),
                ),
                "longitude": _exact_decimal(
                    "longitude",
                    _summary().at("gps", "lon"),
                    schemas.COORDINATE.simpleString(),
                ),
                "_gps": struct("latitude", "longitude"),
            }
        )
    )
    raw_values = {
        "prague_district_num": digits,
        "latitude": col("_gps.latitude"),
        "longitude": col("_gps.longitude"),
    }
    return resolved.withColumn("location_overflow", _any_overflow(raw_values)).drop(
        "_gps"
    )


def resolve_price_area(pairs: DataFrame) -> DataFrame:
    """Add the price, three area columns, unit price and price note. Requires pivoted :data:`PRICE_AREA_LABELS`.

    The usable area comes from the first non-empty source, even if its value is not numeric.
    """
    is_rent = in_market(RENT)
    summary_area = scalar(_summary().at("usable_area"))
    area = col("stated_area")
    usable_area = col("stated_usable_area")
    sale_sources = array(summary_area, area, usable_area)
    rent_sources = array("stated_rental_area", usable_area, area, summary_area)
    raw_areas = {
        "usable_area": first_non_empty(
            when(is_rent, rent_sources).otherwise(sale_sources)
        ),
        "floor_area": col("stated_floor_area"),
        "land_area": when(in_market(SALE), col("stated_land_area")),
    }

    def parse_area(value: Column) -> Column:
        kind, raw_text = value["kind"], value["text"]
        digits = when((kind == "number") | is_plain_decimal(raw_text), raw_text)
        return struct(kind.isNotNull().alias("stated"), digits.alias("digits"))

    note = col("stated_price_note")
    digits = {name: expr(f"_areas[{i}].digits") for i, name in enumerate(raw_areas)}
    unit_price = price_per_area(col("price"), col("usable_area"))
    resolved = (
        pairs.withColumns(
            {
                "_areas": transform(array(*raw_areas.values()), parse_area),
                "_price": col("price"),
            }
        )
        .withColumns(
            {
                "price": _exact_decimal(
                    "price", _summary().at("price"), "decimal(19,0)"
                ).try_cast("bigint"),
                **{
                    name: number.try_cast(schemas.AREA)
                    for name, number in digits.items()
                },
                "price_note": coalesce(
                    when(is_rent & is_filled(note), scalar_text(note)),
                    "detail_price_note",
                ),
                "bad_area": exists(
                    "_areas", lambda value: value["stated"] & value["digits"].isNull()
                ),
            }
        )
        .withColumn("price_per_m2", unit_price.try_cast(schemas.UNIT_PRICE))
    )
    raw_values = {"price": col("_price"), **digits, "price_per_m2": unit_price}
    return resolved.withColumn("price_area_overflow", _any_overflow(raw_values)).drop(
        "_areas", "_price"
    )


def extract_integer_attributes(pairs: DataFrame) -> DataFrame:
    """Parse the leading integer of each floor and building year attribute. Requires pivoted :data:`INTEGER_LABELS`."""
    sources = {
        name.removeprefix("stated_"): col(f"{name}.text") for name in INTEGER_LABELS
    }
    sources["floor"] = when(is_filled(col("stated_floor")), sources["floor"]).otherwise(
        col("floor_text")
    )
    texts = array(*attributes.mask_other_market_columns(sources).values())
    digits = {name: expr(f"_digits[{i}]") for i, name in enumerate(sources)}
    return (
        pairs.withColumn("_digits", transform(texts, text.leading_digits))
        .withColumns({name: number.try_cast("int") for name, number in digits.items()})
        .withColumn("integer_overflow", _any_overflow(digits))
        .drop("_digits")
    )


def classify_summaries(summaries: DataFrame, details: DataFrame) -> DataFrame:
    """Join summaries to details, resolve their columns, and add the ``outcome`` and any failure ``reason``.

    The outcome is ``skipped`` if the price is missing or a placeholder, ``failed`` if the summary
    fails validation, and ``saved`` otherwise.
    """
    pivoted_details = attributes.pivot_attributes(
        details, PRICE_AREA_LABELS | INTEGER_LABELS
    )
    is_unpriced = _summary().at("price").kind().isNull() | (
        col("price") <= PLACEHOLDER_PRICE
    )
    resolved = (
        payloads.attach_details(summaries, pivoted_details)
        .withColumns({"unpriced": is_unpriced, "bad_price": isnull("price")})
        .transform(resolve_location)
        .transform(resolve_price_area)
        .transform(extract_integer_attributes)
    )
    reason = (
        when(col("unpriced"), None)
        .when(col("bad_price"), "bad_price")
        .when(isnull("hash_id"), "no_key")
        .when(col("bad_area"), "bad_area")
        .when(
            expr("location_overflow OR price_area_overflow OR integer_overflow"),
            "overflow",
        )
    )
    outcome = (
        when(col("unpriced"), "skipped")
        .when(isnull("reason"), "saved")
        .otherwise("failed")
    )
    return with_expensive_column(resolved, "reason", reason).withColumn(
        "outcome", outcome
    )


def normalize(
    pages: DataFrame,
    detail_fetches: DataFrame,
    code_labels: CodeLabels,
    max_pages: int = 0,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Apply :func:`normalize_summaries` to the first ``max_pages`` pages of each run; 0 means no limit."""
    return normalize_summaries(
        payloads.read_summaries(pages, max_pages), detail_fetches, code_labels, base_url
    )


def normalize_summaries(
    summaries: DataFrame,
    detail_fetches: DataFrame,
    code_labels: CodeLabels,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return one row per summary with its outcome and all listing columns.

    Each detail is parsed once, and only the extracted columns are shuffled for the join with the summaries.
    Pass the result to :func:`select_saved_observations`, :func:`quarantine_rows` and the ingest report.
    """
    parsed = attributes.with_items(payloads.parse_details(detail_fetches))
    extracted = (
        parsed.transform(attributes.extract_text_attributes)
        .transform(attributes.extract_amenity_flags)
        .transform(attributes.extract_list_attributes)
        .transform(attributes.decode_categories, code_labels)
        .transform(attributes.extract_media_seller)
    )
    # Pack the finalized columns into a struct so that the join and later steps copy them as a single value.
    final_cols = [name for name in extracted.columns if name not in parsed.columns]
    details = extracted.select(*parsed.columns, struct(*final_cols).alias("_final"))
    classified = classify_summaries(summaries, details)
    normalized = (
        resolve_identity(classified, code_labels, base_url)
        .select("*", "_final.*")
        .withColumns(
            {
                "updated_at": col("scraped_at"),
                "currency": lit(DEFAULT_CURRENCY),
                **dict.fromkeys(
                    ("municipality", "neighborhood", "street"), lit(None).cast("string")
                ),
                # Treat a missing detail as an empty one.
                **{name: coalesce(name, array()) for name in attributes.LIST_LABELS},
                "photo_count": coalesce("photo_count", lit(0)),
                "seller_type": coalesce("seller_type", lit("private")),
            }
        )
        .transform(with_rejected_json)
    )
    columns = [
        *QUARANTINE_SCHEMA.names,
        *payloads.DETAIL_STAMP,
        "outcome",
        *schemas.LISTING.names,
    ]
    return normalized.selectExpr(*dict.fromkeys(columns))


def with_rejected_json(classified: DataFrame) -> DataFrame:
    """Add ``summary_json`` to failed summaries so that they can be inspected and repaired."""
    return classified.withColumn(
        "summary_json", when(col("outcome") == "failed", to_json("summary"))
    )


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("outcome") == "failed").select(*QUARANTINE_SCHEMA.names)


def select_saved_rows(
    outcomes: DataFrame, market: Market, *extra_cols: str
) -> DataFrame:
    """Return the market's accepted summaries in its table schema, followed by the summary key and ``extra_cols``."""
    saved = outcomes.filter((col("outcome") == "saved") & in_market(market))
    return schemas.as_table(saved, market, *payloads.SUMMARY_KEY, *extra_cols)


def select_saved_observations(
    outcomes: DataFrame, market: Market, *extra_cols: str
) -> DataFrame:
    """Return the market's accepted summaries, ready to upsert into its table."""
    arrival_cols = (*payloads.SUMMARY_KEY, *payloads.DETAIL_STAMP)
    saved = select_saved_rows(outcomes, market, *payloads.DETAIL_STAMP, *extra_cols)
    return upsert.add_arrival_columns(saved, *map(col, arrival_cols)).drop(
        *arrival_cols
    )
