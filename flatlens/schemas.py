"""Explicit schemas for all data the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flatlens.markets import MARKETS, Market

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
AREA = DecimalType(8, 2)
UNIT_PRICE = DecimalType(10, 2)
COORDINATE = DecimalType(10, 7)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All listing columns in table order, using the sale table's column names.
# Each market's table omits the columns specific to the other market.
LISTING = build_schema(
    hash_id=LONG,
    listing_url=TEXT,
    scraped_at=TIME,
    updated_at=TIME,
    price=LONG,
    price_per_m2=UNIT_PRICE,
    price_note=TEXT,
    currency=TEXT,
    title=TEXT,
    description=TEXT,
    disposition=TEXT,
    usable_area=AREA,
    floor_area=AREA,
    land_area=AREA,
    district=TEXT,
    municipality=TEXT,
    neighborhood=TEXT,
    street=TEXT,
    address_full=TEXT,
    latitude=COORDINATE,
    longitude=COORDINATE,
    prague_district_num=INT,
    location_type=TEXT,
    floor=INT,
    floors_total=INT,
    building_type=TEXT,
    building_condition=TEXT,
    energy_class=TEXT,
    year_built=INT,
    year_reconstructed=INT,
    lift=FLAG,
    cellar=FLAG,
    garage=FLAG,
    parking=FLAG,
    balcony=FLAG,
    terrace=FLAG,
    loggia=FLAG,
    ownership_type=TEXT,
    encumbrance=TEXT,
    furnished=TEXT,
    equipment_details=TEXT_LIST,
    heating=TEXT,
    water=TEXT,
    sewage=TEXT,
    gas=FLAG,
    electricity=TEXT,
    telco=TEXT_LIST,
    move_in_date=TEXT,
    photo_count=INT,
    main_photo_url=TEXT,
    seller_name=TEXT,
    seller_type=TEXT,
    seller_id=LONG,
    is_new_listing=FLAG,
    tags=TEXT_LIST,
)

RESULT_PAGES = build_schema(
    fetch_id=LONG, market=TEXT, run_id=LONG, page=INT, fetched_at=TIME, body=TEXT
)

LISTING_DETAILS = build_schema(
    fetch_id=LONG, market=TEXT, run_id=LONG, hash_id=LONG, fetched_at=TIME, body=TEXT
)

CODE_LABELS = build_schema(code_list=TEXT, code=INT, label=TEXT)

MODEL_TERMS = build_schema(
    market=TEXT, feature=TEXT, category=TEXT, threshold=DOUBLE, weight=DOUBLE
)

METRICS = build_schema(listings=LONG, rmse=DOUBLE, mae=DOUBLE, mape=DOUBLE, r2=DOUBLE)

VALUATION_REQUESTS = build_schema(
    request_id=LONG,
    market=TEXT,
    requested_at=TIME,
    usable_area=DOUBLE,
    floor=INT,
    disposition=TEXT,
    district=TEXT,
    neighborhood=TEXT,
    building_type=TEXT,
    building_condition=TEXT,
    energy_class=TEXT,
    ownership_type=TEXT,
    furnished=TEXT,
    location_type=TEXT,
    lift=FLAG,
    garage=FLAG,
    has_outdoor=FLAG,
)

SAVED_FILTERS = build_schema(
    filter_id=LONG,
    market=TEXT,
    min_price=LONG,
    max_price=LONG,
    min_area=INT,
    max_area=INT,
    districts=TEXT_LIST,
    conditions=TEXT_LIST,
    energy_classes=TEXT_LIST,
    furnishings=TEXT_LIST,
    need_lift=FLAG,
    need_garage=FLAG,
)


def stored_column_names(market: Market) -> dict[str, str]:
    """Map each listing column that the market stores to its name in the market's table."""
    excluded = {
        name for other in MARKETS if other != market for name in other.own_columns
    }
    renames = {"price": market.price_column, "price_per_m2": market.unit_price_column}
    return {
        name: renames.get(name, name) for name in LISTING.names if name not in excluded
    }


def table_schema(market: Market) -> StructType:
    """Return the market's table schema: 52 columns for sale, 50 for rent."""
    return build_schema(
        **{
            stored: LISTING[name].dataType
            for name, stored in stored_column_names(market).items()
        }
    )


def observation_schema(market: Market) -> StructType:
    """Return the schema of parsed observations to merge: their IDs plus all table columns except ``updated_at``."""
    columns = {
        field.name: field.dataType
        for field in table_schema(market)
        if field.name != "updated_at"
    }
    return build_schema(observation_id=LONG, run_id=LONG, **columns)


def as_listings(table: DataFrame, market: Market) -> DataFrame:
    """Convert a market's table to the common schema: ``market`` plus all listing columns."""
    stored_names = stored_column_names(market)
    columns = [
        f"{stored_names.get(field.name) or f'CAST(NULL AS {field.dataType.simpleString()})'} AS {field.name}"
        for field in LISTING
    ]
    return table.selectExpr(f"'{market.name}' AS market", *columns)


def as_table(listings: DataFrame, market: Market, *extra: str) -> DataFrame:
    """Convert to the market's table schema (the inverse of :func:`as_listings`), appending any ``extra`` columns."""
    return listings.selectExpr(
        *(
            f"{name} AS {stored}"
            for name, stored in stored_column_names(market).items()
        ),
        *extra,
    )
