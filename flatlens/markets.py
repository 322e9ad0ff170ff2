"""Configuration for the sale and rental markets.

Operators work on DataFrames with a ``market`` column and look settings up with :func:`by_market`, so one
plan serves both markets. Where the column is a constant, as it is when a market's table is scanned,
Catalyst constant-folds the lookup and pushes the resulting bounds down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

UNKNOWN = "Unknown"

# Latitude and longitude of the city centre, and of the default point for an unknown location.
CITY_CENTER = (50.087, 14.421)
FALLBACK_POINT = (50.088, 14.420)

# Sellers who hide their price advertise it as 0 or 1.
PLACEHOLDER_PRICE = 1
MIN_AREA = 10
DEFAULT_FLOOR = 2
DEFAULT_CURRENCY = "CZK"

# Model inputs, in the order of the feature vector.
NUMERIC_FEATURES = (
    "usable_area",
    "floor",
    "latitude",
    "longitude",
    "distance_to_center_km",
    "energy_num",
)
SHARED_CATEGORICALS = (
    "disposition",
    "district",
    "neighborhood",
    "building_type",
    "building_condition",
)
FLAG_FEATURES = ("lift", "garage", "has_outdoor")


@dataclass(frozen=True)
class Market:
    """Settings of one market. Lower bounds are exclusive and upper bounds inclusive."""

    name: str
    table: str
    table_is_optional: bool
    price_column: str
    unit_price_column: str
    own_columns: tuple[str, ...]
    extra_refreshed: tuple[str, ...]
    url_segment: str
    min_real_price: int
    max_training_price: int
    max_training_area: int
    min_training_rows: int
    max_serving_price: int
    extra_categoricals: tuple[str, ...]
    highlighted_column: str
    price_unit: str
    report_unit: int
    histogram_bin: int
    default_request_area: float

    @property
    def categoricals(self) -> tuple[str, ...]:
        return SHARED_CATEGORICALS + self.extra_categoricals


SALE = Market(
    name="sale",
    table="flats",
    table_is_optional=False,
    price_column="price",
    unit_price_column="price_per_m2",
    own_columns=(
        "land_area",
        "year_built",
        "year_reconstructed",
        "ownership_type",
        "encumbrance",
    ),
    extra_refreshed=(),
    url_segment="prodej",
    min_real_price=100_000,
    max_training_price=35_000_000,
    max_training_area=250,
    min_training_rows=0,
    max_serving_price=45_000_000,
    extra_categoricals=("ownership_type",),
    highlighted_column="ownership_type",
    price_unit="CZK",
    report_unit=1_000_000,
    histogram_bin=500_000,
    default_request_area=40.0,
)

RENT = Market(
    name="rent",
    table="rentals",
    table_is_optional=True,
    price_column="monthly_rent",
    unit_price_column="rent_per_m2",
    own_columns=("location_type", "electricity", "move_in_date"),
    extra_refreshed=("furnished",),
    url_segment="pronajem",
    min_real_price=3_000,
    max_training_price=100_000,
    max_training_area=300,
    min_training_rows=20,
    max_serving_price=100_000,
    extra_categoricals=("furnished", "location_type"),
    highlighted_column="furnished",
    price_unit="CZK/mo",
    report_unit=1_000,
    histogram_bin=2_000,
    default_request_area=50.0,
)

MARKETS = (SALE, RENT)
MARKETS_BY_NAME = {market.name: market for market in MARKETS}

CATEGORICAL_FEATURES = (
    SHARED_CATEGORICALS + SALE.extra_categoricals + RENT.extra_categoricals
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + FLAG_FEATURES


def in_market(market: Market) -> Column:
    """Return a predicate that matches the rows of ``market``."""
    return col("market") == market.name


def by_market(get_setting: Callable[[Market], object]) -> Column:
    """Return the value or column that ``get_setting`` gives for each row's market."""
    return when(in_market(SALE), get_setting(SALE)).when(
        in_market(RENT), get_setting(RENT)
    )
