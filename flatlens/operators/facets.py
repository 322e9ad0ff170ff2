"""Faceted search for the dashboard: the available filter options and the filtering of served listings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from flatlens.markets import RENT, UNKNOWN, in_market
from flatlens.operators.joins import lookup_join, broadcast_join_on_market
from flatlens.operators.ordering import number_rows

# The option label for a missing building condition.
NO_CONDITION = "None"

# Values excluded from each facet's options.
HIDDEN_VALUES = {
    "district": (UNKNOWN,),
    "neighborhood": (UNKNOWN,),
    "condition": ("", "nan"),
    "energy": ("", "nan"),
    "furnishing": ("", "nan", UNKNOWN),
}


def _facet_value(facet: str) -> Column:
    """Return the expression for a served listing's value of ``facet``."""
    match facet:
        case "condition":
            return coalesce("building_condition", lit(NO_CONDITION))
        case "energy":
            return col("energy_class")
        case "furnishing":
            return when(in_market(RENT), coalesce("furnished", lit(UNKNOWN)))
    return col(facet)


def _is_selectable(facet: str) -> Column:
    return ~_facet_value(facet).isin(*HIDDEN_VALUES[facet])


def facet_ranges(listings: DataFrame) -> DataFrame:
    """Return the bounds of the price and area sliders per market. Areas are truncated to integers."""
    return listings.groupBy("market").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("usable_area").try_cast("bigint").alias("min_area"),
        F.max("usable_area").try_cast("bigint").alias("max_area"),
    )


def facet_values(listings: DataFrame) -> DataFrame:
    """Return each facet's options, numbered in code point order. Free-text neighbourhoods may have high cardinality."""
    selectable = listings.withColumns(
        {
            facet: when(_is_selectable(facet), _facet_value(facet))
            for facet in HIDDEN_VALUES
        }
    )
    options = (
        selectable.unpivot("market", list(HIDDEN_VALUES), "facet", "facet_value")
        .dropna()
        .distinct()
    )
    numbered = number_rows(options, ["market", "facet"], ["facet_value"], "value_no")
    return numbered.withColumn("value_no", col("value_no").cast("int"))


def apply_default_filters(listings: DataFrame) -> DataFrame:
    """Apply the dashboard's default filters: full slider ranges and every option selected.

    This still excludes listings with hidden facet values or an area above the truncated maximum. A facet with
    no options is ignored.
    """
    facets = ("district", "condition", "furnishing")
    defaults = listings.groupBy("market").agg(
        struct(
            (F.max("usable_area") - F.max("usable_area") % 1).alias("max_area"),
            *(
                (count_if(_is_selectable(facet)) == 0).alias(f"no_{facet}")
                for facet in facets
            ),
        ).alias("_opening")
    )
    conditions = (
        _is_selectable(facet) | col(f"_opening.no_{facet}") for facet in facets
    )
    predicate = reduce(
        operator.and_, conditions, col("usable_area") <= col("_opening.max_area")
    )
    return (
        broadcast_join_on_market(listings, defaults).filter(predicate).drop("_opening")
    )


def filter_listings(listings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per served listing and matching filter, with its ``filter_id``.

    Bounds are inclusive, and null means unbounded. An empty or null list is ignored, with one exception: if
    any rental has a known furnishing, an empty list of furnishings matches no rentals.

    Filters are keyed by each of their districts, or by a wildcard if they have none, so a listing is
    joined only to the filters that can match its market and district.
    """

    def to_district_key(district: Column) -> Column:
        return concat(lit("in "), district)

    wildcard = lit("anywhere")
    district_keys = transform(array_distinct("districts"), to_district_key)
    join_key = explode(
        when(array_size("districts") > 0, district_keys).otherwise(array(wildcard))
    )
    keyed_filters = filters.select(
        "filter_id", "market", struct("*").alias("_filter"), join_key.alias("_place")
    )
    keyed_listings = listings.withColumn(
        "_place", explode(array(wildcard, to_district_key(col("district"))))
    )
    candidates = lookup_join(
        keyed_listings,
        keyed_filters,
        ["market", "_place"],
        spread_by=["hash_id"],
        how="inner",
    )

    def is_in_range(column: str, min_field: str, max_field: str) -> Column:
        return expr(
            f"({column} < _filter.{min_field} OR {column} > _filter.{max_field}) IS NOT TRUE"
        )

    def is_selected(facet: str, filter_field: str) -> Column:
        return array_contains(f"_filter.{filter_field}", _facet_value(facet))

    def is_unset(filter_field: str) -> Column:
        return expr(f"(array_size(_filter.{filter_field}) > 0) IS NOT TRUE")

    conditions = [
        is_in_range("price", "min_price", "max_price"),
        is_in_range("usable_area", "min_area", "max_area"),
        is_unset("conditions") | is_selected("condition", "conditions"),
        is_unset("energy_classes") | is_selected("energy", "energy_classes"),
        expr("_filter.need_lift IS NOT TRUE OR lift = 1"),
        expr("_filter.need_garage IS NOT TRUE OR garage = 1"),
    ]
    if not listings.filter(in_market(RENT) & _is_selectable("furnishing")).isEmpty():
        conditions.append(
            ~in_market(RENT)
            | isnull("_filter.furnishings")
            | is_selected("furnishing", "furnishings")
        )
    return candidates.filter(reduce(operator.and_, conditions)).drop(
        "_filter", "_place"
    )
