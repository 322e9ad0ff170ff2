"""Column extraction from the attribute list, images and seller of a listing's detail payload.

Attributes are an ordered list of label and value pairs, in which a value may be text, a number, a boolean
or a list. Every operator here takes the output of :func:`~flatlens.operators.payloads.parse_details` and
adds columns to it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from flatlens.frames import with_expensive_column
from flatlens.functions.json_values import Json, scalar, scalar_text
from flatlens.functions.literals import look_up
from flatlens.functions.text import is_any_word, null_if_empty
from flatlens.markets import MARKETS, RENT, in_market
from flatlens.operators.payloads import attribute_items, parsed_body

CodeLabels = Mapping[str, Mapping[int, str]]

# Output column names mapped to the site's attribute labels.
TEXT_LABELS = {
    "energy_class": "Energetická náročnost budovy",
    "heating": "Topení",
    "water": "Voda",
    "sewage": "Odpad",
    "encumbrance": "Věcné břemeno",
    "location_type": "Umístění objektu",
    "electricity": "Elektřina",
    "move_in_date": "Datum nastěhování",
}
FLAG_LABELS = {
    "lift": "Výtah",
    "cellar": "Sklep",
    "garage": "Garáž",
    "parking": "Parkování",
    "balcony": "Balkon",
    "terrace": "Terasa",
    "loggia": "Lodžie",
    "gas": "Plyn",
}
RENT_BALCONY_LABEL = "Balkón"
LIST_LABELS = {"equipment_details": "Vybavení bytu", "telco": "Telekomunikace"}
CODED_LABELS = {
    "building_type": "Stavba",
    "building_condition": "Stav objektu",
    "ownership_type": "Vlastnictví",
    "furnished": "Vybavení",
}

# Values parsed as true (case-insensitive).
YES_WORDS = ("ano", "true", "1", "yes")


def with_items(details: DataFrame) -> DataFrame:
    """Add the attribute list as ``items`` if that column is missing. All attributes are then read from it."""
    return (
        details
        if "items" in details.columns
        else with_expensive_column(details, "items", attribute_items())
    )


def pivot_attributes(
    details: DataFrame,
    labels: Mapping[str, str],
    convert: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add one column per entry of ``labels``, which maps column names to attribute labels.

    The first item with a matching label is used, even if its value is null. For a list, the value of its first
    element is used. Each column is a :func:`~flatlens.functions.json_values.scalar`, with ``convert`` applied if given.
    """

    def unwrap_list(value: Column) -> Column:
        return when(
            Json(value).is_list(), Json(value).at(0, "value").variant()
        ).otherwise(value)

    def to_scalar(value: Column, position: Column) -> Column:
        paths = (
            format_string(path, position - 1)
            for path in ("$.items[%d].value[0].value", "$.items[%d].value")
        )
        return when(
            value.isNotNull(), scalar(Json(value), _raw_value_text(Json(value), *paths))
        )

    # Look up the labels in a separate projection: inside a lambda the lookup would run in slow interpreted mode.
    positions = array(
        *(array_position("items.name", label) for label in labels.values())
    )
    with_positions = with_items(details).withColumn("_positions", positions)
    values = zip_with(
        transform(transform("_positions", _value_at), unwrap_list),
        "_positions",
        to_scalar,
    )
    return _array_to_columns(
        with_positions, labels, transform(values, convert) if convert else values
    ).drop("_positions")


def _value_at(position: Column) -> Column:
    """Return the item value at a 1-based ``array_position`` result, or null for 0 (not found)."""
    return get("items", (position - 1).cast("int"))["value"]


def _raw_value_text(value: Json, *paths: Column) -> Column:
    return value.as_written(col("body"), "value", *paths)


def _array_to_columns(
    details: DataFrame, names: Iterable[str], values: Column
) -> DataFrame:
    """Add the elements of an array as columns. One lambda over an array keeps the generated code small."""
    columns = {name: expr(f"_values[{i}]") for i, name in enumerate(names)}
    return details.withColumn("_values", values).withColumns(columns).drop("_values")


def mask_other_market_columns(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Return ``columns`` with each market-specific column set to null for rows of the other market."""
    market_by_column = {
        name: market for market in MARKETS for name in market.own_columns
    }
    return {
        name: (
            when(in_market(market_by_column[name]), column)
            if name in market_by_column
            else column
        )
        for name, column in columns.items()
    }


def extract_text_attributes(details: DataFrame) -> DataFrame:
    """Add the attributes that are stored as text, unchanged."""
    pivoted = pivot_attributes(details, TEXT_LABELS, scalar_text)
    return pivoted.withColumns(
        mask_other_market_columns({name: col(name) for name in TEXT_LABELS})
    )


def extract_amenity_flags(details: DataFrame) -> DataFrame:
    """Add the eight amenity flags, null when missing. Rentals also use an alternate spelling of the balcony label."""
    labels = {**FLAG_LABELS, "_balcony": RENT_BALCONY_LABEL}
    flags = pivot_attributes(
        details, labels, lambda value: is_any_word(value["text"], *YES_WORDS)
    )
    balcony = when(in_market(RENT) & col("_balcony"), True).otherwise(col("balcony"))
    return flags.withColumn("balcony", balcony).drop("_balcony")


def extract_list_attributes(details: DataFrame) -> DataFrame:
    """Add the equipment and telecom lists, each from the first matching item whose value is a list or missing."""

    def label_if_list(item: Column) -> Column:
        return when(
            item["value"].isNull() | Json(item["value"]).is_list(), item["name"]
        )

    def to_string_array(value: Column, position: Column) -> Column:
        def element_to_string(element: Column, index: Column) -> Column:
            path = format_string("$.items[%d].value[%d].value", position - 1, index)
            flag = Json(element).boolean()
            return coalesce(
                Json(element).string(),
                when(flag, "True").when(~flag, "False"),
                _raw_value_text(Json(element), path),
                when(element.isNull(), "").otherwise("None"),
            )

        elements = Json(value).cast("array<struct<value: variant>>")["value"]
        return coalesce(transform(elements, element_to_string), array())

    list_labels = transform("items", label_if_list)
    positions = array(
        *(array_position("_list_labels", label) for label in LIST_LABELS.values())
    )
    with_positions = (
        with_items(details)
        .withColumn("_list_labels", list_labels)
        .withColumn("_positions", positions)
    )
    lists = zip_with(transform("_positions", _value_at), "_positions", to_string_array)
    return _array_to_columns(with_positions, LIST_LABELS, lists).drop(
        "_list_labels", "_positions"
    )


def decode_categories(details: DataFrame, code_labels: CodeLabels) -> DataFrame:
    """Add the coded attributes, mapping known numeric codes to labels (``true`` is 1) and keeping the rest as text."""

    def parse_code(value: Column) -> Column:
        kind, text = value["kind"], value["text"]
        code = when(kind == "number", text.try_cast("double")).when(
            (kind == "boolean") & (text == "true"), 1.0
        )
        return struct(code.alias("code"), scalar_text(value).alias("text"))

    def decode_column(name: str) -> Column:
        label = look_up(
            code_labels.get(name, {}), col(f"{name}.code"), "double", "string"
        )
        return coalesce(label, f"{name}.text")

    pivoted = pivot_attributes(details, CODED_LABELS, parse_code)
    return pivoted.withColumns(
        mask_other_market_columns({name: decode_column(name) for name in CODED_LABELS})
    )


def extract_media_seller(details: DataFrame) -> DataFrame:
    """Add the photo count, main photo URL and seller columns. Sellers are private unless marked as an agency."""
    images = parsed_body().at("_embedded", "images")
    seller = parsed_body().at("_embedded", "seller")
    return details.withColumns(
        {
            "photo_count": coalesce(images.length(), lit(0)),
            "main_photo_url": images.at(0, "_links", "view", "href").string(),
            "seller_id": seller.at("user_id").integer(),
            "seller_name": coalesce(
                null_if_empty(seller.at("user_name").string()),
                seller.at("official_name").string(),
            ),
            "seller_type": when(seller.at("is_agency").boolean(), "agency").otherwise(
                "private"
            ),
        }
    )
