"""Display formatting: labels, numbers with thousands separators, and map colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_number,
    least,
    lit,
    replace,
    rint,
    when,
)

FULL_CHANNEL = 255
MAP_POINT_ALPHA = 160


def delta_label(delta: Column) -> Column:
    """Format a relative difference as ``-10% [green]`` or ``+12% [red]``, using half-even rounding.

    The sign comes from the unrounded value, so a listing priced just below its prediction shows ``-0% [green]``.
    """
    is_negative = delta < 0
    percent = F.abs(rint(delta * 100)).try_cast("decimal(38,0)").cast("string")
    return concat(
        when(is_negative, "-").otherwise("+"),
        percent,
        when(is_negative, "% [green]").otherwise("% [red]"),
    )


def price_text(price: Column) -> Column:
    return format_number(price, 0)


def format_amount(price: Column, unit: str) -> Column:
    """Format a price as a whole number with its unit, such as ``1,250,000 CZK``. Nulls are preserved."""
    return concat(price_text(price), lit(f" {unit}"))


def area_text(area: Column) -> Column:
    """Format an area to one decimal place, using half-even rounding on the double's exact binary value.

    For example, 55.15 is stored just below the midpoint and rounds to 55.1.
    """
    return concat(replace(format_number(area, 1), lit(",")), lit(" m²"))


def heat_color(heat: Column) -> dict[str, Column]:
    """Map ``heat`` to RGBA channels on a gradient from green (0) through yellow to red (1)."""

    def to_channel(intensity: Column) -> Column:
        return least(floor(intensity * (2 * FULL_CHANNEL)), lit(FULL_CHANNEL)).cast(
            "int"
        )

    return {
        "red": to_channel(heat),
        "green": to_channel(1 - heat),
        "blue": lit(0),
        "alpha": lit(MAP_POINT_ALPHA),
    }
