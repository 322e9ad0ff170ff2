"""Extract structured fields from a listing's free text: its title, address and attribute values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    substring_index,
    when,
)

# Patterns for listing text. (?U) makes \s match all Unicode whitespace, such as non-breaking spaces.
AREA_PATTERN = r"(?U)([0-9]+)\s*m"
LAYOUT_PATTERN = r"[0-9]\+(?:kk|1)|Atypický"
DISTRICT_PATTERN = r"(?U)Praha\s*(?:[0-9]+|-východ|-západ)?"
LEADING_INTEGER_PATTERN = r"(?U)^\s*(-?[0-9]+)"
ENERGY_GRADES = "ABCDEFG"
UNKNOWN_ENERGY_RANK = 4

# The characters with Unicode's White_Space property.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_any_word(text: Column, *words: str) -> Column:
    """Check whether ``text`` equals one of the ASCII ``words``, ignoring case.

    Spark's ``lower`` would first build Unicode case tables, which stalls every task on a new executor.
    """
    return text.rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, words))})\z")


def first_match(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern))


def extract_area(title: Column) -> Column:
    """Extract the first integer followed by an ``m``, so ``55,5 m²`` is parsed as 5."""
    return regexp_extract(title, AREA_PATTERN, 1).try_cast("double")


def extract_layout(title: Column) -> Column:
    """Extract the room layout, such as ``2+kk``."""
    return first_match(title, LAYOUT_PATTERN)


def extract_district(address: Column) -> Column:
    return strip(first_match(address, DISTRICT_PATTERN))


def extract_neighborhood(address: Column) -> Column:
    """Extract the text after the last hyphen in an address, or null if there is no hyphen."""
    return when(address.contains("-"), strip(substring_index(address, "-", -1)))


def leading_digits(text: Column) -> Column:
    """Extract the leading signed integer as a string, since it could overflow any integer type."""
    return null_if_empty(regexp_extract(text, LEADING_INTEGER_PATTERN, 1))


def extract_energy_grade(text: Column) -> Column:
    """Extract the first uppercase letter that is a valid energy grade."""
    return first_match(text, f"[{ENERGY_GRADES}]")


def energy_rank(grade: Column) -> Column:
    """Map grades ``A`` to ``G`` (exact match) to ranks 1 to 7. Any other value gets the middle rank."""
    position = find_in_set(grade, lit(",".join(ENERGY_GRADES)))
    return when(position > 0, position).otherwise(UNKNOWN_ENERGY_RANK)
