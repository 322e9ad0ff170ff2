"""Column expressions for document texts and ids."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    transform,
    translate,
    when,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """Return the UTF-8 bytes of ``text``, or empty bytes if it is null."""
    return coalesce(text.cast("binary"), lit(b""))


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in the open interval (0, 1) that is reproducible across runs."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the id string modulo ``num_folds``, so other tools can reproduce the split."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
