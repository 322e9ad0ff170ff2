"""Constant arrays and lookup tables."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    crc32,
    from_json,
    get,
    lit,
    map_from_arrays,
    try_element_at,
)

_ENTRIES_PER_BUCKET = 4


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def look_up(mapping: Mapping, key: Column, key_type: str, value_type: str) -> Column:
    """Return ``mapping[key]``, or null if the key is missing. Catalyst constant-folds the map."""
    map_col = map_from_arrays(
        constant_array(mapping.keys(), key_type),
        constant_array(mapping.values(), value_type),
    )
    return try_element_at(map_col, key)


def look_up_text(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    """Like :func:`look_up`, but for a potentially large mapping with string keys.

    Spark map lookups are linear scans, so the mapping is split into small buckets by the CRC32 of the key.
    """
    buckets: list[dict] = [
        {} for _ in range(max(1, math.ceil(len(mapping) / _ENTRIES_PER_BUCKET)))
    ]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        get(constant_array(buckets, f"map<string, {value_type}>"), bucket_index), key
    )
