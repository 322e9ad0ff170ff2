"""Bloom filter joins: join wide rows to a narrow lookup table while avoiding a shuffle of unmatched rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from flatlens.operators.joins import broadcast_if_small
from flatlens.session import Threshold, checkpoint_to_shared_dir

# Maximum size of the broadcast Bloom filter in words. Each word is one row of two longs.
MAX_SCREEN_WORDS = Threshold("spark.flatlens.maxScreenWords", 1 << 21)

# The false positive rate is about 1 in 200 at the target number of keys per word, and about 1 in 6 at the maximum.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_PROBES = 4
_PROBE_BITS = 6


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "left_semi", "left_anti"],
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` on ``keys``, which must have the same types on both sides.

    The result always equals that of a regular join. A small lookup table is broadcast. For a larger one, a blocked
    Bloom filter (all of a key's bits in one 64-bit word) is broadcast instead. ``df`` is then scanned up to twice, and
    only rows that pass the filter are shuffled. A full shuffle is used only if the keys exceed the filter's capacity.
    """
    broadcast_df = broadcast_if_small(lookup_df)
    if broadcast_df is not None:
        return df.join(broadcast_df, list(keys), how)
    candidates_df, pruned_df = _split_by_bloom_filter(df, lookup_df, keys)
    joined_df = candidates_df.join(lookup_df.hint("merge"), list(keys), how)
    return (
        joined_df
        if pruned_df is None or how == "left_semi"
        else joined_df.unionByName(pruned_df, allowMissingColumns=True)
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``lookup_df``, plus any false positives, without shuffling ``df``."""
    broadcast_df = broadcast_if_small(lookup_df)
    return (
        _split_by_bloom_filter(df, lookup_df, keys)[0]
        if broadcast_df is None
        else df.join(broadcast_df, list(keys), "left_semi")
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into possible matches and definite non-matches; ``(df, None)`` if the lookup is empty or too large."""
    num_keys = lookup_df.count()
    max_words = MAX_SCREEN_WORDS.for_session_of(df)
    if not 0 < num_keys <= _MAX_KEYS_PER_WORD * max_words:
        return df, None

    word_index, mask = _bloom_word_and_mask(
        xxhash64(*keys), min(math.ceil(num_keys / _KEYS_PER_WORD), max_words)
    )
    bloom_df = checkpoint_to_shared_dir(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_df), might_match, "left_semi"), df.join(
        broadcast(bloom_df), might_match, "left_anti"
    )


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high bits of its hash) and bit mask (from the low bits)."""

    def probe_mask(probe: int) -> Column:
        position = shiftrightunsigned(key_hash, probe * _PROBE_BITS).bitwiseAND(
            (1 << _PROBE_BITS) - 1
        )
        return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

    word_index = shiftrightunsigned(key_hash, _PROBES * _PROBE_BITS) % num_words
    return word_index, reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(probe_mask, range(_PROBES))
    )
