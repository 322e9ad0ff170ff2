"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter stores the member keys and has a few false positives. The second stores those false positives and in
turn matches a few member keys. The third stores these, and so on until a filter has no false positives. The cascade
is then exact for every key in the universe it was built from, and costs a few bytes per *member* key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    bit_get,
    bit_or,
    col,
    collect_list,
    explode,
    forall,
    get,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from flatlens.session import checkpoint_to_shared_dir

MAX_BYTES = 32 * 1024 * 1024

# A false positive rate of 1/2 would minimise the cascade's size, but every level costs a few Spark jobs.
_DEEP_ERROR_RATE = 1 / 16
_WORD_BITS = 64


def _bit_position(key: Column, level: int, probe: Column, num_words: int) -> Column:
    return pmod(xxhash64(key, lit(level), probe), lit(num_words * _WORD_BITS))


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``bits`` holds its 64-bit words as a string, which Catalyst constant-folds into an array."""

    level: int
    probes: int
    words: int
    bits: str

    def may_contain(self, key: Column) -> Column:
        bits = split(lit(self.bits), ",").cast("array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            position = _bit_position(key, self.level, probe, self.words)
            word = get(bits, (position / _WORD_BITS).cast("int"))
            return bit_get(word, (position % _WORD_BITS).cast("int")) == 1

        return forall(lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @property
    def size_in_bytes(self) -> int:
        return sum(level.words for level in self.levels) * _WORD_BITS // 8

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership. The result is exact within the universe, false for null, else unreliable."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``. Both need a ``key`` column.

    Null keys are ignored and duplicates count once. The universe is scanned twice, and only the few keys that pass
    the first filter are shuffled. The cascade grows with the number of members and with the logarithm of the universe
    size. Raises ``ValueError`` if it would exceed ``max_bytes``.
    """
    included = checkpoint_to_shared_dir(members.select("key").dropna().distinct())
    candidates = universe.select("key").dropna()
    levels: list[BloomFilter] = []
    while num_keys := included.count():
        error_rate = _DEEP_ERROR_RATE
        if not levels:
            # The cascade is smallest when there are about as many false positives as member keys.
            error_rate = min(
                error_rate,
                num_keys
                / max(1, candidates.agg(approx_count_distinct("key")).first()[0]),
            )
        remaining_bytes = max_bytes - BloomCascade(tuple(levels)).size_in_bytes
        levels.append(
            _build_filter(included, num_keys, len(levels), error_rate, remaining_bytes)
        )
        positives = candidates.filter(levels[-1].may_contain(col("key")))
        if len(levels) == 1:
            # Without the checkpoint, Catalyst would join first and shuffle every occurrence of a hot key.
            positives = checkpoint_to_shared_dir(positives.distinct()).join(
                included.hint("merge"), "key", "left_anti"
            )
        included, candidates = checkpoint_to_shared_dir(positives), included
    return BloomCascade(tuple(levels))


def _build_filter(
    keys: DataFrame, num_keys: int, level: int, error_rate: float, max_bytes: int
) -> BloomFilter:
    num_probes = math.ceil(-math.log2(error_rate))
    num_words = math.ceil(num_keys * num_probes / math.log(2) / _WORD_BITS)
    if num_words * _WORD_BITS > 8 * max_bytes:
        raise ValueError(
            f"A filter of {num_keys:,} keys doesn't fit into the cascade's max_bytes."
        )
    probes = keys.select("key", explode(lit(list(range(num_probes)))).alias("probe"))
    set_bits = probes.select(
        _bit_position(col("key"), level, col("probe"), num_words).alias("position")
    ).selectExpr(
        f"position DIV {_WORD_BITS} AS word",
        f"shiftleft(1L, int(position % {_WORD_BITS})) AS bits",
    )
    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    bitmap = (
        set_bits.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    return BloomFilter(
        level,
        num_probes,
        num_words,
        bitmap.agg(array_join(sorted_words.cast("array<string>"), ",")).first()[0],
    )
