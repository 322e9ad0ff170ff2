"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from flatlens.session import Threshold, checkpoint_to_shared_dir

MAX_BROADCAST_ROWS = Threshold("spark.flatlens.maxBroadcastRows", 200_000)
MAX_BROADCAST_BYTES = Threshold("spark.flatlens.maxBroadcastBytes", 32 * 1024 * 1024)

# A key with more rows than this is a hot key and is split into buckets of about this size.
ROWS_PER_SPLIT = Threshold("spark.flatlens.rowsPerSplit", 10_000)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` with a broadcast hint, or ``None`` if it exceeds the row or byte threshold.

    Size is estimated on the executors by serializing rows to JSON; only the two totals reach the driver.
    """
    as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    num_rows, num_bytes = df.agg(count("*"), F.sum(octet_length(as_json))).first()
    can_broadcast = num_rows <= MAX_BROADCAST_ROWS.for_session_of(df) and (
        num_bytes or 0
    ) <= MAX_BROADCAST_BYTES.for_session_of(df)
    return broadcast(df) if can_broadcast else None


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Hint a materialized DataFrame for broadcast if small, else sort-merge join, overriding Catalyst's estimate."""
    broadcast_df = broadcast_if_small(df)
    return df.hint("merge") if broadcast_df is None else broadcast_df


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose ``count`` is too large for one task, for :func:`add_split_counts`, or ``None`` if none."""
    num_splits = ceil(col("count") / ROWS_PER_SPLIT.for_session_of(counts))
    hot_keys = checkpoint_to_shared_dir(
        counts.filter(num_splits > 1).select(
            struct(*keys).alias("_hot_key"), num_splits.alias("_splits")
        )
    )
    return None if hot_keys.isEmpty() else broadcast_or_shuffle(hot_keys)


def add_split_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_splits``, the number of buckets for the row's key (1 unless it is hot). Key matching is null-safe.

    If there are too many hot keys to broadcast, this is a shuffle join and adaptive execution splits large partitions.
    """
    joined = df.join(hot_keys, struct(*keys) == col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna({"_splits": 1})


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or inner shuffle join, salting the hot keys of ``df`` to distribute them across tasks.

    Only lookup rows for hot keys are replicated, once per salt value. The salt is a hash of the ``spread_by``
    columns rather than a random number, so partitioning is deterministic across task retries.
    Neither side is ever broadcast: Catalyst's estimates come from compressed files and can be far too low.

    Finding the hot keys requires a scan of ``df`` unless the caller provides precomputed per-key ``counts``.
    The counts affect only how the work is distributed, never the result.
    """
    hot_keys = find_hot_keys(
        df.groupBy(*keys).count() if counts is None else counts, keys
    )
    if hot_keys is None:
        return df.join(lookup.hint("merge"), list(keys), how)
    num_splits = col("_splits")
    salted = add_split_counts(df, keys, hot_keys).withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_splits)
    )
    replicated = add_split_counts(lookup, keys, hot_keys).withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    return (
        salted.drop("_splits")
        .join(replicated.drop("_splits").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small, such as per-group statistics.

    The lookup is checkpointed before its size is measured, so it is computed only once. If it is small, it is
    broadcast to avoid shuffling ``df``; otherwise this falls back to :func:`salted_join`.
    """
    checkpointed = checkpoint_to_shared_dir(lookup)
    broadcast_lookup = broadcast_if_small(checkpointed)
    if broadcast_lookup is not None:
        return df.join(broadcast_lookup, list(keys), how)
    return salted_join(df, checkpointed, keys, spread_by, how)


def broadcast_join_on_market(df: DataFrame, market_stats: DataFrame) -> DataFrame:
    """Left join per-market statistics. With one row per market, they are safe to broadcast without a size check."""
    return df.join(broadcast(market_stats), "market", "left")
