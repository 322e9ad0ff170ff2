"""Join verdicts for a subset of documents back to the full corpus, without shuffling the other documents' texts."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from flatlens.operators.screens import MAX_SCREEN_WORDS, bloom_filter_join

__all__ = ["MAX_SCREEN_WORDS", "join_verdicts"]


def join_verdicts(
    df: DataFrame, verdicts: DataFrame, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Join ``df`` to materialized ``verdicts`` on ``key`` via :func:`~flatlens.operators.screens.bloom_filter_join`."""
    return bloom_filter_join(df, verdicts, ["key"], how)
