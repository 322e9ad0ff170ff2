"""Tests for joining verdicts back to the corpus: equivalence to a plain join, and shuffle volume."""

from __future__ import annotations

import pytest

from flatlens.llm.verdicts import MAX_SCREEN_WORDS, join_verdicts
from flatlens.operators.joins import MAX_BROADCAST_ROWS
from flatlens.session import checkpoint_to_shared_dir
from tests.llm.corpus import collect_row_counts, measure_shuffle_write


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr(
        "struct(nullif(id DIV 2, 0) AS doc_id, 7L AS text_hash) AS key", "id AS row"
    )


@pytest.fixture
def verdicts(rows):
    return checkpoint_to_shared_dir(
        rows.filter("row % 50 = 0").selectExpr("key", "-row AS verdict")
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "screen_words"),
    [(400, 0), (0, 1_000), (0, 25), (0, 24)],
    ids=["broadcast", "screen", "full screen", "shuffle"],
)
def test_all_join_strategies_match_plain_join(
    configure, rows, verdicts, how, broadcast_rows, screen_words
):
    configure(MAX_BROADCAST_ROWS.setting, broadcast_rows)
    configure(MAX_SCREEN_WORDS.setting, screen_words)
    actual_df = join_verdicts(rows, verdicts, how)
    expected_df = rows.join(verdicts, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and collect_row_counts(
        actual_df
    ) == collect_row_counts(expected_df)


def test_join_shuffles_few_unmatched_rows(configure, rows, verdicts):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure("spark.sql.adaptive.enabled", False)
    min_records = verdicts.count() + rows.join(verdicts, "key").count()
    assert (
        min_records
        <= measure_shuffle_write(join_verdicts(rows, verdicts, "left_anti"), "Records")
        < min_records + 200
    )
