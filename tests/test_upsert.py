"""Tests for upserting observations into one row per listing."""

from __future__ import annotations

import random

import pytest

from flatlens import schemas
from flatlens.markets import RENT, SALE
from flatlens.operators import upsert
from flatlens.sources.keyed_tables import ListingTable
from tests.samples import (
    FLAT_SCHEMA,
    OBSERVATION_SCHEMA,
    at,
    flat,
    make_df,
    make_observation,
    rental,
)
from tests.support import assert_same_rows, index_by_key


def run_upsert(spark, existing_rows, observations, market=SALE):
    target_df = make_df(spark, schemas.table_schema(market), existing_rows)
    return upsert.upsert_listings(
        target_df,
        make_df(spark, schemas.observation_schema(market), observations),
        market,
    )


def test_refreshed_columns_use_latest_observation_and_others_use_earliest(spark):
    existing_rows = [flat(1, price=100, floor=3, lift=True), flat(2, price=7)]
    observations = [
        make_observation(1, 1, at(1), price=90, floor=None, lift=False),
        make_observation(2, 3, at(2)),
    ]
    rows = index_by_key(run_upsert(spark, existing_rows, observations))
    assert [rows[1][name] for name in ("price", "floor", "lift")] == [90, None, True]
    assert (rows[1]["scraped_at"], rows[1]["updated_at"]) == (at(0), at(1))
    assert rows[2]["price"] == 7
    assert rows[3]["scraped_at"] == rows[3]["updated_at"] == at(2)


def test_late_arriving_observation_updates_only_first_seen_columns(spark):
    rows = index_by_key(
        run_upsert(
            spark,
            [flat(1, price=100, lift=True)],
            [make_observation(1, 1, at(-1), price=90, lift=None)],
        )
    )
    assert [
        rows[1][name] for name in ("price", "lift", "scraped_at", "updated_at")
    ] == [100, None, at(-1), at(0)]


def test_timestamp_ties_treat_existing_row_as_earliest_and_last_arrival_as_latest(
    spark,
):
    observations = [
        make_observation(arrival, 1, at(0), price=arrival, seller_id=arrival)
        for arrival in (2, 3, -1)
    ]
    rows = index_by_key(
        run_upsert(spark, [flat(1, price=100, seller_id=100)], observations)
    )
    assert (rows[1]["price"], rows[1]["seller_id"]) == (3, 100)


@pytest.mark.parametrize(("market", "expected"), [(SALE, "old"), (RENT, "new")])
def test_furnished_is_updated_only_for_rentals(spark, market, expected):
    result_df = run_upsert(
        spark,
        [rental(1, furnished="old")],
        [make_observation(1, 1, at(1), furnished="new")],
        market,
    )
    assert index_by_key(result_df)[1]["furnished"] == expected


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, tmp_path):
    rng = random.Random(1)
    existing_rows = [
        flat(key, scraped_at=at(1), updated_at=at(2), price=key, seller_id=key)
        for key in range(0, 400, 2)
    ]
    observations = [
        make_observation(
            i,
            rng.randrange(12),
            at(rng.randrange(4)),
            price=rng.choice([None, i]),
            seller_id=i,
        )
        for i in range(90)
    ]
    table = ListingTable(
        spark,
        str(tmp_path),
        SALE,
        start_from=make_df(spark, FLAT_SCHEMA, existing_rows),
    )
    for batch in (
        observations[60:],
        observations[:30],
        [],
        observations[20:70],
        observations[:30],
    ):
        table.upsert(
            upsert.observations_to_merge_input(
                make_df(spark, OBSERVATION_SCHEMA, batch)
            )
        )
    assert_same_rows(table.rows(), run_upsert(spark, existing_rows, observations))


def test_counts_changes_per_run(spark):
    existing_rows = [flat(1), flat(2, updated_at=at(5))]
    first_run = [
        make_observation(1, 1, at(0)),
        make_observation(2, 2, at(1)),
        make_observation(3, 3, at(2)),
    ]
    second_run = [
        make_observation(4, 3, at(1), run_id=2),
        make_observation(5, 3, at(3), run_id=2),
    ]
    changes_df = upsert.count_run_changes(
        make_df(spark, FLAT_SCHEMA, existing_rows),
        make_df(spark, OBSERVATION_SCHEMA, first_run * 2 + second_run),
    )
    assert sorted(map(tuple, changes_df.collect())) == [
        (1, at(0), at(2), 3, 3, 0, 2, 1),
        (2, at(1), at(3), 2, 1, 1, 0, 0),
    ]
