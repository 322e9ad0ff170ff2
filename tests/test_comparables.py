"""Tests for finding the nearest same-layout listings, against hand-computed and brute-force results."""

from __future__ import annotations

import math
import random

import pytest

from flatlens import schemas
from flatlens.markets import RENT
from flatlens.operators import comparables, features
from flatlens.operators.joins import ROWS_PER_SPLIT
from flatlens.plans import market, market_sql
from tests.samples import FLAT_SCHEMA, flat, listings, rental, write
from tests.support import assert_same_rows, index_by_key, run_duckdb_query


def make_flat_to_north(hash_id: int, offset_m: float, **columns: object) -> dict:
    return flat(
        hash_id, latitude=round(50 + math.degrees(offset_m / 6_371_000), 7), **columns
    )


def test_compares_rounded_distances_and_breaks_ties_by_lowest_id(spark):
    rows = [
        make_flat_to_north(1, 0, price=6_000_000),
        make_flat_to_north(2, 300.4, price=2_000_000),
        make_flat_to_north(3, -299.6, price=4_000_000),
        make_flat_to_north(4, 0, price=9_000_000, district="Praha 9"),
        make_flat_to_north(5, 1_000.4, price=8_000_000, usable_area=25),
        make_flat_to_north(6, -1_000.6),
        make_flat_to_north(7, 0, title="Byt 3+1 50 m²"),
        make_flat_to_north(8, 0, title="Byt 50 m²"),
        make_flat_to_north(9, 0, price=100_000),
        make_flat_to_north(10, 0, longitude=None),
        rental(11, latitude=50),
    ]
    actual = index_by_key(
        comparables.comparable_listings(
            features.serving_features(listings(spark, *rows))
        )
    )
    assert sorted(actual) == [1, 2, 3, 4, 5, 6, 7, 11]
    assert list(actual[1].values())[3:] == [
        [4, 2, 3, 5],
        1_000,
        6_500_000,
        pytest.approx(6 / 6.5),
    ]
    assert (
        list(actual[7].values())[3:]
        == list(actual[11].values())[3:]
        == [[], None, None, None]
    )


def test_matches_reference_sql_for_dense_sparse_polar_and_antimeridian_points(
    spark, configure, tmp_path
):
    configure(ROWS_PER_SPLIT.setting, 50)
    rng = random.Random(4)
    points = [(50.08, 14.45)] * 400
    for stddev in (1e-5, 1e-3, 5e-2):
        points += [
            (rng.gauss(50.08, stddev), rng.gauss(14.45, stddev)) for _ in range(200)
        ]
    points += [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points += [
        (rng.gauss(0, 0.005), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
        for _ in range(20)
    ]
    rows = [
        flat(i, latitude=f"{lat:.7f}", longitude=f"{lon:.7f}", price=10**6 + i)
        for i, (lat, lon) in enumerate(points)
    ]
    write(tmp_path / "flats.parquet", FLAT_SCHEMA, rows)
    write(tmp_path / "rentals.parquet", schemas.table_schema(RENT), [])
    expected = run_duckdb_query(market_sql.COMPARABLE_LISTINGS, tmp_path)
    assert_same_rows(market.comparable_listings(spark, str(tmp_path)), expected)
