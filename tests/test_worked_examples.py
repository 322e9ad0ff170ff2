"""Tests for catalog queries on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from flatlens import schemas
from flatlens.markets import RENT
from flatlens.operators import features
from flatlens.plans.catalog import QUERIES
from tests.samples import (
    FLAT_SCHEMA,
    make_detail_fetch,
    flat,
    items,
    listings,
    make_page_fetch,
    rental,
    summary,
    make_model_term,
    write,
    write_landing,
)

MILLION = 1_000_000


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that queries the given rows. The sale model always predicts 4 million; there is no rent model."""

    def run_query(query_name, columns, flats=(), rentals=(), filters=()):
        write(tmp_path / "flats.parquet", FLAT_SCHEMA, flats)
        write(tmp_path / "rentals.parquet", schemas.table_schema(RENT), rentals)
        write(tmp_path / "saved_filters.parquet", schemas.SAVED_FILTERS, filters)
        write(
            tmp_path / "model_terms.parquet",
            schemas.MODEL_TERMS,
            [make_model_term("intercept", math.log1p(4 * MILLION))],
        )
        rows = (
            QUERIES[query_name](spark, str(tmp_path)).select(*columns.split()).collect()
        )
        return sorted(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_query


def test_best_deals_returns_top_ten_underpriced_with_ties_broken_by_id(run):
    flats = [flat(i, price=3 * MILLION) for i in range(1, 12)] + [
        flat(20, price=100_001),
        flat(21, price=100_000),
    ]
    flats += [flat(30, price=MILLION, district=None), flat(31, district="Praha 1")]
    actual = run(
        "best_deals_by_district", "deal_rank hash_id delta", flats, [rental(40)]
    )
    assert actual == [(1, 20, -0.975), *((i + 1, i, -0.25) for i in range(1, 10))]


def test_seller_pricing_uses_median_price_ratio(run):
    seller_prices = {
        1: (7, 2),
        2: (7, 3),
        3: (7, 6),
        4: (7, 20),
        5: (8, 5),
        6: (8, 0.1),
        7: (None, 1),
    }
    flats = [
        flat(i, seller_id=seller, price=int(millions * MILLION))
        for i, (seller, millions) in seller_prices.items()
    ]
    actual = run(
        "seller_pricing",
        "seller_id listings underpriced median_ratio market_share",
        flats,
    )
    assert actual == [(7, 4, 2, 1.125, 0.8), (8, 1, 0, 1.25, 0.2)]


def test_price_index_groups_by_first_seen_month(run):
    first_seen = {
        2: datetime(2025, 1, 1),
        5: datetime(2025, 1, 31, 23, 59, 59),
        6: datetime(2025, 2, 1),
    }
    flats = [
        flat(millions, price=millions * MILLION, scraped_at=timestamp)
        for millions, timestamp in first_seen.items()
    ]
    actual = run(
        "monthly_price_index",
        "month listings underpriced price_index",
        [*flats, flat(9, price=1)],
    )
    assert actual == [(date(2025, 1, 1), 2, 1, 0.875), (date(2025, 2, 1), 1, 0, 1.5)]


def test_unit_prices_exclude_placeholder_prices_and_null_districts(run):
    flats = [
        flat(1, price=5_000),
        flat(2, price=10_000),
        flat(3, price=45_000),
        flat(4, price=1),
    ]
    flats += [
        flat(5, price=20_000, district="Praha 1", usable_area=None),
        flat(6, district=None),
    ]
    actual = run(
        "unit_price_by_district",
        "district listings mean_unit_price median_unit_price price_index",
        flats,
    )
    assert actual == [
        ("Praha 1", 1, 400, 400, 1.333333),
        ("Praha 3", 3, 400, 200, 0.666667),
    ]


def test_facet_ranges_truncate_min_and_max_of_served_listings(run):
    flats = [
        flat(1, price=0, usable_area=10.9),
        flat(2, price=45 * MILLION, usable_area=99.99),
    ]
    flats += [
        flat(3, price=45 * MILLION + 1, usable_area=500),
        flat(4, usable_area=10),
        flat(5, price=None),
    ]
    assert run(
        "facet_ranges", "market min_price max_price min_area max_area", flats
    ) == [("sale", 0, 45e6, 10, 99)]


def test_completeness_counts_zeros_and_empty_strings_as_present(run):
    flats = [
        flat(1, price=0, floor=0, energy_class=""),
        flat(2, price=None, latitude=None),
        flat(3, longitude=None),
    ]
    actual = run(
        "column_completeness",
        "market total has_price has_area has_floor has_btype has_energy has_geo",
        flats,
    )
    assert actual == [("rent", 0, 0, 0, 0, 0, 0, 0), ("sale", 3, 2, 3, 1, 0, 1, 2)]


def test_heatmap_unit_price_bounds_are_inclusive(run):
    flats = [
        flat(i, price_per_m2=unit_price)
        for i, unit_price in enumerate([49_999.99, 50_000, 300_000, 300_000.01, None])
    ]
    flats += [
        flat(5, price_per_m2=99_000, latitude=None),
        flat(6, price_per_m2=99_000, longitude=None),
    ]
    assert run("heatmap_points", "hash_id", flats, [rental(7, rent_per_m2=99_000)]) == [
        (1,),
        (2,),
        (6,),
    ]


def test_vocabulary_is_ordered_by_feature_then_code_point(run):
    flats = [
        flat(i, district=name) for i, name in enumerate(["Ž", "a", "Z", "a", None])
    ] + [flat(9, price=1)]
    assert run(
        "category_vocabulary", "vector_index feature category listings", flats
    ) == [
        (6, "disposition", "2+kk", 5),
        (7, "district", "Unknown", 1),
        (8, "district", "Z", 1),
        (9, "district", "a", 2),
        (10, "district", "Ž", 1),
        (11, "neighborhood", "Žižkov", 5),
        (12, "building_type", "Unknown", 5),
        (13, "building_condition", "Unknown", 5),
        (14, "ownership_type", "Unknown", 5),
    ]


def test_feature_vectors_scale_by_training_stats_and_ignore_unseen_categories(run):
    flats = [
        flat(1, usable_area=40, floor=1, district="A", lift=True),
        flat(2, usable_area=60, floor=5, district="B"),
    ]
    serving_only = flat(
        3,
        price=1,
        usable_area=80,
        floor=None,
        district="C",
        longitude=None,
        terrace=True,
    )
    assert run(
        "feature_vectors",
        "hash_id vector_size z_area z_floor z_longitude ones",
        [*flats, serving_only],
    ) == [
        (1, 16, -1, -1, 0, [6, 7, 9, 10, 11, 12, 13]),
        (2, 16, 1, 1, 0, [6, 8, 9, 10, 11, 12]),
        (3, 16, 3, -0.5, 0, [6, 9, 10, 11, 12, 15]),
    ]


def test_fill_rates_use_saved_summaries_and_count_false_as_filled(run, tmp_path):
    page_fetch = make_page_fetch(
        1,
        summary(1),
        summary(2),
        summary(3),
        summary(4),
        summary(5, price=1),
        summary(None),
    )
    write_landing(
        tmp_path,
        [page_fetch],
        [make_detail_fetch(10 + i, i, items(("Výtah", False))) for i in (1, 5)],
    )
    rates = {
        name: metrics
        for name, *metrics in run(
            "column_fill_rates", "column_name saved filled fill_rate"
        )
    }
    assert sorted(rates) == sorted(FLAT_SCHEMA.names)
    assert (rates["price"], rates["lift"], rates["street"]) == (
        [4, 4, 1],
        [4, 1, 0.25],
        [4, 0, 0],
    )


def test_market_kpis_cover_every_filter_with_inclusive_bounds(run):
    flats = [
        flat(i, price=i * MILLION, usable_area=20 * i, lift=i == 3)
        for i in (1, 2, 3, 4)
    ]
    filter_settings = [
        {"min_price": 2 * MILLION, "max_price": 3 * MILLION},
        {"min_area": 20, "max_area": 40, "districts": ["Praha 3", "Praha 3"]},
        {"need_lift": True, "districts": []},
        {"min_price": 2, "max_price": 1},
        {"market": "rent"},
    ]
    filters = [
        {"filter_id": i, "market": "sale", **overrides}
        for i, overrides in enumerate(filter_settings)
    ]
    actual = run(
        "market_kpis",
        "filter_id listings mean_area mean_price mean_predicted",
        flats,
        [rental(9)],
        filters,
    )
    assert actual[:3] == [(0, 2, 50, 2.5, 4), (1, 2, 30, 1.5, 4), (2, 1, 60, 3, 4)]
    assert actual[3:] == [(3, 0, None, None, None), (4, 1, 50, 20, None)]


def test_area_formatting_rounds_the_binary_float_value(run):
    expected = {
        55: "55.0",
        55.15: "55.1",
        55.25: "55.2",
        55.45: "55.5",
        55.75: "55.8",
        1_200: "1200.0",
    }
    flats = [flat(i, usable_area=area) for i, area in enumerate(expected)]
    assert run("sale_dashboard", "usable_area area_text", flats) == [
        (area, f"{expected[area]} m²") for area in expected
    ]
