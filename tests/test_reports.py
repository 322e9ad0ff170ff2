"""Tests for listing filters, summaries, distributions and history reports."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from flatlens import schemas
from flatlens.functions import display
from flatlens.operators import facets, features, history, reports
from tests.samples import (
    OBSERVATION_SCHEMA,
    at,
    flat,
    make_df,
    listings,
    make_observation,
    rental,
)
from tests.support import index_by_key, column


def make_served_listings(spark, *rows):
    return features.prepare_served_listings(listings(spark, *rows))


def get_ids_passing_filters(spark, listings_df, *filters):
    """Return the sorted IDs of the listings that match each filter."""
    filter_rows = [
        {"filter_id": i, "market": "sale", **criteria}
        for i, criteria in enumerate(filters)
    ]
    filters_df = make_df(spark, schemas.SAVED_FILTERS, filter_rows)
    matches = (
        facets.filter_listings(listings_df, filters_df)
        .select("filter_id", "hash_id")
        .collect()
    )
    return [
        sorted(row.hash_id for row in matches if row.filter_id == i)
        for i in range(len(filters))
    ]


def test_filters(spark):
    listings_df = make_served_listings(
        spark,
        flat(1, price=100, usable_area=20, lift=True, energy_class="Třída B"),
        flat(
            2,
            price=200,
            usable_area=30.5,
            district=None,
            building_condition="Dobrý",
            garage=True,
        ),
        flat(3, price=300, usable_area=40, district="anywhere"),
        rental(4),
    )
    cases = [
        ({}, [1, 2, 3]),
        (
            {
                "districts": [],
                "conditions": [],
                "energy_classes": [],
                "furnishings": [],
                "need_lift": False,
            },
            [1, 2, 3],
        ),
        ({"min_price": 200, "max_price": 300}, [2, 3]),
        ({"min_price": 300, "max_price": 200}, []),
        ({"min_area": 20, "max_area": 30}, [1]),
        ({"districts": ["Praha 3", "Praha 3", None]}, [1]),
        ({"districts": ["anywhere"]}, [3]),
        ({"conditions": ["None"]}, [1, 3]),
        ({"energy_classes": ["Unknown"]}, [2, 3]),
        ({"need_lift": True}, [1]),
        ({"need_garage": True}, [2]),
        ({"market": "rent"}, [4]),
    ]
    filters, expected = zip(*cases)
    assert get_ids_passing_filters(spark, listings_df, *filters) == list(expected)


def test_empty_furnishings_filter_matches_nothing_when_any_furnishing_is_known(spark):
    filters = [
        {"market": "rent", "furnishings": furnishings}
        for furnishings in (None, [], ["Unknown"])
    ]
    assert (
        get_ids_passing_filters(
            spark,
            make_served_listings(spark, rental(1), rental(2, furnished="nan")),
            *filters,
        )
        == [[1, 2]] * 3
    )
    assert get_ids_passing_filters(
        spark,
        make_served_listings(spark, rental(1), rental(2, furnished="Vybavený")),
        *filters,
    ) == [[1, 2], [], [1]]


def test_default_filters_exclude_listings_outside_facet_options(spark):
    excluded_rows = [
        flat(2, usable_area=60.5),
        flat(3, district=None),
        flat(4, building_condition="nan"),
        rental(6),
    ]
    listings_df = make_served_listings(
        spark, flat(1, usable_area=60), rental(5, furnished="Vybavený"), *excluded_rows
    )
    assert column(facets.apply_default_filters(listings_df), "hash_id") == [1, 5]


def test_facet_without_options_does_not_filter(spark):
    listings_df = make_served_listings(
        spark,
        flat(1, district=None, building_condition=""),
        rental(2, district="Unknown"),
    )
    assert column(facets.apply_default_filters(listings_df), "hash_id") == [1, 2]


def test_facet_values_are_in_code_point_order(spark):
    names = ["Praha 2", "Praha 10", "Čimice", "\U0001f3e0", "Ａ", "Unknown", None]
    values_df = facets.facet_values(
        make_served_listings(
            spark, *(flat(i, district=name) for i, name in enumerate(names))
        )
    )
    districts = column(
        values_df.filter("facet = 'district'"), "facet_value", order_by="value_no"
    )
    assert districts == ["Praha 10", "Praha 2", "Čimice", "Ａ", "\U0001f3e0"]


def test_district_means_are_exact_and_round_half_away_from_zero(spark):
    prices_by_district = {
        "up": [1, 2],
        "down": [-1, -2],
        "huge": [2**63 - 1, 2**63 - 3],
        None: [5, None],
        "unpriced": [None],
    }
    rows = [
        flat(0, district=district, price=price)
        for district, prices in prices_by_district.items()
        for price in prices
    ]
    summary_df = reports.district_summary(listings(spark, *rows))
    assert column(summary_df, "district", "price_rank") == [
        "unpriced",
        "huge",
        None,
        "up",
        "down",
    ]
    assert column(summary_df, "mean_price", "price_rank") == [None, 2**63 - 2, 5, 2, -2]


def test_cheapest_matches_sort_null_prices_last(spark):
    matching_fields = {"disposition": "3+1", "cellar": True}
    matching_rows = [
        flat(1, price=None, **matching_fields),
        flat(3, price=5, **matching_fields),
        flat(2, price=5, **matching_fields),
    ]
    excluded_rows = [flat(4, price=1, disposition="3+1"), flat(5, price=1, cellar=True)]
    matches_df = reports.cheapest_matches(
        listings(spark, *matching_rows, *excluded_rows), "3+1", ["cellar"], count=3
    )
    assert column(matches_df, "hash_id", "price_rank") == [2, 3, 1]


def test_heat_color_gradient(spark):
    colors_df = (
        spark.range(5).withColumns(display.heat_color(col("id") / 4)).orderBy("id")
    )
    assert colors_df.select("red", "green").collect() == [
        (0, 255),
        (127, 255),
        (255, 255),
        (255, 127),
        (255, 0),
    ]


def test_price_changes_skip_placeholders_and_include_reversions(spark):
    prices = [100, None, 100, 1, 80, 100]
    observations = [
        make_observation(10 - day, 1, at(day), price=price)
        for day, price in enumerate(prices)
    ]
    changes_df = history.price_changes(
        make_df(spark, OBSERVATION_SCHEMA, observations * 2)
    )
    assert sorted(changes_df.collect()) == [
        (5, 1, at(4), at(5), 80, 100, 0.25),
        (6, 1, at(2), at(4), 100, 80, -0.2),
    ]


def test_seller_activity(spark):
    observations = [
        make_observation(1, 1, at(0), seller_id=7, price=100),
        make_observation(2, 1, at(1), seller_id=7, price=90),
        make_observation(3, 1, at(1, hours=1), seller_id=7, price=None),
        make_observation(4, 1, at(2), seller_id=8, price=None),
        make_observation(5, 2, at(2), seller_id=None),
    ]
    activity_df = history.seller_activity(
        make_df(spark, OBSERVATION_SCHEMA, observations * 2)
    )
    assert sorted(map(tuple, activity_df.collect())) == [
        (7, 3, 1, 2, 95.0, 1),
        (8, 1, 1, 1, None, 0),
    ]


def test_listing_is_withdrawn_when_over_a_week_behind_latest_update_in_its_market(
    spark,
):
    day_ranges = [(0, 20), (0, 13), (2, 12), (5, 1)]
    flats = [
        flat(0, scraped_at=at(first_seen), updated_at=at(last_seen))
        for first_seen, last_seen in day_ranges
    ]
    district_stats_df = history.time_on_market(
        listings(spark, *flats, rental(1, district=None))
    )
    assert sorted(district_stats_df.collect()) == [
        ("rent", None, 1, 0, None),
        ("sale", "Praha 3", 2, 2, 5.0),
    ]


def test_listing_volume_fills_date_gaps_and_never_counts_inverted_ranges_as_active(
    spark,
):
    day_ranges = [(0, 3), (3, 3), (5, 1)]
    listings_df = listings(
        spark,
        *(
            flat(0, scraped_at=at(first_seen), updated_at=at(last_seen))
            for first_seen, last_seen in day_ranges
        ),
    )
    volume_by_day = index_by_key(
        history.listing_volume_by_day(listings_df).drop("market"), "day"
    )
    counts = [
        tuple(volume_by_day.pop(date(2025, 7, day)).values())[1:] for day in range(1, 7)
    ]
    assert counts == [(1, 0, 1), (0, 1, 1), (0, 0, 1), (1, 2, 2), (0, 0, 0), (1, 0, 0)]
    assert not volume_by_day
