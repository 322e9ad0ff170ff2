"""Tests for cleaning stored listings into training and serving features."""

from __future__ import annotations

import math

import pytest

from flatlens.markets import FALLBACK_POINT, RENT, SALE
from flatlens.operators import features
from tests.samples import flat, listings, rental
from tests.support import index_by_key, column


def make_listing_variants(
    spark, column_name, values, row_factory=flat, **shared_columns
):
    """Build a DataFrame with one listing per entry in ``values``, assigned to ``column_name``."""
    return listings(
        spark,
        *(
            row_factory(i, **{**shared_columns, column_name: value})
            for i, value in enumerate(values)
        ),
    )


def test_training_ranges_exclude_lower_bound_and_include_upper_bound(spark):
    listings_df = listings(
        spark,
        flat(1, price=35_000_000, usable_area=250),
        rental(2, price=100_000, usable_area=300),
        rental(3, price=3_001, usable_area=10.01),
        flat(4, price=100_000),
        flat(5, price=35_000_001),
        flat(6, price=None),
        flat(7, usable_area=10),
        flat(8, usable_area=250.01),
        flat(9, usable_area=None, title="Byt"),
        rental(10, price=3_000),
    )
    assert column(features.filter_training_population(listings_df), "hash_id") == [
        1,
        2,
        3,
    ]
    funnel = index_by_key(features.training_funnel(listings_df), "market")
    assert list(funnel["sale"].values()) == ["sale", 7, 4, 0, 1, 1, 1, 1, True]
    assert list(funnel["rent"].values()) == ["rent", 3, 2, 0, 0, 0, 0, 2, False]


def test_serving_filter_allows_placeholder_prices_and_large_areas_but_requires_title_and_latitude(
    spark,
):
    valid_rows = [
        flat(1, price=0),
        flat(2, usable_area=900, price=45_000_000),
        flat(3, longitude=None),
        rental(4, title=""),
    ]
    invalid_rows = [
        flat(5, price=45_000_001),
        flat(6, title=None),
        flat(7, latitude=None),
        flat(8, price=None),
    ]
    assert column(
        features.filter_serving_population(listings(spark, *valid_rows, *invalid_rows)),
        "hash_id",
    ) == [1, 2, 3, 4]


def test_missing_area_is_parsed_from_title_without_validation(spark):
    titles = ["2+kk 55\xa0m²", "55,5 m²", "15 minut od metra, 70 m²", "70 M2", None]
    listings_df = make_listing_variants(
        spark, "title", titles, usable_area=None
    ).unionByName(listings(spark, flat(9, usable_area=0)))
    assert column(features.fill_area_from_title(listings_df), "usable_area") == [
        55,
        5,
        15,
        None,
        None,
        0,
    ]


def test_stored_disposition_is_used_only_for_rentals(spark):
    dispositions = ["3+1", "0", "None", None]
    assert (
        column(
            features.repair_disposition(
                make_listing_variants(spark, "disposition", dispositions)
            ),
            "disposition",
        )
        == ["2+kk"] * 4
    )
    rentals_df = make_listing_variants(
        spark, "disposition", dispositions, rental, title="Byt 2+KK"
    )
    assert column(features.repair_disposition(rentals_df), "disposition") == [
        "3+1",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


def test_energy_grade_is_first_uppercase_letter_from_a_to_g(spark):
    graded_df = features.grade_energy(
        make_listing_variants(
            spark, "energy_class", ["Třída C - Úsporná", "Energie B", "b", None]
        )
    )
    assert column(graded_df, "energy_class") == ["C", "E", "Unknown", "Unknown"]
    assert column(graded_df, "energy_num") == [3, 5, 4, 4]


def test_only_training_maps_empty_and_nan_neighborhoods_to_unknown(spark):
    addresses = [
        "Praha 3 -\xa0Žižkov\t",
        "Praha-západ",
        "Praha 3",
        None,
        "Praha -",
        "Praha - nan",
    ]
    listings_df = make_listing_variants(spark, "address_full", addresses)
    expected_common = ["Žižkov", "západ", "Unknown", "Unknown"]
    assert column(features.training_features(listings_df), "neighborhood") == [
        *expected_common,
        "Unknown",
        "Unknown",
    ]
    assert column(features.serving_features(listings_df), "neighborhood") == [
        *expected_common,
        "",
        "nan",
    ]


def test_defaults_differ_between_training_and_serving(spark):
    listings_df = listings(
        spark,
        flat(1, longitude=None, loggia=True, furnished="x"),
        rental(2, lift=True, balcony=False),
    )
    training = index_by_key(features.training_features(listings_df))
    serving = index_by_key(features.serving_features(listings_df))
    assert (training[1]["floor"], serving[1]["floor"]) == (None, 2)
    assert (training[1]["longitude"], serving[1]["longitude"]) == (
        FALLBACK_POINT[1],
        None,
    )
    assert serving[1]["distance_to_center_km"] is None
    assert training[1]["label"] == pytest.approx(math.log(5_000_001))
    checked_columns = ("lift", "has_outdoor", "ownership_type", "furnished")
    assert [serving[1][name] for name in checked_columns] == [0, 1, "Unknown", None]
    assert [serving[2][name] for name in checked_columns] == [1, 0, None, "Unknown"]


def test_missing_coordinates_are_imputed_with_per_market_median(spark):
    listings_df = make_listing_variants(
        spark, "latitude", [1, 2, 3, 10, None]
    ).unionByName(listings(spark, rental(9, latitude=70)))
    assert column(features.impute_coordinates(listings_df), "latitude") == [
        1,
        2,
        3,
        10,
        2.5,
        70,
    ]


def test_distance_to_center(spark):
    points = [(50.087, 14.421), (50.088, 14.420), (51.087, 14.421), (-50.087, -165.579)]
    listings_df = listings(
        spark,
        *(flat(i, latitude=lat, longitude=lon) for i, (lat, lon) in enumerate(points)),
    )
    distances = column(
        features.add_center_distance(listings_df), "distance_to_center_km"
    )
    assert distances == pytest.approx([0, 0.1321, 111.1949, math.pi * 6371], abs=1e-3)


@pytest.mark.parametrize(("count", "expected"), [(19, False), (20, True)])
def test_rent_training_requires_twenty_priced_listings_regardless_of_area(
    spark, count, expected
):
    listings_df = listings(
        spark, *(rental(i, usable_area=1) for i in range(count)), rental(99, price=1)
    )
    assert features.has_enough_training_data(listings_df, RENT) is expected
    assert features.has_enough_training_data(listings_df, SALE)
