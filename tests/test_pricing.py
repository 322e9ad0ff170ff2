"""Tests for listing scoring and valuation requests using a weighted-term model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from flatlens import schemas
from flatlens.functions import display
from flatlens.functions.literals import look_up_text
from flatlens.markets import FALLBACK_POINT, RENT, SALE
from flatlens.model.terms import TermModel
from flatlens.operators import features, scoring, valuation
from tests.samples import START, flat, make_df, listings, rental, make_model_term
from tests.support import index_by_key, column


def model(*terms: dict) -> TermModel:
    return TermModel.from_terms(
        Row(**{"category": None, "threshold": None, **term}) for term in terms
    )


MODEL = model(
    make_model_term("intercept", 10.0),
    make_model_term("usable_area", 2.0, threshold=60.0),
    make_model_term("usable_area", 1.0, threshold=50.0),
    make_model_term("longitude", 0.5, threshold=-1e-5),
    make_model_term("district", 0.25, category="Unknown"),
    make_model_term("district", 4.0, category='Kateřina\'s \\ "Praha"'),
    make_model_term("floor", 8.0, category="2"),
    make_model_term("weather", 8.0, category="fine"),
)


def make_requests_df(spark, *rows):
    request_rows = (
        {"request_id": i, "market": "sale", "requested_at": START, **row}
        for i, row in enumerate(rows)
    )
    return make_df(spark, schemas.VALUATION_REQUESTS, request_rows)


def test_term_applies_above_threshold_or_on_exact_category_match(spark):
    rows = [
        flat(0, usable_area=50),
        flat(1, usable_area=50.01),
        flat(2, usable_area=61),
        flat(3, longitude=None),
        flat(4, district=None),
        flat(5, district='Kateřina\'s \\ "Praha"'),
    ]
    scored_df = scoring.score_listings(
        features.prepare_served_listings(listings(spark, *rows)), {SALE: MODEL}
    )
    assert [
        math.log1p(price) for price in column(scored_df, "predicted_price")
    ] == pytest.approx([10.5, 11.5, 13.5, 10.0, 10.75, 14.5])
    assert index_by_key(scored_df)[4]["district"] is None


def test_market_without_model_keeps_listings_with_null_scores(spark):
    scores_by_id = index_by_key(
        scoring.score_listings(
            features.prepare_served_listings(listings(spark, rental(1))), {SALE: MODEL}
        )
    )
    assert [
        scores_by_id[1][name] for name in ("predicted_price", "delta", "delta_label")
    ] == [None] * 3


def test_zero_prediction_has_null_delta(spark):
    served_df = features.prepare_served_listings(listings(spark, flat(1)))
    scored_df = scoring.score_listings(
        served_df, {SALE: model(make_model_term("intercept", 0.0))}
    )
    assert scored_df.select("predicted_price", "delta", "delta_label").first() == (
        0.0,
        None,
        None,
    )


def test_model_uid_depends_on_terms_but_not_their_order():
    terms = [
        make_model_term("intercept", 1.0),
        make_model_term("floor", 2.0, threshold=1.0),
    ]
    assert (
        model(*terms).uid
        == model(*reversed(terms)).uid
        != model(terms[0], make_model_term("floor", 2.0, threshold=2.0)).uid
    )


def test_format_delta_label(spark):
    expected_labels = {
        -0.1: "-10% [green]",
        -0.002: "-0% [green]",
        0.0: "+0% [red]",
        0.125: "+12% [red]",
        0.135: "+14% [red]",
        1234.5: "+123450% [red]",
    }
    deltas_df = make_df(
        spark,
        schemas.build_schema(delta=schemas.DOUBLE),
        ({"delta": delta} for delta in expected_labels),
    )
    assert (
        dict(deltas_df.select("delta", display.delta_label(col("delta"))).collect())
        == expected_labels
    )


def test_contributions_sum_to_deviation_from_mean_prediction(spark):
    features_df = features.serving_features(
        listings(spark, flat(1, usable_area=61), flat(2, district=None), rental(3))
    )
    totals_df = (
        scoring.explain_predictions(features_df, {SALE: MODEL})
        .groupBy("hash_id")
        .sum("contribution")
    )
    assert dict(totals_df.collect()) == pytest.approx({1: 1.375, 2: -1.375})


def test_rental_yield_scores_sale_listings_with_rent_model(spark):
    rent_model = model(
        make_model_term("intercept", math.log1p(10_000)),
        make_model_term("furnished", 1.0, category="Vybavený"),
    )
    listings_df = listings(
        spark,
        flat(1, price=2_400_000, furnished="Vybavený"),
        flat(2, price=100_000),
        rental(3),
    )
    assert column(
        scoring.rental_yield(listings_df, {SALE: MODEL, RENT: rent_model}),
        "gross_yield",
    ) == pytest.approx([0.05])


def test_request_coordinates_use_most_specific_matching_area(spark):
    zizkov_rows = [
        flat(1, latitude=1, longitude=None),
        flat(2, latitude=3, longitude=None),
    ]
    listings_df = listings(spark, *zizkov_rows, flat(3, latitude=8, address_full=""))
    centroids_df = valuation.area_centroids(
        features.prepare_served_listings(listings_df)
    )
    requests_df = make_requests_df(
        spark,
        {"neighborhood": "Žižkov", "district": "Praha 9"},
        {"neighborhood": "Unknown", "district": "Praha 3"},
        {"neighborhood": "žižkov", "district": "Praha 3"},
        {"district": "Praha 3", "market": "rent"},
        {},
    )
    resolved_df = valuation.resolve_coordinates(requests_df, centroids_df).orderBy(
        "request_id"
    )
    assert [
        tuple(row)
        for row in resolved_df.select("basis", "latitude", "longitude").collect()
    ] == [
        ("neighborhood", 2.0, None),
        ("district", 4.0, 14.45),
        *[("default", *FALLBACK_POINT)] * 3,
    ]


def test_confidence_scores_and_bands(spark):
    provided_fields = {
        "district": "a",
        "disposition": "",
        "building_condition": "unknown",
    }
    requests_df = make_requests_df(
        spark,
        {"usable_area": 60.0, **provided_fields},
        {"usable_area": 210.0, **provided_fields},
        {},
        {"market": "rent", "district": "Unknown"},
        {"usable_area": 1_000.0},
    )
    confidence_df = valuation.valuation_confidence(
        valuation.fill_request_defaults(requests_df)
    )
    assert column(confidence_df, "confidence", "request_id") == [95, 80, 68, 64, 40]
    assert column(confidence_df, "band", "request_id") == [
        "high",
        "high",
        "medium",
        "medium",
        "low",
    ]


def test_empty_request_uses_defaults_and_energy_class_must_be_single_letter(spark):
    terms = [
        make_model_term("intercept", 1.0),
        make_model_term("lift", 2.0, threshold=0.5),
        make_model_term("energy_num", 4.0, threshold=3.5),
    ]
    energy_class_rows = [
        {"lift": False, "energy_class": "A"},
        {"energy_class": "A "},
        {"energy_class": "A,B"},
    ]
    requests_df = make_requests_df(spark, {}, *energy_class_rows)
    centroids_df = valuation.area_centroids(
        features.prepare_served_listings(listings(spark))
    )
    valuations_df = valuation.value_requests(
        requests_df, centroids_df, {SALE: model(*terms)}
    )
    prices = column(valuations_df, "predicted_price", "request_id")
    assert [math.log1p(price) for price in prices] == pytest.approx([7, 1, 7, 7])
    assert column(valuations_df, "usable_area", "request_id") == [40] * 4


def test_large_text_lookup_matches_keys_exactly(spark):
    known_keys = [
        "",
        " ",
        "Žižkov",
        "Z\u030ciz\u030ckov",
        '"\\',
        "🏠",
        *(f"Praha {i}" for i in range(2_000)),
    ]
    weights = {key: i / 7 for i, key in enumerate(known_keys)}
    keys = [*known_keys, "žižkov", "Praha 1 ", None]
    keys_df = make_df(
        spark, schemas.build_schema(key=schemas.TEXT), ({"key": key} for key in keys)
    )
    for lookup in (weights, {}):
        result_df = keys_df.select(
            "key", look_up_text(lookup, col("key"), "double").alias("weight")
        )
        assert dict(result_df.collect()) == {key: lookup.get(key) for key in keys}


def test_model_coverage_reports_most_common_unseen_category(spark):
    districts = ["Praha 3", "Praha 3", "Praha 3", "praha 3", "praha 3", None]
    features_df = features.serving_features(
        listings(
            spark,
            rental(9),
            *(flat(i, district=district) for i, district in enumerate(districts)),
        )
    )
    coverage_df = scoring.model_coverage(
        features_df, {SALE: model(make_model_term("district", 0.0, category="Praha 3"))}
    )
    assert sorted(
        map(tuple, coverage_df.filter("feature = 'district'").drop("feature").collect())
    ) == [
        ("rent", 1, 1, "Praha 3", 1, 1, 1.0),
        ("sale", 3, 2, "praha 3", 6, 3, 0.5),
    ]


def test_price_range_falls_back_to_market_when_district_has_too_few_listings(spark):
    rows = [
        *(flat(i, price=(5 + i) * 100_000) for i in range(11)),
        flat(20, price=1),
        *(
            flat(30 + i, price=3_000_000, district="Praha 1" if i % 2 else None)
            for i in range(10)
        ),
    ]
    models = {SALE: model(make_model_term("intercept", math.log1p(1_000_000)))}
    served_df = features.prepare_served_listings(listings(spark, *rows))
    market_districts = [
        ("sale", "Praha 3"),
        ("sale", "Praha 1"),
        ("sale", None),
        ("rent", "Praha 3"),
    ]
    request_rows = (
        {"request_id": i, "market": market, "district": district}
        for i, (market, district) in enumerate(market_districts)
    )
    requests_df = make_df(spark, schemas.VALUATION_REQUESTS, request_rows)
    valuations_df = valuation.value_requests(
        requests_df, valuation.area_centroids(served_df), models
    )
    ranges_df = valuation.add_price_range(
        valuations_df, scoring.score_listings(served_df, models), min_listings=11
    )
    actual_ranges = (
        ranges_df.orderBy("request_id")
        .select("range_basis", "range_listings", "low_price", "high_price")
        .collect()
    )
    expected_market_range = pytest.approx(("market", 21, 700_000, 3_000_000))
    assert list(map(tuple, actual_ranges)) == [
        pytest.approx(("district", 11, 600_000, 1_400_000)),
        expected_market_range,
        expected_market_range,
        (None, None, None, None),
    ]
