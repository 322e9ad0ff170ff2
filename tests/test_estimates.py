"""Tests comparing approximate quantiles and distinct counts with exact values."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest

from flatlens.markets import FALLBACK_POINT
from flatlens.operators import features, history
from flatlens.operators.quantiles import QUARTILES
from flatlens.plans import features as feature_plans
from flatlens.plans import features_sql, market
from tests.samples import flat, listings
from tests.support import column, run_duckdb_query

RANK_ERROR = 0.01
COUNT_ERROR = 0.05


def assert_near_quantile(
    estimate: float, values: pd.Series, probability: float
) -> None:
    values = values.dropna()
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - RANK_ERROR) * len(values) - 1


def test_approx_price_quartiles(spark, data_dir):
    training_pdf = run_duckdb_query(
        features_sql.TRAINING_FEATURES, data_dir
    ).to_pandas()
    groups = {
        (name, "district", district): group
        for (name, district), group in training_pdf.groupby(["market", "district"])
    }
    groups |= {
        (name, "market", ""): group for name, group in training_pdf.groupby("market")
    }
    for row in market.approx_price_quartiles(spark, data_dir).collect():
        prices = groups.pop((row.market, row.scope, row.district)).price
        assert row.listings == len(prices)
        assert row.q1 <= row.median <= row.q3
        for name, probability in QUARTILES.items():
            assert_near_quantile(row[name], prices, probability)
    assert not groups


def test_approx_heat_scale(spark, data_dir):
    scaled_pdf = market.approx_heat_scale(spark, data_dir).toPandas()
    assert (
        len(scaled_pdf)
        == run_duckdb_query(features_sql.SERVING_FEATURES, data_dir).num_rows
    )
    for _, group in scaled_pdf.groupby("market"):
        (low,), (high,) = group.low.unique(), group.high.unique()
        assert low == group.unit_price.min()
        assert_near_quantile(high, group.unit_price, 0.9)
        assert list(group.heat) == pytest.approx(
            list(((group.unit_price - low) / (high - low + 1e-5)).clip(0, 1))
        )


def test_approx_imputation_medians(spark, data_dir):
    imputed_pdf = feature_plans.approx_imputation_medians(spark, data_dir).toPandas()
    assert (
        len(imputed_pdf)
        == run_duckdb_query(features_sql.TRAINING_FEATURES, data_dir).num_rows
    )
    for _, group in imputed_pdf.groupby("market"):
        for name in ("floor", "latitude", "longitude"):
            original = group[name]
            filled = group[f"filled_{name}"]
            assert (filled == original)[original.notna()].all()
            (median,) = filled[original.isna()].unique()
            assert_near_quantile(median, original, 0.5)


def test_all_null_column_is_imputed_with_fallback(spark):
    imputed_df = features.impute_coordinates(
        listings(spark, flat(1, latitude=None)), exact=False
    )
    assert column(imputed_df, "latitude") == [FALLBACK_POINT[0]]


def test_approx_daily_reach(spark, data_dir):
    observations = run_duckdb_query(
        "SELECT CAST(scraped_at AS DATE) AS day, hash_id, seller_id FROM flat_observations",
        data_dir,
    )
    observations = observations.to_pandas()
    estimates = market.approx_daily_reach(spark, data_dir).collect()
    assert sorted(row.day for row in estimates) == sorted(observations.day.unique())
    for row in estimates:
        day_pdf = observations[observations.day == row.day]
        week_pdf = observations[
            observations.day.between(
                row.day - timedelta(days=history.REACH_WINDOW_DAYS - 1), row.day
            )
        ]
        assert row.landed_rows == len(day_pdf)
        exact_counts = [
            pdf[name].nunique()
            for pdf in (day_pdf, week_pdf)
            for name in ("hash_id", "seller_id")
        ]
        approx_counts = [row.listings, row.sellers, row.listings_7d, row.sellers_7d]
        assert approx_counts == pytest.approx(exact_counts, rel=COUNT_ERROR, abs=2)
