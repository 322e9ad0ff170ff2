"""Tests for data splitting, preprocessing, model fitting and publishing. Accuracy is evaluated on held-out rows."""

from __future__ import annotations

import inspect
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from flatlens.markets import FLAG_FEATURES, NUMERIC_FEATURES, SALE, Market
from flatlens.model import preprocessing
from flatlens.operators import features
from flatlens.plans import features as feature_plans
from flatlens.plans import features_sql
from flatlens.session import checkpoint_to_shared_dir
from tests.samples import flat, listings, write
from tests.support import index_by_key, column, run_duckdb_query

# Maximum acceptable ratio of a model's error to that of a baseline that always predicts the median.
MODEL_QUALITY_THRESHOLD = 0.75


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    return run_duckdb_query(features_sql.TRAINING_FEATURES, data_dir).to_pandas()


def predict_least_squares(pdf: pd.DataFrame, market: Market) -> np.ndarray:
    numeric_pdf = pdf[[*NUMERIC_FEATURES, *FLAG_FEATURES]].astype(float)
    numeric_pdf = numeric_pdf.fillna(numeric_pdf.median())
    design_matrix = np.column_stack(
        [
            numeric_pdf - numeric_pdf.mean(),
            pd.get_dummies(pdf[list(market.categoricals)], dtype=float),
        ]
    )
    return design_matrix @ np.linalg.lstsq(design_matrix, pdf.label, rcond=None)[0]


def spread(labels: pd.Series) -> float:
    return (labels - labels.median()).abs().mean()


def test_holdout_split_has_expected_proportions_and_is_uncorrelated_with_price(
    spark, data_dir, table
):
    split_pdf = feature_plans.holdout_split(spark, data_dir).toPandas()
    assert len(split_pdf) == len(table)
    for _, group in split_pdf.groupby("market"):
        tolerance = 2 * math.sqrt(len(group))
        training_pdf = group[~group.is_test]
        assert group.is_test.sum() == pytest.approx(0.2 * len(group), abs=tolerance)
        assert dict(training_pdf.fold.value_counts()) == pytest.approx(
            dict.fromkeys(range(3), len(training_pdf) / 3), abs=tolerance
        )
        assert (group.fold.isna() == group.is_test).all()
        assert abs(group.label.corr(group.is_test)) < 0.1


def test_preprocessing_is_fitted_on_training_rows_only(spark):
    floors = {1: 1, 2: 2, 3: 3, 4: 10, 5: None}
    training_df = features.training_features(
        listings(spark, *(flat(i, floor=floor) for i, floor in floors.items()))
    )
    scaling = index_by_key(preprocessing.numeric_scaling(training_df), "feature")
    assert list(scaling["floor"].values())[2:] == pytest.approx(
        [1, 2.5, 3.7, np.std([1, 2, 3, 10, 2.5])]
    )
    assert scaling["usable_area"]["spread"] == 1

    preprocessor = preprocessing.fit_preprocessing(training_df, SALE)
    unseen_district_row = flat(
        9, district="Brno", usable_area=52, longitude=None, lift=True
    )
    serving_df = features.serving_features(listings(spark, unseen_district_row))
    feature_values = dict(
        zip(
            preprocessor.names,
            preprocessor.transform(serving_df).first().features.toArray(),
            strict=True,
        )
    )
    assert [
        feature_values[name] for name in ("usable_area", "longitude", "lift", "garage")
    ] == pytest.approx([2, 0, 1, 0])
    assert (
        feature_values["district_Praha 3"],
        feature_values["neighborhood_Žižkov"],
    ) == (0, 1)


def test_vocabulary_over_byte_limit_raises_instead_of_truncating(spark, configure):
    training_df = features.training_features(
        listings(spark, *(flat(i, district="x" * 1_000 + str(i)) for i in range(9)))
    )
    configure(preprocessing.MAX_VOCABULARY_BYTES.setting, 9_000)
    with pytest.raises(ValueError, match=preprocessing.MAX_VOCABULARY_BYTES.setting):
        preprocessing.fit_preprocessing(training_df, SALE)
