"""Queries for each feature engineering step, from stored listings to feature vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatlens.frames import empty_frame, union_all
from flatlens.markets import FALLBACK_POINT, MARKETS, Market
from flatlens.model import preprocessing
from flatlens.model.split import assign_split
from flatlens.operators import features
from flatlens.session import checkpoint_to_shared_dir, run_concurrently
from flatlens.sources.tables import DataFolder


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for both markets: filtered, cleaned and imputed listings, with the log price as label."""
    return features.training_features(DataFolder(spark, data_dir).listings())


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs for every listing shown on the dashboards."""
    return features.serving_features(DataFolder(spark, data_dir).listings())


def training_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many listings each training filter removes, and whether enough remain."""
    return features.training_funnel(DataFolder(spark, data_dir).listings())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training listing's label and its assignment to the holdout set or a validation fold."""
    training_df = features.filter_training_population(
        DataFolder(spark, data_dir).listings()
    )
    return assign_split(
        features.add_label(training_df).select("market", "hash_id", "label")
    )


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, mean and standard deviation of each numeric feature over all training listings."""
    return preprocessing.numeric_scaling(training_features(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category in the training listings with its index in the feature vector."""
    return preprocessing.category_vocabulary(
        features.prepare_training_listings(DataFolder(spark, data_dir).listings())
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector of every served listing, using preprocessing fitted on the training listings."""

    def build_market_vectors(market: Market) -> DataFrame:
        df = DataFolder(spark, data_dir).listings(market)
        preprocessor = preprocessing.fit_preprocessing(
            checkpoint_to_shared_dir(features.training_features(df)), market
        )
        if preprocessor is None:
            return empty_frame(spark, preprocessing.VECTOR_DESCRIPTION_SCHEMA)
        return preprocessing.describe_vectors(
            preprocessor.transform(features.serving_features(df))
        )

    return union_all(
        run_concurrently(
            spark, *(partial(build_market_vectors, market) for market in MARKETS)
        )
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training listing's floor and coordinates, before and after imputation with approximate medians."""
    fallbacks = {
        "filled_floor": 0.0,
        "filled_latitude": FALLBACK_POINT[0],
        "filled_longitude": FALLBACK_POINT[1],
    }
    original_df = features.filter_training_population(
        DataFolder(spark, data_dir).listings()
    ).select(
        "market",
        "hash_id",
        "floor",
        col("latitude").cast("double"),
        col("longitude").cast("double"),
    )
    with_copies_df = original_df.withColumns(
        {name: col(name.removeprefix("filled_")) for name in fallbacks}
    )
    return features.impute_medians(with_copies_df, fallbacks, exact=False)
