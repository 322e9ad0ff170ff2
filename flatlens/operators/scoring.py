"""Score listings with price models and compare asking prices with the predictions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from flatlens.frames import union_all
from flatlens.functions import display
from flatlens.functions.literals import constant_array, look_up_text
from flatlens.markets import MARKETS, RENT, SALE, UNKNOWN, Market, by_market, in_market
from flatlens.model.preprocessing import category_counts, get_vocabulary
from flatlens.model.terms import EMPTY_TERM_MODEL, TermModel
from flatlens.operators import features
from flatlens.operators.joins import broadcast_join_on_market

MONTHS_PER_YEAR = 12

SCORE_COLUMNS = (
    "market",
    "hash_id",
    "price",
    "predicted_price",
    "delta",
    "delta_label",
)


class PriceModel(Protocol):
    """A fitted MLlib pipeline or :class:`TermModel` that adds ``prediction``, an estimate of ln(1 + price)."""

    uid: str

    def transform(self, features_df: DataFrame) -> DataFrame: ...


Models = Mapping[Market, PriceModel]


def predict(features_df: DataFrame, models: Models) -> DataFrame:
    """Add ``predicted_price`` using the model for each row's market, or null if the market has no model."""

    def predict_market(market: Market) -> DataFrame:
        market_df = features_df.filter(in_market(market))
        if market not in models:
            return market_df.withColumn("predicted_price", lit(None).cast("double"))
        return (
            models[market]
            .transform(market_df)
            .selectExpr(*features_df.columns, "expm1(prediction) AS predicted_price")
        )

    return union_all(map(predict_market, MARKETS))


def add_price_delta(predictions_df: DataFrame) -> DataFrame:
    """Add ``delta``, the asking price minus the prediction as a fraction of the prediction, and its display label."""
    delta = try_divide(col("price") - col("predicted_price"), "predicted_price")
    return predictions_df.withColumn("delta", delta).withColumn(
        "delta_label", display.delta_label(col("delta"))
    )


def score_listings(serving_df: DataFrame, models: Models) -> DataFrame:
    """Add the prediction and delta to served listings. Missing values are filled for the model only, not in the output."""
    backup_cols = {f"_shown_{name}": name for name in features.DEFAULTED_COLUMNS}
    with_backups_df = serving_df.selectExpr(
        "*", *(f"{name} AS {backup}" for backup, name in backup_cols.items())
    )
    predictions_df = predict(features.fill_defaults(with_backups_df), models)
    return add_price_delta(
        predictions_df.drop(*features.DEFAULTED_COLUMNS).withColumnsRenamed(backup_cols)
    )


def rental_yield(listings_df: DataFrame, models: Models) -> DataFrame:
    """Estimate the monthly rent and gross annual yield of every flat for sale with a valid price."""
    sale_df = features.serving_features(listings_df).filter(
        in_market(SALE) & features.has_valid_price()
    )
    rental_defaults = dict.fromkeys(RENT.extra_categoricals, lit(UNKNOWN))
    rent = col("predicted_price")
    return predict(
        sale_df.withColumns({"market": lit(RENT.name), **rental_defaults}), models
    ).select(
        "hash_id",
        "district",
        "price",
        rent.alias("predicted_rent"),
        (rent * MONTHS_PER_YEAR / col("price")).alias("gross_yield"),
    )


def explain_predictions(
    features_df: DataFrame, models: Mapping[Market, TermModel]
) -> DataFrame:
    """Return, per listing and feature, the ``effect`` on the log price and its difference from the market's mean effect.

    Effects stay in one array per listing through the aggregation and join, and are exploded only at the end.
    """
    if not all(isinstance(model, TermModel) for model in models.values()):
        raise TypeError(
            "Effects add up only in a model of terms; write_price_drivers explains a boosted model."
        )
    effect_dfs, mean_dfs = [], []
    for market in MARKETS:
        model = models.get(market, EMPTY_TERM_MODEL)
        effect_df = features_df.filter(in_market(market)).select(
            "market", "hash_id", model.effects().alias("effect")
        )
        mean_effect = array(
            *(avg(col("effect")[i]) for i in range(len(model.features)))
        ).cast("array<double>")
        feature_names = constant_array(model.features, "string")
        effect_dfs.append(effect_df)
        mean_dfs.append(
            effect_df.groupBy("market")
            .agg(mean_effect.alias("mean_effect"))
            .withColumn("feature", feature_names)
        )
    joined_df = broadcast_join_on_market(union_all(effect_dfs), union_all(mean_dfs))
    exploded_df = joined_df.select(
        "market", "hash_id", inline(arrays_zip("feature", "effect", "mean_effect"))
    )
    return exploded_df.selectExpr(
        "market", "hash_id", "feature", "effect", "effect - mean_effect AS contribution"
    )


def model_coverage(features_df: DataFrame, models: Models) -> DataFrame:
    """Count the categories and listings with no model term or indicator, per market and categorical feature.

    An unseen category contributes nothing to a prediction and raises no error, so new or renamed ones show up only here.
    """

    def is_known_category(market: Market) -> Column:
        model = models.get(market, EMPTY_TERM_MODEL)
        if isinstance(model, TermModel):
            return model.has_term(col("feature"), col("category"))
        indicators = dict.fromkeys(get_vocabulary(model), True)
        return look_up_text(
            indicators, concat_ws("_", "feature", "category"), "boolean"
        ).isNotNull()

    is_covered = by_market(is_known_category)
    categories_df = category_counts(features_df).withColumn(
        "missed", when(~is_covered, col("listings"))
    )
    frequency_sort_key = when(isnotnull("missed"), struct(-col("missed"), "category"))
    totals_df = categories_df.groupBy("market", "feature").agg(
        count("*").alias("categories"),
        count("missed").alias("uncovered_categories"),
        min_by("category", frequency_sort_key).alias("top_uncovered"),
        F.sum("listings").alias("listings"),
        coalesce(F.sum("missed"), lit(0)).alias("uncovered_listings"),
    )
    return totals_df.withColumn(
        "uncovered_share", col("uncovered_listings") / col("listings")
    )
