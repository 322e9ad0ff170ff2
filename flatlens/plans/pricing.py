"""Queries that apply the deployed models, stored in the data folder as ``model_terms``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens.jobs import daily, serving
from flatlens.markets import RENT, SALE, Market
from flatlens.model.evaluation import regression_metrics
from flatlens.operators import features, reports, scoring, valuation
from flatlens.operators.scoring import Models
from flatlens.plans.workspace import new_warehouse
from flatlens.session import new_work_dir
from flatlens.sources.model_store import load_models
from flatlens.sources.tables import DataFolder, LandingZone


def _models(folder: DataFolder) -> Models:
    return load_models(folder.spark, folder.model_path())


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return scoring.score_listings(
        features.prepare_served_listings(folder.listings()), _models(folder)
    )


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each served listing's predicted price and the asking price's relative difference from it."""
    folder = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "scores")
    return serving.write_scores(
        spark, folder.table_paths(), folder.model_path(), output_dir
    ).select(*scoring.SCORE_COLUMNS)


def asking_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price and mean predicted price per district."""
    return reports.asking_vs_predicted(_scored(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard KPIs for each saved filter."""
    return reports.filter_kpis(
        _scored(spark, data_dir), DataFolder(spark, data_dir).saved_filters()
    )


def best_deals_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most underpriced listings per district."""
    return reports.best_deals(_scored(spark, data_dir))


def seller_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's asking prices with the predicted prices."""
    return reports.seller_pricing(_scored(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median asking-to-predicted price ratio, grouped by the month listings were first seen."""
    return reports.monthly_price_index(_scored(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rent and gross yield of each flat for sale using the rent model."""
    folder = DataFolder(spark, data_dir)
    return scoring.rental_yield(
        folder.listings(SALE), load_models(spark, folder.model_path(), [RENT])
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each served listing's prediction, relative to the market average."""
    folder = DataFolder(spark, data_dir)
    return scoring.explain_predictions(
        features.serving_features(folder.listings()), _models(folder)
    )


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on the current listings, write the metrics and read them back."""
    folder = DataFolder(spark, data_dir)
    return serving.diagnose_models(
        spark, folder.table_paths(), folder.model_path(), new_work_dir(spark, "metrics")
    )


def model_error_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model bias and error metrics per market and district."""
    folder = DataFolder(spark, data_dir)
    predictions = scoring.predict(
        features.training_features(folder.listings()), _models(folder)
    )
    return regression_metrics(predictions, ["market", "district"]).drop("r2")


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each categorical feature, count the served listings whose category has no model term."""
    folder = DataFolder(spark, data_dir)
    return scoring.model_coverage(
        features.serving_features(folder.listings()), _models(folder)
    )


def sale_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sale dashboard panels with the default filters and return the market table."""
    return _dashboard(spark, data_dir, SALE)


def rent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rent dashboard panels with the default filters and return the market table."""
    return _dashboard(spark, data_dir, RENT)


def _dashboard(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "dashboard")
    panels = serving.build_dashboard(
        spark, folder.path(market.table), folder.model_path(), output_dir, market
    )
    return panels["market_table"].drop("predicted_text")


def value_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a price or rent estimate and a confidence score for each valuation request."""
    folder = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "valuations")
    requests_path = folder.path("valuation_requests")
    return serving.write_valuations(
        spark, requests_path, folder.table_paths(), folder.model_path(), output_dir
    )


def valuation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's estimate with a prediction interval based on the model's errors in its district."""
    folder = DataFolder(spark, data_dir)
    served_listings = features.prepare_served_listings(folder.listings())
    models = _models(folder)
    requests = valuation.deduplicate_requests(folder.requests())
    valuations = valuation.value_requests(
        requests, valuation.area_centroids(served_listings), models
    )
    return valuation.add_price_range(
        valuations, scoring.score_listings(served_listings, models)
    ).select(
        "request_id",
        "market",
        "predicted_price",
        "low_price",
        "high_price",
        "range_basis",
        "range_listings",
    )


def request_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valuation request's resolved coordinates and their source (``basis``)."""
    folder = DataFolder(spark, data_dir)
    centroids = valuation.area_centroids(
        features.prepare_served_listings(folder.listings())
    )
    geocoded_requests = valuation.resolve_coordinates(
        valuation.deduplicate_requests(folder.requests()), centroids
    )
    return geocoded_requests.select(
        "request_id", "market", "basis", "latitude", "longitude"
    )


def valuation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence score and band for each valuation request."""
    filled_requests = valuation.fill_request_defaults(
        DataFolder(spark, data_dir).requests()
    )
    return (
        valuation.valuation_confidence(filled_requests)
        .select("request_id", "market", "confidence", "band")
        .distinct()
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: ingest and rescore both markets, then report new and underpriced listings by district."""
    model_path = DataFolder(spark, data_dir).model_path()
    return daily.refresh_and_report(
        LandingZone(spark, data_dir), new_warehouse(spark, data_dir), model_path
    )
