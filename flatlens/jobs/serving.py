"""Jobs that apply the deployed models: scores, dashboards, valuations and diagnostics.

``model`` is always the path to a model store or a table of model terms.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flatlens import schemas
from flatlens.frames import collect_bounded, empty_frame, single_row, union_all
from flatlens.markets import MARKETS, MARKETS_BY_NAME, Market
from flatlens.model import shapley
from flatlens.model.evaluation import regression_metrics
from flatlens.model.terms import TermModel
from flatlens.operators import (
    distributions,
    facets,
    features,
    reports,
    scoring,
    valuation,
)
from flatlens.session import checkpoint_to_shared_dir
from flatlens.sources.model_store import MetricsStore, load_models
from flatlens.sources.tables import read_listings, read_markets
from flatlens.sources.versions import publish_table, publish_tables

VALUATION_COLUMNS = (
    "request_id",
    "market",
    "usable_area",
    "latitude",
    "longitude",
    "distance_to_center_km",
    "predicted_price",
    "confidence",
)

PRICE_DRIVERS_SCHEMA = schemas.build_schema(
    market=schemas.TEXT,
    hash_id=schemas.LONG,
    feature=schemas.TEXT,
    **dict.fromkeys(("prediction", "base_value", "contribution"), schemas.DOUBLE),
)

_TOOLTIP_COLUMNS = (
    "hash_id",
    "title",
    "price",
    "usable_area",
    "predicted_price",
    "lift",
    "furnished",
)
_MAP_POINT_COLUMNS = (*_TOOLTIP_COLUMNS, "latitude", "longitude", "unit_price")
_COLOR_COLUMNS = ("heat", "red", "green", "blue", "alpha")
_DESCRIPTION_COLUMNS = (
    "disposition",
    "district",
    "building_type",
    "floor",
    "building_condition",
    "ownership_type",
)


def write_scores(
    spark: SparkSession, sources: Mapping[Market, str], model: str, output: str
) -> DataFrame:
    """Score every served listing and overwrite the table at ``output``, including district and first-seen time."""
    served_df = features.prepare_served_listings(read_markets(spark, sources))
    scored_df = scoring.score_listings(
        served_df, load_models(spark, model, list(sources))
    )
    return publish_table(
        scored_df.select(*scoring.SCORE_COLUMNS, "district", "scraped_at"), output
    )


def build_dashboard(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    market: Market,
    filters: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Write the table and the four panels of a market's dashboard under ``output``, and return them by name.

    ``filters`` is keyed by the column names of the saved filters schema, such as
    ``{"max_price": 8_000_000, "districts": ["Praha 7"]}``. If omitted, the default filters are applied.
    """
    served_df = features.prepare_served_listings(read_listings(spark, source, market))
    if filters is None:
        filtered_df = facets.apply_default_filters(served_df)
    else:
        filter_settings = single_row(
            spark,
            {**filters, "filter_id": 0, "market": market.name},
            schemas.SAVED_FILTERS,
        )
        filtered_df = facets.filter_listings(served_df, filter_settings)

    scored_df = scoring.score_listings(filtered_df, load_models(spark, model, [market]))
    dashboard_df = checkpoint_to_shared_dir(
        scored_df.selectExpr(
            "market",
            "updated_at",
            "delta_label",
            *_MAP_POINT_COLUMNS,
            *_DESCRIPTION_COLUMNS,
        )
    )
    panels = {
        "market_table": lambda: reports.listing_table(dashboard_df, market),
        "map_points": lambda: distributions.price_heat_scale(dashboard_df).select(
            *_MAP_POINT_COLUMNS, *_COLOR_COLUMNS
        ),
        "kpis": lambda: reports.market_kpis(dashboard_df, market),
        "asking_vs_predicted": lambda: reports.asking_vs_predicted(dashboard_df),
        "category_breakdown": lambda: reports.category_breakdown(dashboard_df),
    }
    return publish_tables(spark, panels, output)


def write_valuations(
    spark: SparkSession,
    requests: str,
    sources: Mapping[Market, str],
    model: str,
    output: str,
) -> DataFrame:
    """Deduplicate the requests, compute a valuation for each, and overwrite the table at ``output``."""
    requests_df = valuation.deduplicate_requests(
        spark.read.schema(schemas.VALUATION_REQUESTS).parquet(requests)
    )
    centroids = valuation.area_centroids(
        features.prepare_served_listings(read_markets(spark, sources))
    )
    valuations_df = valuation.value_requests(
        requests_df, centroids, load_models(spark, model)
    )
    return publish_table(valuations_df.select(*VALUATION_COLUMNS), output)


def estimate_flat_price(
    spark: SparkSession,
    source: str,
    model: str,
    market: Market,
    attributes: Mapping[str, object],
) -> DataFrame:
    """Estimate one flat's price from request fields such as ``{"usable_area": 55, "district": "Praha 7"}``."""
    request_df = single_row(
        spark,
        {**attributes, "request_id": 0, "market": market.name},
        schemas.VALUATION_REQUESTS,
    )
    served_df = features.prepare_served_listings(read_listings(spark, source, market))
    models = load_models(spark, model, [market])
    valuation_df = valuation.value_requests(
        request_df, valuation.area_centroids(served_df), models
    )
    return valuation.add_price_range(
        valuation_df, scoring.score_listings(served_df, models)
    ).select(
        "market",
        "usable_area",
        "basis",
        "predicted_price",
        "confidence",
        "band",
        "low_price",
        "high_price",
    )


def write_price_drivers(
    spark: SparkSession, sources: Mapping[Market, str], model: str, output: str
) -> DataFrame:
    """Compute and publish per-feature Shapley values for every served listing, using the saved boosted models."""
    features_df = features.serving_features(read_markets(spark, sources))
    contribution_dfs = [empty_frame(spark, PRICE_DRIVERS_SCHEMA)]
    for market, market_model in load_models(spark, model, list(sources)).items():
        if isinstance(market_model, TermModel):
            raise TypeError(
                "Shapley values are for boosted models; explain_predictions explains a model of terms."
            )
        contribution_dfs.append(
            shapley.price_drivers(features_df, market_model, market)
        )
    return publish_table(union_all(contribution_dfs), output)


def diagnose_models(
    spark: SparkSession, sources: Mapping[Market, str], model: str, output: str
) -> DataFrame:
    """Evaluate the models on current listings that pass the plausibility filters, then save and reload the metrics.

    Most of these listings are in-sample for a trained model; see
    :func:`~flatlens.jobs.training.load_model_report` for its hold-out metrics.
    """
    features_df = features.training_features(read_markets(spark, sources))
    metrics = regression_metrics(
        scoring.predict(features_df, load_models(spark, model, list(sources)))
    )
    store = MetricsStore(spark, output)
    for row in collect_bounded(metrics, len(MARKETS), "markets"):
        store.save(MARKETS_BY_NAME[row.market], row.asDict())
    return store.load(list(sources))
