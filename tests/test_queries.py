"""Tests that compare each named query with an independent reference SQL implementation."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatlens.operators.joins import MAX_BROADCAST_ROWS, ROWS_PER_SPLIT
from flatlens.operators.quantiles import MAX_EXACT_VALUES
from flatlens.plans import (
    features_sql,
    ingest_sql,
    market_sql,
    pricing_sql,
    streams_sql,
)
from flatlens.plans.catalog import QUERIES, describe_query
from tests.support import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    "ingest_sale_listings": ingest_sql.INGESTED_FLATS,
    "ingest_rental_listings": ingest_sql.INGESTED_RENTALS,
    "normalize_sales": ingest_sql.NORMALIZED_SALES,
    "normalize_rentals": ingest_sql.NORMALIZED_RENTALS,
    "read_summaries": ingest_sql.TYPED_SUMMARIES,
    "read_details": ingest_sql.CHOSEN_DETAILS,
    "attach_details": ingest_sql.PAIRED_SUMMARIES,
    "resolve_identity": ingest_sql.IDENTITIES,
    "resolve_location": ingest_sql.LOCATIONS,
    "resolve_price_area": ingest_sql.PRICES_AND_AREAS,
    "integer_attributes": ingest_sql.FLOORS_AND_YEARS,
    "scalar_attributes": ingest_sql.TEXT_ATTRIBUTES,
    "amenity_flags": ingest_sql.AMENITY_FLAGS,
    "list_attributes": ingest_sql.LIST_ATTRIBUTES,
    "decode_categories": ingest_sql.DECODED_CATEGORIES,
    "media_and_seller": ingest_sql.MEDIA_AND_SELLERS,
    "quarantine_summaries": ingest_sql.REJECTED_SUMMARIES,
    "ingest_run_report": ingest_sql.RUN_OUTCOMES,
    "column_fill_rates": ingest_sql.COLUMN_FILL_RATES,
    "page_coverage": ingest_sql.PAGE_COVERAGE,
    "refetch_backlog": ingest_sql.REFETCH_BACKLOG,
    "attribute_label_profile": ingest_sql.LABEL_PROFILE,
    "upsert_observations": ingest_sql.FLATS_WITH_OBSERVATIONS,
    "upsert_run_changes": ingest_sql.RUN_CHANGES,
    "training_features": features_sql.TRAINING_FEATURES,
    "serving_features": features_sql.SERVING_FEATURES,
    "training_funnel": features_sql.TRAINING_FUNNEL,
    "numeric_scaling": features_sql.NUMERIC_SCALING,
    "category_vocabulary": features_sql.CATEGORY_VOCABULARY,
    "feature_vectors": features_sql.FEATURE_VECTORS,
    "score_listings": pricing_sql.SCORES,
    "asking_vs_predicted": pricing_sql.ASKING_VS_PREDICTED,
    "market_kpis": pricing_sql.FILTER_KPIS,
    "best_deals_by_district": pricing_sql.BEST_DEALS,
    "seller_pricing": pricing_sql.SELLER_PRICING,
    "monthly_price_index": pricing_sql.MONTHLY_PRICE_INDEX,
    "rental_yield": pricing_sql.RENTAL_YIELDS,
    "explain_predictions": pricing_sql.FEATURE_CONTRIBUTIONS,
    "model_diagnostics": pricing_sql.MODEL_ACCURACY,
    "model_error_by_district": pricing_sql.ERROR_BY_DISTRICT,
    "model_coverage": pricing_sql.MODEL_COVERAGE,
    "sale_dashboard": pricing_sql.SALE_MARKET_TABLE,
    "rent_dashboard": pricing_sql.RENT_MARKET_TABLE,
    "value_requests": pricing_sql.VALUATIONS,
    "valuation_ranges": pricing_sql.VALUATION_RANGES,
    "request_coordinates": pricing_sql.REQUEST_COORDINATES,
    "valuation_confidence": pricing_sql.REQUEST_CONFIDENCE,
    "refresh_and_report": pricing_sql.DAILY_DISTRICT_REPORT,
    "district_summary": market_sql.DISTRICT_SUMMARY,
    "column_completeness": market_sql.COLUMN_COMPLETENESS,
    "cheapest_matches": market_sql.CHEAPEST_MATCHES,
    "heatmap_points": market_sql.HEATMAP_POINTS,
    "unit_price_grid": market_sql.UNIT_PRICE_GRID,
    "price_histogram": market_sql.PRICE_HISTOGRAM,
    "facet_ranges": market_sql.FACET_RANGES,
    "facet_values": market_sql.FACET_VALUES,
    "filter_listings": market_sql.FILTERED_LISTINGS,
    "category_breakdown": market_sql.CATEGORY_BREAKDOWN,
    "area_centroids": market_sql.AREA_CENTROIDS,
    "unit_price_by_district": market_sql.UNIT_PRICE_BY_DISTRICT,
    "comparable_listings": market_sql.COMPARABLE_LISTINGS,
    "price_heat_scale": market_sql.PRICE_HEAT_SCALE,
    "price_area_points": market_sql.PRICE_AREA_POINTS,
    "price_box_by_layout": market_sql.PRICE_BOX_BY_LAYOUT,
    "price_box_top_districts": market_sql.PRICE_BOX_TOP_DISTRICTS,
    "rent_box_by_furnishing": market_sql.RENT_BOX_BY_FURNISHING,
    "listing_volume_by_day": market_sql.LISTING_VOLUME_BY_DAY,
    "time_on_market": market_sql.TIME_ON_MARKET,
    "price_changes": market_sql.PRICE_CHANGES,
    "seller_activity": market_sql.SELLER_ACTIVITY,
    "scheduled_ingest": streams_sql.INGESTED_LISTINGS,
    "live_crawl_ingest": streams_sql.LISTINGS_WITH_FINAL_DETAILS,
    "stream_upsert_observations": ingest_sql.FLATS_WITH_OBSERVATIONS,
    "stream_refresh_scores": streams_sql.REFRESHED_SCORES,
    "stream_value_requests": streams_sql.ANSWERS,
    "stream_district_daily": streams_sql.DISTRICT_DAILY,
}

# These results may vary within bounds, which are checked in test_models and test_estimates.
QUERIES_WITHOUT_SQL = {
    "holdout_split",
    "approx_imputation_medians",
    "approx_heat_scale",
    "approx_price_quartiles",
    "approx_daily_reach",
}


@pytest.fixture(scope="module")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables with the same schemas as the test data."""
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows
    assert_same_rows(result, run_duckdb_query(REFERENCE_SQL[name], data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "attach_details",
        "numeric_scaling",
        "market_kpis",
        "seller_pricing",
        "sale_dashboard",
        "request_coordinates",
    ],
)
def test_large_data_strategies_match_reference_sql(spark, configure, data_dir, name):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure(ROWS_PER_SPLIT.setting, 2)
    configure(MAX_EXACT_VALUES.setting, 10)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_duckdb_query(REFERENCE_SQL[name], data_dir)
    )
