"""Tests for the outputs and idempotency of the batch jobs."""

from __future__ import annotations

import json
import math

import pytest

from flatlens import schemas
from flatlens.jobs import daily, ingest, serving
from flatlens.markets import RENT, SALE
from flatlens.operators import crawl_audit, normalize
from flatlens.sources.keyed_tables import ListingTable
from flatlens.sources.tables import LandingZone
from flatlens.sources.versions import read_published_table
from flatlens.sources.warehouse import Warehouse
from tests.samples import (
    FLAT_SCHEMA,
    at,
    make_detail_fetch,
    flat,
    items,
    make_page_fetch,
    summary,
    make_model_term,
    write,
    write_landing,
)
from tests.support import index_by_key, column, collect_rows

LOCATION_FIELDS = {"locality": "Praha 3", "gps": {"lat": 50.08, "lon": 14.45}}

PAGES = [
    make_page_fetch(
        1,
        summary(1, price=90, **LOCATION_FIELDS),
        summary(2, **LOCATION_FIELDS),
        summary(3, price=1),
        summary(None),
        fetched_at=at(1),
    ),
    make_page_fetch(2, summary(4, **LOCATION_FIELDS), page=2, fetched_at=at(1)),
    make_page_fetch(
        3, summary(5, price=20_000, **LOCATION_FIELDS), market="rent", fetched_at=at(1)
    ),
]
DETAILS = [make_detail_fetch(11, 2, items(("Výtah", True)))]


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, write_landing(tmp_path / "landing", PAGES, DETAILS))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seed_path = write(
        tmp_path / "flats.parquet", FLAT_SCHEMA, [flat(1, price=100), flat(9)]
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), {SALE: seed_path})


@pytest.fixture
def model(tmp_path) -> str:
    return write(
        tmp_path / "terms.parquet",
        schemas.MODEL_TERMS,
        [make_model_term("intercept", math.log1p(4_000_000))],
    )


def test_interrupted_ingest_leaves_table_readable_and_recovers_on_rerun(
    landing, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    warehouse.table(SALE).create_if_missing()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ListingTable, "upsert", raise_interrupted)
        ingest.ingest(landing, warehouse)
    assert column(warehouse.table(SALE).rows(), "price") == [100, 5_000_000]

    for _ in range(2):
        report = index_by_key(ingest.ingest(landing, warehouse), "market")
        assert list(report["sale"].values()) == ["sale", 1, 5, 1, 1, 3, 3, 2]
        flats = index_by_key(warehouse.table(SALE).rows())
        assert (sorted(flats), flats[1]["price"], flats[2]["lift"]) == (
            [1, 2, 4, 9],
            90,
            True,
        )
        assert column(warehouse.table(RENT).rows(), "monthly_rent") == [20_000]
        (rejected,) = collect_rows(warehouse.quarantine().read())
        assert (rejected["reason"], json.loads(rejected["summary_json"])) == (
            "no_key",
            summary(None),
        )


def test_late_arriving_detail_updates_row_but_preserves_insert_only_columns(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    pages = [make_page_fetch(1, *map(summary, range(60)))]
    late_details = [
        make_detail_fetch(100 + i, i, items(("Výtah", True), ("Podlaží", 4)))
        for i in range(60)
    ]
    newer_details = [
        make_detail_fetch(
            10 + i, i, items(("Výtah", False), ("Podlaží", 5)), fetched_at=at(1)
        )
        for i in range(60)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for num_partitions, details, expected_floor in (
        (8, [], None),
        (1, late_details, 4),
        (5, late_details + newer_details, 5),
        (3, late_details, 5),
    ):
        configure("spark.sql.shuffle.partitions", num_partitions)
        ingest.ingest(
            LandingZone(
                spark, write_landing(tmp_path / str(num_partitions), pages, details)
            ),
            warehouse,
            [SALE],
        )
        assert (
            warehouse.table(SALE).rows().select("lift", "floor").collect()
            == [(None, expected_floor)] * 60
        )


def test_ingest_report_prunes_unused_outcome_columns(landing):
    outcomes_df = ingest.materialize_outcomes(
        normalize.normalize(landing.pages(), landing.details(), landing.code_labels())
    )
    plan = (
        crawl_audit.ingest_report(landing.pages(), outcomes_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "ReadSchema: struct<run_id:bigint,hash_id:bigint,detail_fetch_id:bigint>"
        in plan
    )


def test_ingest_from_json_landing_zone_respects_max_pages(spark, landing, tmp_path):
    for name in ("result_pages", "listing_details", "code_labels"):
        spark.read.parquet(landing.path(name)).write.json(
            f"{tmp_path}/json/{name}.json"
        )
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    ingest.ingest(
        LandingZone(spark, f"{tmp_path}/json", "json"), warehouse, [SALE], max_pages=1
    )
    assert column(warehouse.table(SALE).rows(), "scraped_at") == [at(1), at(1)]
    assert not warehouse.table(RENT).exists()


def test_daily_report_counts_new_listings_from_current_batch_only(
    spark, landing, warehouse, model, tmp_path
):
    def collect_market_counts(report_df):
        return {
            row.market: (row.listings, row.new_listings, row.underpriced)
            for row in report_df.collect()
        }

    assert collect_market_counts(
        daily.refresh_and_report(landing, warehouse, model)
    ) == {"sale": (4, 2, 1), "rent": (1, 1, 0)}
    next_page = make_page_fetch(
        4,
        summary(2, **LOCATION_FIELDS),
        summary(6, **LOCATION_FIELDS),
        run_id=2,
        fetched_at=at(2),
    )
    next_landing = LandingZone(spark, write_landing(tmp_path / "next", [next_page]))
    for _ in range(2):
        assert collect_market_counts(
            daily.refresh_and_report(next_landing, warehouse, model)
        ) == {"sale": (5, 1, 1), "rent": (1, 0, 0)}
    assert read_published_table(spark, warehouse.path("scores")).count() == 6


def test_dashboard_writes_filtered_table_and_panels(spark, model, tmp_path):
    rows = [
        flat(1, price=1_250_000, usable_area=55.25, building_condition="Dobrý"),
        flat(2, price=2_750_000, usable_area=1_044.75, updated_at=at(1)),
        flat(3, price=9_000_000),
    ]
    source_path = write(tmp_path / "listed.parquet", FLAT_SCHEMA, rows)
    output_dir = str(tmp_path / "dashboard")
    serving.build_dashboard(
        spark, source_path, model, output_dir, SALE, {"max_price": 3_000_000}
    )

    def read_panel(name, *columns):
        return sorted(
            map(
                tuple,
                read_published_table(spark, f"{output_dir}/{name}")
                .select(*columns)
                .collect(),
            )
        )

    assert read_panel(
        "market_table", "row_no", "hash_id", "price_text", "area_text", "delta_label"
    ) == [
        (1, 2, "2,750,000", "1044.8 m²", "-31% [green]"),
        (2, 1, "1,250,000", "55.2 m²", "-69% [green]"),
    ]
    assert read_panel("market_table", "predicted_text") == [("4,000,000 CZK",)] * 2
    assert read_panel("map_points", "hash_id", "red", "green") == [
        (1, 255, 0),
        (2, 0, 255),
    ]
    assert read_panel(
        "kpis", "listings", "mean_area", "mean_price", "mean_predicted"
    ) == [pytest.approx((2, 550, 2, 4))]
    assert read_panel("asking_vs_predicted", "district", "mean_asking") == [
        ("Praha 3", 2)
    ]
    assert read_panel("category_breakdown", "category", "share") == [("Dobrý", 1)]
    with pytest.raises(ValueError, match="colour"):
        serving.build_dashboard(
            spark, source_path, model, output_dir, SALE, {"colour": "red"}
        )


def test_rent_dashboard_handles_missing_table_and_model(spark, tmp_path):
    panels = serving.build_dashboard(
        spark, f"{tmp_path}/no-table", f"{tmp_path}/no-model", f"{tmp_path}/out", RENT
    )
    assert panels["market_table"].isEmpty()
    assert panels["kpis"].first() == ("rent", 0, None, None, None)
