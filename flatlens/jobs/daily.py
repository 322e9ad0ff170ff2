"""End-to-end daily pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens import schemas
from flatlens.frames import union_all
from flatlens.jobs.ingest import ingest
from flatlens.jobs.serving import write_scores
from flatlens.markets import MARKETS
from flatlens.operators import reports
from flatlens.operators.normalize import DEFAULT_BASE_URL
from flatlens.sources.tables import LandingZone
from flatlens.sources.versions import publish_table
from flatlens.sources.warehouse import Warehouse


def refresh_and_report(
    landing: LandingZone,
    warehouse: Warehouse,
    model_path: str,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Ingest both markets, rescore the merged tables, then publish and return the district report.

    A listing is new if it was first observed in this landing batch and is absent from the warehouse's seed tables.
    Neither condition changes when an interrupted or completed day is rerun, so the report is idempotent.
    """
    ingest(landing, warehouse, base_url=base_url)
    scores = write_scores(
        warehouse.spark, warehouse.table_paths(), model_path, warehouse.path("scores")
    )
    seed_listings = union_all(
        schemas.as_listings(warehouse.starting_table(market), market)
        for market in MARKETS
    )
    first_fetch = landing.pages().agg(F.min("fetched_at")).scalar()
    return publish_table(
        reports.district_changes(scores, seed_listings, first_fetch),
        warehouse.path("district_report"),
    )
