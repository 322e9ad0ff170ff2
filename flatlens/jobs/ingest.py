"""Jobs that ingest landing zone data into the listing tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from flatlens import schemas
from flatlens.markets import MARKETS, Market
from flatlens.operators import conform, crawl_audit, normalize, payloads, upsert
from flatlens.session import new_work_dir, run_concurrently
from flatlens.sources.stores import Database
from flatlens.sources.tables import LandingZone
from flatlens.sources.versions import publish_table
from flatlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest(
    landing: LandingZone,
    warehouse: Warehouse,
    markets: Sequence[Market] = MARKETS,
    max_pages: int = 0,
    base_url: str = normalize.DEFAULT_BASE_URL,
) -> DataFrame:
    """Upsert all landed data for ``markets`` into their tables and return the per-run report.

    Tables are created if missing, and invalid summaries are quarantined. Every write is atomic and the
    upsert is idempotent, so an interrupted job can be recovered by rerunning it.
    """
    market_filter = col("market").isin([market.name for market in markets])
    pages = landing.pages().filter(market_filter)
    outcomes = materialize_outcomes(
        normalize.normalize(
            pages,
            landing.details().filter(market_filter),
            landing.code_labels(),
            max_pages,
            base_url,
        )
    )

    def write_report() -> DataFrame:
        report_name = "ingest_report_" + "_".join(market.name for market in markets)
        return publish_table(
            crawl_audit.ingest_report(pages, outcomes), warehouse.path(report_name)
        )

    def upsert_market(market: Market) -> None:
        warehouse.table(market).upsert(
            normalize.select_saved_observations(outcomes, market)
        )

    upsert_tasks = [partial(upsert_market, market) for market in markets]
    return run_concurrently(
        landing.spark,
        write_report,
        partial(warehouse.record_faults, outcomes),
        *upsert_tasks,
    )[0]


def materialize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Materialize the outcomes for reuse by several writes, and log the number of summaries per outcome.

    They are written to the shared directory as Parquet, partitioned by outcome and market, so each downstream
    write reads only the partitions and columns it needs.
    """
    metrics = Observation()
    path = new_work_dir(outcomes.sparkSession, "outcomes")
    counts = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("skipped", "failed", "saved")
    )
    observed_df = outcomes.observe(metrics, count("*").alias("collected"), *counts)
    observed_df.write.partitionBy("outcome", "market").parquet(path)
    log.info(
        "Collected %(collected)d summaries: %(skipped)d skipped, %(failed)d failed, %(saved)d saved.",
        metrics.get,
    )
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)


def quarantine_summaries(
    landing: LandingZone, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Validate the landed summaries without merging them. Return the valid rows and the full quarantine table."""
    summaries = payloads.read_summaries(landing.pages())
    details = payloads.parse_details(landing.details())
    classified_df = normalize.with_rejected_json(
        normalize.classify_summaries(summaries, details)
    )
    outcomes = materialize_outcomes(
        classified_df.select(*normalize.QUARANTINE_SCHEMA.names, "outcome", "summary")
    )
    warehouse.record_faults(outcomes)
    return outcomes.filter(col("outcome") == "saved"), warehouse.quarantine().read()


def write_refetch_backlog(landing: LandingZone, output_path: str) -> DataFrame:
    """Publish the pages and details that the crawler should request next."""
    return publish_table(
        crawl_audit.refetch_backlog(landing.pages(), landing.details()), output_path
    )


def merge_observations(
    observations: str, warehouse: Warehouse, market: Market
) -> DataFrame:
    """Upsert a backlog of parsed observations into the market's table and return the updated table."""
    observations_df = warehouse.spark.read.schema(
        schemas.observation_schema(market)
    ).parquet(observations)
    table = warehouse.table(market)
    table.upsert(upsert.observations_to_merge_input(observations_df))
    return table.rows()


def import_from_database(
    database: Database, warehouse: Warehouse, market: Market
) -> DataFrame:
    """Upsert the market's table from a relational database into the warehouse and return the updated table."""
    table = warehouse.table(market)
    table.upsert(
        upsert.table_to_merge_input(
            database.read(market.table, schemas.table_schema(market))
        )
    )
    return table.rows()


def load_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    market: Market,
    run_time: datetime,
) -> DataFrame:
    """Conform a loosely typed export to the market's schema and publish it to ``output_path``."""
    return publish_table(
        conform.conform_schema(spark.read.parquet(export_path), market, run_time),
        output_path,
    )
