"""Streaming jobs that upsert into the listing tables.

All state lives in the target table. The merge orders observations by event time, so no watermark is needed
and late data is never dropped.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatlens import schemas
from flatlens.jobs.ingest import materialize_outcomes
from flatlens.markets import MARKETS, Market
from flatlens.operators import normalize, payloads, upsert
from flatlens.session import run_concurrently
from flatlens.sources.tables import LandingZone
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming.runner import (
    DEFAULT_INTERVAL,
    run_available_now,
    read_file_stream,
    run_periodically,
)


def ingest_new_pages(
    landing: LandingZone,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    base_url: str = normalize.DEFAULT_BASE_URL,
) -> None:
    """Ingest the page files that have landed since the last run, for both markets.

    Use this for completed crawls: each summary is merged once, with the detail available at that time. Only the runs in
    the current batch are parsed. For late-arriving details, use :func:`~flatlens.streaming.crawl.ingest_live_crawl`.
    """
    spark = landing.spark
    tables = [warehouse.table(market) for market in MARKETS]

    def ingest_batch(pages_df: DataFrame, _batch_id: int) -> None:
        details_df = payloads.filter_to_matching_runs(
            replace(landing, spark=pages_df.sparkSession).details(), pages_df
        )
        outcomes_df = materialize_outcomes(
            normalize.normalize(
                pages_df, details_df, landing.code_labels(), base_url=base_url
            )
        )
        run_concurrently(
            spark,
            partial(warehouse.record_faults, outcomes_df),
            *(
                partial(
                    table.upsert,
                    normalize.select_saved_observations(outcomes_df, table.market),
                )
                for table in tables
            ),
        )

    path = landing.path("result_pages")
    pages_stream = read_file_stream(
        spark, path, schemas.RESULT_PAGES, files_per_batch, landing.file_format
    )
    run_available_now(
        pages_stream.writeStream.foreachBatch(ingest_batch),
        warehouse.path("progress/pages"),
    )
    for table in tables:
        table.create_if_missing()


def scheduled_ingest(
    landing: LandingZone,
    warehouse: Warehouse,
    interval: timedelta = DEFAULT_INTERVAL,
    runs: int | None = None,
    base_url: str = normalize.DEFAULT_BASE_URL,
) -> list[Exception]:
    """Run :func:`ingest_new_pages` immediately, then every ``interval``, and return the errors from failed runs."""
    return run_periodically(
        partial(ingest_new_pages, landing, warehouse, base_url=base_url), interval, runs
    )


def read_sightings(
    spark: SparkSession, path: str, market: Market, files_per_batch: int | None
) -> DataFrame:
    """Read a market's observation files as a stream in the merge input schema."""
    observations_stream = read_file_stream(
        spark, path, schemas.observation_schema(market), files_per_batch
    )
    return upsert.observations_to_merge_input(observations_stream)


def merge_new_observations(
    observations: str,
    warehouse: Warehouse,
    market: Market,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the observation files that have landed since the last run and return the updated table."""
    table = warehouse.table(market)
    observations_stream = read_sightings(
        warehouse.spark, observations, market, files_per_batch
    )
    writer = observations_stream.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
    run_available_now(writer, warehouse.path(f"progress/{market.name}_observations"))
    table.create_if_missing()
    return table.rows()
