"""Streaming ingestion of an in-progress crawl, where details may arrive before their pages, long after, or never.

A late detail can change data stored by an earlier batch: it supplies first-seen columns and may invalidate its
summaries. Merges are not reversible, so this job also stores the baseline rows and one observation per listing per run.
New pages and details determine which observations to recompute from all landed data, and the affected listings are
then rebuilt from their baseline rows and observations. Every step overwrites by key, so replaying a batch is
idempotent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from flatlens import schemas
from flatlens.jobs.ingest import materialize_outcomes
from flatlens.markets import MARKETS, Market, in_market
from flatlens.operators import normalize, payloads, upsert
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.operators.payloads import DETAIL_KEY
from flatlens.operators.screens import apply_bloom_filter, bloom_filter_join
from flatlens.session import checkpoint_to_shared_dir, run_concurrently
from flatlens.sources.keyed_tables import KeyedTable, ListingTable
from flatlens.sources.tables import LandingZone
from flatlens.sources.versions import VersionedTable
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming.runner import run_available_now, read_file_stream


def ingest_live_crawl(
    landing: LandingZone,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    base_url: str = normalize.DEFAULT_BASE_URL,
) -> None:
    """Ingest the page and detail files that have landed since the last run, for both markets.

    Landed files must be retained while their crawl run may still receive more files. Once this job has run, it must be
    the only writer to the warehouse's listing tables.
    """
    spark = landing.spark
    baselines = dict(
        zip(
            MARKETS,
            run_concurrently(
                spark,
                *(
                    partial(_load_baseline_listings, warehouse, market)
                    for market in MARKETS
                ),
            ),
        )
    )
    tables = {
        market: ListingTable(spark, path, market, baselines[market])
        for market, path in warehouse.table_paths().items()
    }

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        summaries_df = payloads.read_summaries(
            batch_df.filter(isnotnull("page")).select(*schemas.RESULT_PAGES.names)
        )
        details_df = batch_df.filter(isnull("page"))
        affected_keys_df = checkpoint_to_shared_dir(
            summaries_df.select(*DETAIL_KEY)
            .union(details_df.select(*DETAIL_KEY))
            .distinct()
        )
        outcomes_df = materialize_outcomes(
            _normalize_affected_summaries(
                affected_keys_df,
                replace(landing, spark=batch_df.sparkSession),
                base_url,
            )
        )

        def update_market(market: Market) -> None:
            keys_df = (
                affected_keys_df.filter(in_market(market))
                .select("hash_id", "run_id")
                .dropna()
            )
            observations_df = normalize.select_saved_observations(
                outcomes_df, market, "run_id"
            )
            observations_table = _get_sightings_table(warehouse, market)
            observations_table.replace_keys(
                keys_df, upsert.merge_observations(observations_df, market, "run_id")
            )
            listing_ids_df = checkpoint_to_shared_dir(
                keys_df.select("hash_id").distinct()
            )
            baseline_df = bloom_filter_join(
                baselines[market], listing_ids_df, ["hash_id"], "left_semi"
            )
            history_df = (
                observations_table.read_keys(listing_ids_df)
                .drop("run_id")
                .unionByName(baseline_df)
            )
            tables[market].replace_keys(
                listing_ids_df, upsert.merge_observations(history_df, market)
            )

        run_concurrently(
            spark,
            partial(warehouse.record_faults, outcomes_df),
            *(partial(update_market, market) for market in MARKETS),
        )

    pages_stream, details_stream = (
        read_file_stream(
            spark, landing.path(name), schema, files_per_batch, landing.file_format
        )
        for name, schema in (
            ("result_pages", schemas.RESULT_PAGES),
            ("listing_details", schemas.LISTING_DETAILS),
        )
    )
    fetches_stream = pages_stream.unionByName(details_stream, allowMissingColumns=True)
    run_available_now(
        fetches_stream.writeStream.foreachBatch(ingest_batch),
        warehouse.path("progress/live_crawl"),
    )
    for table in tables.values():
        table.create_if_missing()


def _get_sightings_table(warehouse: Warehouse, market: Market) -> KeyedTable:
    """Return the table that holds one merged observation per listing per run."""
    schema = upsert.merge_input_schema(market).add("run_id", schemas.LONG)
    return KeyedTable(
        warehouse.spark,
        warehouse.path(f"{market.name}_sightings"),
        schema,
        ["hash_id", "run_id"],
    )


def _load_baseline_listings(warehouse: Warehouse, market: Market) -> DataFrame:
    """Return a snapshot of the listing table from before its first live ingest. The snapshot is written only once.

    A warehouse that has observations but no snapshot stores the baseline rows among its observations as a separate run.
    """
    baseline_table = VersionedTable(
        warehouse.spark,
        warehouse.path(f"{market.name}_inherited"),
        upsert.merge_input_schema(market),
    )
    if (
        not baseline_table.exists()
        and not _get_sightings_table(warehouse, market).exists()
    ):
        baseline_table.replace(warehouse.table(market).sightings())
    return baseline_table.read()


def _normalize_affected_summaries(
    affected_keys_df: DataFrame, landing: LandingZone, base_url: str
) -> DataFrame:
    """Normalize all landed summaries whose detail key is in ``affected_keys_df``, including those with null ids.

    Details are only Bloom-filtered, to avoid shuffling their bodies. False positives match no summary and are harmless.
    """
    join_keys_df = broadcast_or_shuffle(
        affected_keys_df.select(struct(*DETAIL_KEY).alias("_touched"))
    )
    run_summaries_df = payloads.read_summaries(
        payloads.filter_to_matching_runs(landing.pages(), affected_keys_df)
    )
    summaries_df = run_summaries_df.join(
        join_keys_df, struct(*DETAIL_KEY) == col("_touched"), "left_semi"
    )
    details_df = apply_bloom_filter(
        payloads.filter_to_matching_runs(landing.details(), affected_keys_df),
        affected_keys_df,
        DETAIL_KEY,
    )
    return normalize.normalize_summaries(
        summaries_df, details_df, landing.code_labels(), base_url
    )
