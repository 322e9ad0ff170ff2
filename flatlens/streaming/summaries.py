"""Streaming job that aggregates observations by day and district during a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens import schemas
from flatlens.markets import Market
from flatlens.operators.history import (
    DISTRICT_DAILY,
    add_to_district_daily,
    select_dated_observations,
)
from flatlens.sources.versions import VersionedTable
from flatlens.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_file_stream,
)


def update_district_daily(
    spark: SparkSession,
    observations_path: str,
    output_dir: str,
    market: Market,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add observations that arrived since the last run to the summary, and return the full summary.

    There is no watermark: a late observation updates the day it belongs to and late duplicates are still dropped.
    Each version of the summary records its batch ID, which makes replaying a batch idempotent.
    """
    summary_table = VersionedTable(
        spark, f"{output_dir}/district_daily", DISTRICT_DAILY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if summary_table.note() == str(batch_id):
            # A replayed batch must still be executed, or the stream would not commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            summary_table.replace(
                add_to_district_daily(summary_table.read(), batch_df),
                note=str(batch_id),
            )

    observations_df = read_file_stream(
        spark, observations_path, schemas.observation_schema(market), files_per_batch
    )
    writer = (
        deduplicate_stream(select_dated_observations(observations_df))
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    run_available_now(writer, f"{output_dir}/progress")
    return summary_table.read().drop("priced", "price_total")
