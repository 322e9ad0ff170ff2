"""Streaming job that processes valuation requests as they arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatlens import schemas
from flatlens.markets import Market
from flatlens.operators import features, valuation
from flatlens.session import checkpoint_to_shared_dir
from flatlens.sources.model_store import load_models
from flatlens.sources.tables import read_markets
from flatlens.sources.versions import VersionedTable
from flatlens.streaming.runner import run_available_now, read_file_stream

RESPONSE_SCHEMA = schemas.build_schema(
    request_id=schemas.LONG,
    market=schemas.TEXT,
    requested_at=schemas.TIME,
    predicted_price=schemas.DOUBLE,
    confidence=schemas.DOUBLE,
    band=schemas.TEXT,
)


def answer_new_requests(
    spark: SparkSession,
    requests: str,
    sources: Mapping[Market, str],
    model: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the request files that have landed since the last run and return all responses so far.

    The streaming query is stateless. Each batch is deduplicated against the request ids in the response table before
    it is appended, so neither late duplicates nor replayed batches produce a second response.
    The listings are read once per run, not once per batch.
    """
    response_table = VersionedTable(spark, f"{output}/answers", RESPONSE_SCHEMA)
    centroids_df = checkpoint_to_shared_dir(
        valuation.area_centroids(
            features.prepare_served_listings(read_markets(spark, sources))
        )
    )
    models = load_models(spark, model)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        processed_ids_df = (
            response_table.read()
            .select("request_id")
            .filter(col("request_id").between(min_id, max_id))
        )
        new_requests_df = checkpoint_to_shared_dir(
            valuation.deduplicate_requests(batch_df).join(
                processed_ids_df, "request_id", "left_anti"
            )
        )
        if not new_requests_df.isEmpty():
            response_table.append(
                valuation.value_requests(new_requests_df, centroids_df, models).select(
                    *RESPONSE_SCHEMA.names
                )
            )

    requests_stream = read_file_stream(
        spark, requests, schemas.VALUATION_REQUESTS, files_per_batch
    )
    run_available_now(
        requests_stream.writeStream.foreachBatch(process_batch), f"{output}/progress"
    )
    return response_table.read()
