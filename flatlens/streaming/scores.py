"""Streaming job that updates price predictions as listings change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatlens import schemas
from flatlens.markets import Market
from flatlens.operators import features, scoring
from flatlens.operators.scoring import Models
from flatlens.sources.keyed_tables import KeyedTable
from flatlens.sources.model_store import load_models
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming.listings import read_sightings
from flatlens.streaming.runner import run_available_now

SCORE_SCHEMA = schemas.build_schema(
    hash_id=schemas.LONG,
    updated_at=schemas.TIME,
    price=schemas.LONG,
    predicted_price=schemas.DOUBLE,
    delta=schemas.DOUBLE,
    delta_label=schemas.TEXT,
)


class LiveScores:
    """Persisted scores for one market's listings. Each table version records the ID of the model that produced it."""

    def __init__(self, warehouse: Warehouse, market: Market, model: str) -> None:
        self.spark = warehouse.spark
        self.market = market
        self.model = model
        self.listings = warehouse.table(market)
        self.table = KeyedTable(
            self.spark,
            warehouse.path(f"{market.name}_live_scores"),
            SCORE_SCHEMA,
            ["hash_id"],
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, updates_df: DataFrame | None = None) -> None:
        """Rescore the listings in ``updates_df``, or all listings if the scores are not from the current model.

        Scoring uses the merged listing rather than its latest observation, as their first-seen columns may differ.
        """
        models = load_models(self.spark, self.model, [self.market])
        model_id = models[self.market].uid if models else "no model"
        if self.table.note() != model_id:
            self.table.replace(self._score(self.listings.read(), models), note=model_id)
        elif updates_df is not None:
            keys_df = updates_df.select("hash_id").distinct()
            self.table.replace_keys(
                keys_df, self._score(self.listings.read_keys(keys_df), models)
            )

    def _score(self, listings_df: DataFrame, models: Models) -> DataFrame:
        prepared_df = features.prepare_served_listings(
            schemas.as_listings(listings_df, self.market)
        )
        return scoring.score_listings(prepared_df, models).select(*SCORE_SCHEMA.names)


def refresh_scores(
    observations_path: str,
    warehouse: Warehouse,
    model: str,
    market: Market,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert observations that arrived since the last run, rescore the affected listings, and return all scores."""
    scores = LiveScores(warehouse, market, model)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scores.listings.upsert(batch_df)
        scores.refresh(batch_df)

    observations_df = read_sightings(
        warehouse.spark, observations_path, market, files_per_batch
    )
    run_available_now(
        observations_df.writeStream.foreachBatch(process_batch),
        warehouse.path(f"progress/{market.name}_live_scores"),
    )
    # The model may have changed even if no new files have arrived.
    scores.listings.create_if_missing()
    scores.refresh()
    return scores.read()
