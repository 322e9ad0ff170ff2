"""Storage layout for the tables maintained by the ingest jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flatlens import schemas
from flatlens.frames import empty_frame
from flatlens.markets import MARKETS, Market
from flatlens.operators import normalize, payloads
from flatlens.sources.keyed_tables import KeyedTable, ListingTable
from flatlens.sources.tables import scan_listings


@dataclass(frozen=True)
class Warehouse:
    """The root folder for the listing tables and their derived tables.

    ``start_from`` maps each market to an existing table that seeds its listing table if the warehouse has none yet.
    """

    spark: SparkSession
    root: str
    start_from: Mapping[Market, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table_paths(self) -> dict[Market, str]:
        return {market: self.path(market.table) for market in MARKETS}

    def starting_table(self, market: Market) -> DataFrame:
        if market not in self.start_from:
            return empty_frame(self.spark, schemas.table_schema(market))
        return scan_listings(
            self.spark, self.start_from[market], market, missing_ok=True
        )

    def table(self, market: Market) -> ListingTable:
        return ListingTable(
            self.spark, self.path(market.table), market, self.starting_table(market)
        )

    def quarantine(self) -> KeyedTable:
        """Return the table of rejected summaries. It is keyed, so re-ingesting a page creates no duplicates."""
        return KeyedTable(
            self.spark,
            self.path("quarantine"),
            normalize.QUARANTINE_SCHEMA,
            payloads.SUMMARY_KEY,
        )

    def record_faults(self, outcomes_df: DataFrame) -> None:
        """Quarantine invalid summaries and release those that a newer detail record has made valid."""
        self.quarantine().replace_keys(
            outcomes_df, normalize.quarantine_rows(outcomes_df)
        )
