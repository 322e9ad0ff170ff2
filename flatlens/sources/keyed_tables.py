"""Tables with one row per key, updated by rewriting only the hash buckets affected by a batch.

Each write stores its buckets in a new version folder, with a manifest that maps every bucket to its current folder.
Readers scan those folders as plain Parquet, with no merge, join or shuffle at read time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from flatlens.frames import empty_frame
from flatlens.markets import Market
from flatlens.operators import upsert
from flatlens.operators.screens import bloom_filter_join
from flatlens.session import Threshold
from flatlens.sources.files import Location
from flatlens.sources.versions import VersionedFolder

# A table's bucket count is fixed until the table is fully replaced.
TABLE_BUCKETS = Threshold("spark.flatlens.tableBuckets", 8)
MANIFEST_FILE = "_BUCKETS.json"


@dataclass(frozen=True)
class _Manifest:
    """The bucket count and a mapping from each non-empty bucket folder to the version folder that contains it."""

    buckets: int
    versions: dict[str, str]


class KeyedTable(VersionedFolder):
    """A table bucketed by its first ``key`` column. Key columns are never null; a missing table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)
        self.sort_by = sort_by

    def read(self) -> DataFrame:
        manifest = self._manifest()
        return self._scan(manifest, manifest.versions)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on the key columns it contains, scanning only the relevant buckets."""
        manifest = self._manifest()
        join_keys = [name for name in self.key if name in keys_df.columns]
        stored_df = self._scan(manifest, self._touched(manifest, keys_df))
        return bloom_filter_join(
            stored_df, keys_df.select(*join_keys), join_keys, "left_semi"
        ).select(*self.schema.names)

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        self._rewrite(_Manifest(TABLE_BUCKETS.for_session_of(df), {}), (), df, note)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``df``, deleting keys that have no replacement. Idempotent."""
        manifest = self._manifest()
        if not manifest.versions:
            self.replace(df, self.note())
        elif affected_buckets := self._touched(manifest, keys_df):
            unchanged_df = self._without(
                self._scan(manifest, affected_buckets), keys_df
            )
            self._rewrite(
                manifest, affected_buckets, df.unionByName(unchanged_df), self.note()
            )

    def superseded(self) -> list[str]:
        referenced_paths = {
            f"{self.path}/{version}" for version in self._manifest().versions.values()
        }
        return [path for path in super().superseded() if path not in referenced_paths]

    def _manifest(self) -> _Manifest:
        for version in self.current():
            return _Manifest(
                **json.loads(
                    Location(self.spark, f"{version.path}/{MANIFEST_FILE}").read_text()
                )
            )
        return _Manifest(TABLE_BUCKETS.default, {})

    def _bucket(self, manifest: _Manifest) -> Column:
        return pmod(F.hash(self.key[0]), lit(manifest.buckets)).alias("bucket")

    def _touched(self, manifest: _Manifest, keys_df: DataFrame) -> set[str]:
        return {
            f"bucket={row.bucket}"
            for row in keys_df.select(self._bucket(manifest)).distinct().collect()
        }

    def _scan(self, manifest: _Manifest, buckets: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/{version}/{name}"
            for name, version in manifest.versions.items()
            if name in buckets
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, self.schema)
        )

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return bloom_filter_join(df, keys_df.select(*self.key), self.key, "left_anti")

    def _rewrite(
        self,
        manifest: _Manifest,
        affected_buckets: Collection[str],
        df: DataFrame,
        note: str | None,
    ) -> None:
        def write_version(path: str) -> None:
            bucketed_df = df.select(*self.schema.names, self._bucket(manifest))
            bucketed_df.sortWithinPartitions("bucket", *self.sort_by).write.partitionBy(
                "bucket"
            ).parquet(path)
            unchanged_buckets = {
                name: version
                for name, version in manifest.versions.items()
                if name not in affected_buckets
            }
            written_buckets = [
                name
                for name in Location(self.spark, path).children()
                if name.startswith("bucket=")
            ]
            new_manifest = _Manifest(
                manifest.buckets,
                unchanged_buckets
                | dict.fromkeys(written_buckets, path.rpartition("/")[2]),
            )
            Location(self.spark, f"{path}/{MANIFEST_FILE}").create(
                json.dumps(asdict(new_manifest))
            )

        self.commit(write_version, note=note)


class ListingTable(KeyedTable):
    """A market's stored listings, merged with :func:`~flatlens.operators.upsert.merge_observations`.

    ``start_from`` is an existing plain table used to seed this one. It is read on the first write and never modified.
    Files are sorted by district and price, so filters on those columns can skip pages using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        market: Market,
        start_from: DataFrame | None = None,
    ) -> None:
        super().__init__(
            spark,
            path,
            upsert.merge_input_schema(market),
            ["hash_id"],
            ["district", market.price_column],
        )
        self.market = market
        self.start_from = start_from

    def rows(self) -> DataFrame:
        """Return the table in the market's schema, without the arrival metadata columns."""
        return self.read().drop(*upsert.ARRIVAL_COLUMNS)

    def create_if_missing(self) -> None:
        if not self.exists():
            self.replace(self._starting_rows())

    def sightings(self) -> DataFrame:
        """Return the rows with their arrival metadata, or the seed rows if the table does not exist."""
        return self.read() if self.exists() else self._starting_rows()

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``df``. A missing table is created in the same write."""
        if self.exists():
            super().replace_keys(keys_df, df)
        else:
            self.replace(df.unionByName(self._without(self._starting_rows(), keys_df)))

    def upsert(self, observations_df: DataFrame) -> None:
        """Upsert observations into the table, creating it if it does not exist. Idempotent."""
        manifest = self._manifest()
        if not self.exists():
            self.replace(
                upsert.merge_observations(
                    self._starting_rows().unionByName(observations_df), self.market
                )
            )
        elif affected_buckets := self._touched(manifest, observations_df):
            merged_df = upsert.merge_observations(
                self._scan(manifest, affected_buckets).unionByName(observations_df),
                self.market,
            )
            self._rewrite(manifest, affected_buckets, merged_df, None)

    def _starting_rows(self) -> DataFrame:
        if self.start_from is None:
            return empty_frame(self.spark, self.schema)
        return upsert.table_to_merge_input(self.start_from)
