"""Readers for the input tables. Explicit schemas avoid running a Spark job for schema inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatlens import schemas
from flatlens.frames import collect_bounded, empty_frame, union_all
from flatlens.markets import MARKETS, SALE, Market
from flatlens.operators.attributes import CodeLabels
from flatlens.session import Threshold
from flatlens.sources.files import Location
from flatlens.sources.keyed_tables import MANIFEST_FILE, ListingTable

MAX_CODE_LABELS = Threshold("spark.flatlens.maxCodeLabels", 10_000)

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def scan_listings(
    spark: SparkSession,
    path: str,
    market: Market,
    columns: Sequence[str] | None = None,
    *,
    missing_ok: bool | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Read a market's listings from plain Parquet, a published table or a table maintained by the ingest job.

    A missing table reads as empty if ``missing_ok``, which defaults to true for the rent market only.
    Any other read failure raises. ``as_stored`` uses the stored schema instead of the declared one.
    """
    schema = schemas.table_schema(market)
    listing_table = ListingTable(spark, path, market)
    version_paths = [version.path for version in listing_table.current()]
    if (
        version_paths
        and Location(spark, f"{version_paths[0]}/{MANIFEST_FILE}").exists()
    ):
        df = listing_table.rows()
    elif (
        market.table_is_optional if missing_ok is None else missing_ok
    ) and not Location(spark, path).exists():
        df = empty_frame(spark, schema)
    else:
        df = (spark.read if as_stored else spark.read.schema(schema)).parquet(
            *(version_paths or [path])
        )
    return df.select(*columns) if columns else df


def read_listings(spark: SparkSession, path: str, market: Market) -> DataFrame:
    """Read a market's table in the common listing schema that the operators expect."""
    return schemas.as_listings(scan_listings(spark, path, market), market)


def read_markets(spark: SparkSession, paths: Mapping[Market, str]) -> DataFrame:
    """Read the listings of several markets and union them into one DataFrame."""
    return union_all(
        read_listings(spark, path, market) for market, path in paths.items()
    )


def read_landed_fetches(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read raw crawler responses from Parquet or JSON Lines files.

    Parsing a response body costs far more than shuffling it, so input too small to use all cores is repartitioned.
    """
    fetches_df = spark.read.schema(schema).format(file_format).load(path)
    files = fetches_df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(files) < num_cores
        and sum(Location(spark, file).size() for file in files)
        < num_cores * ROW_GROUP_BYTES
    ):
        return fetches_df.repartition(num_cores)
    return fetches_df


def read_code_labels(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> CodeLabels:
    """Collect the site's code-to-label lookups, a few dozen rows that become literals in the query plan."""
    labels_df = spark.read.schema(schemas.CODE_LABELS).format(file_format).load(path)
    code_labels: dict[str, dict[int, str]] = {}
    for row in sorted(
        collect_bounded(
            labels_df, MAX_CODE_LABELS.for_session_of(labels_df), "code labels"
        )
    ):
        code_labels.setdefault(row.code_list, {})[row.code] = row.label
    return code_labels


@dataclass(frozen=True)
class LandingZone:
    """The folder where the crawler writes ``result_pages``, ``listing_details`` and ``code_labels``.

    Each dataset is a file or a folder of files, with the file format as its extension.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.{self.file_format}"

    def pages(self) -> DataFrame:
        return (
            self.spark.read.schema(schemas.RESULT_PAGES)
            .format(self.file_format)
            .load(self.path("result_pages"))
        )

    def details(self) -> DataFrame:
        return read_landed_fetches(
            self.spark,
            self.path("listing_details"),
            schemas.LISTING_DETAILS,
            self.file_format,
        )

    def code_labels(self) -> CodeLabels:
        return read_code_labels(self.spark, self.path("code_labels"), self.file_format)


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``NAME.parquet`` file or subfolder per table."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def table_paths(self) -> dict[Market, str]:
        return {market: self.path(market.table) for market in MARKETS}

    def table(self, market: Market) -> DataFrame:
        return scan_listings(self.spark, self.path(market.table), market)

    def listings(self, *markets: Market) -> DataFrame:
        """Read the listings of the given markets, defaulting to both."""
        return read_markets(
            self.spark,
            {market: self.path(market.table) for market in markets or MARKETS},
        )

    def model_path(self) -> str:
        return self.path("model_terms")

    def export_path(self, market: Market) -> str:
        return self.path(f"{market.table}_export")

    def export(self, market: Market) -> DataFrame:
        """Read a copy of the market's table exported from another store, keeping that store's column types."""
        return self.spark.read.parquet(self.export_path(market))

    def observations(self) -> DataFrame:
        return self._read("flat_observations", schemas.observation_schema(SALE))

    def requests(self) -> DataFrame:
        return self._read("valuation_requests", schemas.VALUATION_REQUESTS)

    def saved_filters(self) -> DataFrame:
        return self._read("saved_filters", schemas.SAVED_FILTERS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
