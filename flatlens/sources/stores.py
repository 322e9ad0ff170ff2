"""Export targets for the listing tables: a folder of Parquet tables, JSON files or a database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StructType

from flatlens.operators.conform import degrade_to
from flatlens.session import new_work_dir, is_single_process
from flatlens.sources.files import Location
from flatlens.sources.versions import VersionedFolder, VersionedTable

CopyMode = Literal["replace", "append"]

CHUNK_ROWS = 500
STAGING_ATTEMPTS = 3
JDBC_SETTINGS_PREFIX = "spark.flatlens.jdbc."
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# SQLSTATE codes for a missing table in PostgreSQL, Derby, DB2 and ODBC-style databases.
_TABLE_NOT_FOUND_SQL_STATES = ("42P01", "42X05", "42704", "42S02")


class Store(Protocol):
    """A storage backend for named tables."""

    def check(self) -> None:
        """Raise if the store can't be reached."""

    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if it doesn't exist."""

    def write(self, table: str, df: DataFrame, mode: CopyMode) -> None:
        """Replace a table's rows and schema, or append rows cast to its existing schema."""


def _check_folder(spark: SparkSession, root: str) -> None:
    if Location(spark, root).is_file():
        raise NotADirectoryError(root)


@dataclass(frozen=True)
class FolderStore:
    """A folder with one versioned Parquet table per name."""

    spark: SparkSession
    root: str

    def check(self) -> None:
        _check_folder(self.spark, self.root)

    def adopt(self, table: str, seed_df: DataFrame) -> None:
        """Seed the table from an external copy, unless it already exists in the store."""
        if not self._table(table).exists():
            self._table(table).replace(seed_df)

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()

    def count(self, table: str) -> int:
        return self.read(table).count() if self._table(table).exists() else 0

    def write(self, table: str, df: DataFrame, mode: CopyMode) -> None:
        target = self._table(table)
        if mode == "append" and target.exists():
            target.append(degrade_to(df, target.read().schema))
        else:
            target.replace(df)

    def _table(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{table}")


@dataclass(frozen=True)
class JsonStore:
    """A folder of JSON Lines chunks per table, for bulk upload. Nulls are explicit and timestamps use ISO 8601."""

    spark: SparkSession
    root: str
    chunk_rows: int = CHUNK_ROWS

    def check(self) -> None:
        _check_folder(self.spark, self.root)

    def chunk_folders(self, table: str) -> list[str]:
        return [version.path for version in self._folder(table).current()]

    def records(self, table: str) -> DataFrame:
        """Return the exported records as JSON strings in the ``value`` column."""
        return self.spark.read.text(self.chunk_folders(table))

    def count(self, table: str) -> int:
        return self.records(table).count() if self._folder(table).exists() else 0

    def write(self, table: str, df: DataFrame, mode: CopyMode) -> None:
        writer = df.write.options(
            maxRecordsPerFile=self.chunk_rows,
            ignoreNullFields=False,
            timestampNTZFormat=JSON_TIME_FORMAT,
        )
        folder = self._folder(table)
        folder.commit(writer.json, full=mode == "replace" or not folder.exists())

    def _folder(self, table: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table}")


@dataclass(frozen=True)
class Database:
    """A relational database accessed through JDBC. Arrays are stored as JSON strings for portability."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    chunk_rows: int = CHUNK_ROWS
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, chunk_rows: int = CHUNK_ROWS
    ) -> Database | None:
        """Return the database configured by the session's ``spark.flatlens.jdbc.*`` settings, or None if no URL is set.

        Each setting is a Spark JDBC option, such as ``url``, ``user``, ``password`` or ``numPartitions``.
        """
        options = {
            name.removeprefix(JDBC_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS_PREFIX)
        }
        connections = int(options.pop("numPartitions", cls.connections))
        return (
            cls(spark, options, chunk_rows, connections) if "url" in options else None
        )

    @classmethod
    def private(cls, spark: SparkSession, chunk_rows: int = CHUNK_ROWS) -> Database:
        """Create an embedded database with Spark's bundled Derby engine, accessible only from this process.

        It is stored in the session's work directory if that is on local disk, and in memory otherwise.
        """
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {JDBC_SETTINGS_PREFIX}url to a database that all executors can reach."
            )
        work_dir = urlparse(new_work_dir(spark, "database"))
        storage = "directory" if work_dir.scheme in ("", "file") else "memory"
        return cls(
            spark,
            {"url": f"jdbc:derby:{storage}:{work_dir.path};create=true"},
            chunk_rows,
        )

    def check(self) -> None:
        self._reader("(VALUES (1)) AS probe (answer)").load().first()

    def count(self, table: str) -> int:
        return (
            self._ask(f"SELECT COUNT(*) AS n FROM {table}")[0]
            if self._exists(table)
            else 0
        )

    def read(
        self, table: str, schema: StructType, partition_column: str = "hash_id"
    ) -> DataFrame:
        """Read the table in parallel over ranges of the integer ``partition_column`` and cast it to ``schema``.

        Array columns may be stored as JSON strings or as native database arrays.
        """
        lower_bound, upper_bound = self._ask(
            f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
        )
        reader = self._reader(table)
        if lower_bound is not None:
            reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.load()
        json_columns = set(_array_column_names(schema)) - set(
            _array_column_names(df.schema)
        )
        return df.withColumns(
            {name: from_json(name, schema[name].dataType) for name in json_columns}
        ).to(schema)

    def write(self, table: str, df: DataFrame, mode: CopyMode) -> None:
        """Load a new staging table, verify its row count, then swap it in or insert from it in one transaction.

        The target table is unchanged until that transaction commits. A task retried after executor loss may stage
        duplicate rows; in that case the staging table is dropped and the load is retried.
        """
        serialized_df = df.withColumns(
            {name: to_json(name) for name in _array_column_names(df.schema)}
        )
        table_exists = self._exists(table)
        if is_append := mode == "append" and table_exists:
            serialized_df = degrade_to(serialized_df, self._reader(table).load().schema)
        expected_count = serialized_df.count()
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{table}_staged_{uuid.uuid4().hex[:12]}"
            try:
                self._stage(serialized_df, staging_table)
                if self.count(staging_table) != expected_count:
                    continue
                if is_append:
                    self._transact(f"INSERT INTO {table} SELECT * FROM {staging_table}")
                else:
                    self._transact(
                        *[f"DROP TABLE {table}"] * table_exists,
                        self._renaming(staging_table, table),
                    )
                return
            finally:
                if self._exists(staging_table):
                    self._transact(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"The staged copies of {table} never had the expected {expected_count:,} rows."
        )

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        writer = df.write.format("jdbc").options(**self.options)
        writer.options(
            dbtable=staging_table,
            batchsize=self.chunk_rows,
            numPartitions=self.connections,
        ).save()

    def _renaming(self, old_name: str, new_name: str) -> str:
        is_derby = self.options["url"].startswith("jdbc:derby:")
        return (
            f"RENAME TABLE {old_name} TO {new_name}"
            if is_derby
            else f"ALTER TABLE {old_name} RENAME TO {new_name}"
        )

    def _transact(self, *statements: str) -> None:
        """Execute the statements in one transaction. Relies on an earlier Spark read having loaded the JDBC driver."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, table: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            fetchsize=self.chunk_rows, preferTimestampNTZ=True
        )
        return reader.options(**self.options).option("dbtable", table)

    def _ask(self, query: str) -> tuple:
        """Push an aggregate query down to the database and return its single result row."""
        return tuple(self._reader(f"({query}) AS answer").load().first())

    def _exists(self, table: str) -> bool:
        try:
            self._reader(table).load()
        except Py4JJavaError as error:
            if _sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True


def _sql_state(error: Py4JJavaError) -> str | None:
    """Return the SQLSTATE of the underlying database exception, which Spark may have wrapped."""
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()


def _array_column_names(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, ArrayType)]
