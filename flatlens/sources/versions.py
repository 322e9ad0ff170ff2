"""Versioned outputs that are replaced atomically, without overwriting or deleting files.

Plain Parquet has no transactions, and a job can't overwrite the table it reads. Every write therefore goes
to a new numbered subfolder, which becomes visible once it contains a commit marker::

    flats/00000001-full/         superseded
    flats/00000002-full/         current snapshot
    flats/00000003-increment/    rows appended to the snapshot
    flats/00000004-full/         no marker: an interrupted write, which readers ignore

Readers never see partial writes, and an interrupted job can be safely rerun. A folder supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatlens.frames import empty_frame
from flatlens.session import run_concurrently
from flatlens.sources.files import Location

COMMIT_MARKER = "_COMMITTED"
NOTE_FILE = "_NOTE"
_VERSION_NAME = re.compile(r"([0-9]{8,})-(full|increment)")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    is_full: bool
    path: str


class VersionedFolder:
    """Manages the numbered versions of one output, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> list[Version]:
        """Return the latest committed full version, followed by the increments committed after it."""
        versions: list[Version] = []
        for version in reversed(self._started()):
            if Location(self.spark, f"{version.path}/{COMMIT_MARKER}").exists():
                versions.append(version)
                if version.is_full:
                    break
        return versions[::-1]

    def exists(self) -> bool:
        return bool(self.current())

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer use. A retention job may remove them."""
        current = self.current()
        return [
            version.path
            for version in self._started()
            if current and version < current[0]
        ]

    def note(self) -> str | None:
        """Return the note committed with the latest full version, if any."""
        current = self.current()
        note_file = (
            Location(self.spark, f"{current[0].path}/{NOTE_FILE}") if current else None
        )
        return note_file.read_text() if note_file and note_file.exists() else None

    def commit(
        self,
        write_fn: Callable[[str], object],
        *,
        full: bool = True,
        note: str | None = None,
    ) -> Version:
        """Call ``write_fn`` with the next version's path, then commit that version to make it visible."""
        number = max((version.number for version in self._started()), default=0) + 1
        version = Version(
            number, full, f"{self.path}/{number:08d}-{'full' if full else 'increment'}"
        )
        write_fn(version.path)
        if note is not None:
            Location(self.spark, f"{version.path}/{NOTE_FILE}").create(note)
        Location(self.spark, f"{version.path}/{COMMIT_MARKER}").create()
        return version

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, Location(self.spark, self.path).children()
        )
        return sorted(
            Version(int(m[1]), m[2] == "full", f"{self.path}/{m[0]}")
            for m in matches
            if m
        )


class VersionedTable(VersionedFolder):
    """A versioned Parquet table without a key. If a schema is given, a missing table reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        return self._scan(self.current())

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        self.commit(df.write.parquet, note=note)

    def append(self, df: DataFrame) -> None:
        self.commit(df.write.parquet, full=not self.exists())

    def _scan(self, versions: list[Version]) -> DataFrame:
        if versions:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return empty_frame(self.spark, self.schema)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the data read back from storage."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def publish_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], root: str
) -> dict[str, DataFrame]:
    """Build and publish tables concurrently with :func:`publish_table`, each under its name in ``root``."""

    def build_and_publish(name: str) -> DataFrame:
        return publish_table(builders[name](), f"{root}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_publish, name) for name in builders)
            ),
        )
    )


def read_published_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a published table."""
    return VersionedTable(spark, path).read()
