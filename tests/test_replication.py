"""Tests for replication to external stores, including type conversions in both directions.

Database tests use Derby embedded in the Spark process, so no server is started.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from flatlens.jobs import ingest
from flatlens.markets import SALE
from flatlens.operators import reconcile
from flatlens.sources.stores import JDBC_SETTINGS_PREFIX, Database
from tests.samples import FLAT_SCHEMA, at, flat, make_df, write
from tests.support import assert_same_rows

EDGE_CASE_FLATS = [
    flat(
        -(2**63),
        title="",
        tags=[],
        lift=False,
        updated_at=datetime(2025, 3, 30, 2, 30, 0, 123_999),
    ),
    flat(
        0,
        title=None,
        tags=None,
        description="dlouhý popis\n" * 5_000,
        latitude="50.1234567",
    ),
    flat(
        2**63 - 1,
        title=' "a"\t\\ \xa0\U0001f3e0 ',
        tags=["b", None, 'a,"', ""],
        lift=True,
    ),
]


@pytest.fixture
def sources(tmp_path) -> dict:
    return {
        SALE: write(tmp_path / "source" / "flats.parquet", FLAT_SCHEMA, EDGE_CASE_FLATS)
    }


@pytest.fixture
def database(spark) -> Database:
    return Database.private(spark, chunk_rows=2)


def count_staging_tables(database):
    return database._ask(
        "SELECT COUNT(*) AS n FROM sys.systables WHERE tablename LIKE '%STAGED%'"
    )[0]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_partial_write_failure_leaves_database_table_unchanged(
    spark, database, monkeypatch, mode
):
    flats_df = make_df(spark, FLAT_SCHEMA, EDGE_CASE_FLATS)
    original_stage = Database._stage
    database.write("flats", flats_df, "replace")

    def stage_one_row_and_fail(self, df, staging_table):
        original_stage(self, df.limit(1), staging_table)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "_stage", stage_one_row_and_fail)
        database.write("flats", flats_df, mode)
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(
            Database, "_renaming", lambda *_: "RENAME TABLE no_such_table TO flats"
        )
        database.write("flats", flats_df.limit(1), "replace")
    assert_same_rows(database.read("flats", FLAT_SCHEMA), flats_df)
    assert count_staging_tables(database) == 0


def test_append_does_not_write_duplicates_from_task_retries(
    spark, database, monkeypatch
):
    flats_df = make_df(spark, FLAT_SCHEMA, EDGE_CASE_FLATS)
    original_stage = Database._stage
    duplicate_counts = [0, 2]
    database.write("flats", flats_df, "replace")
    monkeypatch.setattr(
        Database,
        "_stage",
        lambda self, df, staging_table: original_stage(
            self, df.union(df.limit(duplicate_counts.pop())), staging_table
        ),
    )
    database.write("flats", flats_df, "append")
    assert (
        database.count("flats"),
        count_staging_tables(database),
        duplicate_counts,
    ) == (6, 0, [])


def test_connection_loads_from_settings_and_repr_omits_password(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.example/listings",
        "password": "not-a-secret",
        "numPartitions": "3",
    }
    for name, value in options.items():
        configure(JDBC_SETTINGS_PREFIX + name, value)
    database = Database.from_settings(spark)
    assert (database.options["url"], database.connections) == (options["url"], 3)
    assert options["password"] not in repr(database)


def test_reconcile_detects_replica_drift(spark):
    source_df = make_df(
        spark, FLAT_SCHEMA, [flat(key, updated_at=at(1)) for key in (1, 2, 3, 4)]
    )
    replica_rows = [
        (1, at(0)),
        (1, at(1)),
        (2, at(0)),
        (3, None),
        (5, at(9)),
        (None, at(9)),
        (None, at(9)),
    ]
    replica_df = make_df(
        spark,
        FLAT_SCHEMA,
        [flat(key, updated_at=updated_at) for key, updated_at in replica_rows],
    )
    audit_df = reconcile.reconcile(
        {"drifted": (source_df, replica_df), "exact": (source_df, source_df)}
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("drifted", 4, 7, False, False, 2, 1, 1, 1, 2),
        ("exact", 4, 4, True, False, 0, 0, 0, 0, 0),
    ]
