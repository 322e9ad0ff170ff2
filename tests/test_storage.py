"""Tests for versioned tables, keyed tables, and the listing, model and metrics readers."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col

from flatlens import schemas, session
from flatlens.markets import RENT, SALE
from flatlens.operators import upsert
from flatlens.operators.joins import MAX_BROADCAST_ROWS
from flatlens.sources.keyed_tables import TABLE_BUCKETS, KeyedTable, ListingTable
from flatlens.sources.model_store import MetricsStore, load_models
from flatlens.sources.tables import scan_listings
from flatlens.sources.versions import (
    VersionedTable,
    publish_table,
    read_published_table,
)
from tests.llm.corpus import measure_shuffle_write
from tests.samples import (
    FLAT_SCHEMA,
    OBSERVATION_SCHEMA,
    at,
    flat,
    make_df,
    make_observation,
    make_model_term,
    write,
)

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.LONG, value=schemas.TEXT)


def make_key_value_df(spark, values: dict):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert table.read().count() == 3
    table.append(spark.range(2))
    assert table.read().count() == 5


def test_table_can_be_replaced_by_query_that_reads_it(spark, tmp_path):
    original_df = publish_table(spark.range(4), str(tmp_path))
    publish_table(original_df.filter("id > 0"), str(tmp_path))
    assert (
        original_df.count(),
        read_published_table(spark, str(tmp_path)).count(),
    ) == (4, 3)
    assert [
        Path(path).name for path in VersionedTable(spark, str(tmp_path)).superseded()
    ] == ["00000001-full"]


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, str(tmp_path))


def get_bucket_dirs(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_keyed_table_rewrites_and_reads_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {key: f"first {key}" for key in range(20_000)}
    table.replace(make_key_value_df(spark, expected), note="kept")
    for changes in ({1: "second", -1: "new"}, {1: None}, {2: "third"}):
        previous_buckets = get_bucket_dirs(table.read())
        changes_df = make_key_value_df(spark, changes)
        table.replace_keys(changes_df, changes_df)
        expected |= changes
        rewritten_buckets = get_bucket_dirs(table.read()) - previous_buckets
        assert 1 <= len(rewritten_buckets) <= len(changes) < len(previous_buckets)
        assert get_bucket_dirs(table.read_keys(changes_df)) == rewritten_buckets
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.read_keys(changes_df).collect()) == changes
    assert table.note() == "kept"


@pytest.mark.parametrize("max_broadcast_rows", [100, 0], ids=["broadcast", "screen"])
def test_keyed_table_shuffles_few_unaffected_rows(
    spark, configure, tmp_path, monkeypatch, max_broadcast_rows
):
    configure(MAX_BROADCAST_ROWS.setting, max_broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    changes_df = make_key_value_df(spark, dict.fromkeys(range(100), "new"))
    table.replace(make_key_value_df(spark, dict.fromkeys(range(20_000), "old")))
    captured_writes = []
    monkeypatch.setattr(
        table,
        "_rewrite",
        lambda _manifest, _affected_buckets, df, _note: captured_writes.append(df),
    )
    table.replace_keys(changes_df, changes_df)
    for df, expected_counts in (
        (table.read_keys(changes_df), {"old": 100}),
        (captured_writes[0], {"new": 100, "old": 19_900}),
    ):
        assert dict(df.groupBy("value").count().collect()) == expected_counts
        assert measure_shuffle_write(df, "Records") < 600


def test_key_without_replacement_is_deleted_and_only_unreferenced_versions_are_superseded(
    spark, configure, tmp_path
):
    configure(TABLE_BUCKETS.setting, 1_000)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(make_key_value_df(spark, {1: "stays", 2: "first"}))
    configure(TABLE_BUCKETS.setting, 7)
    for replacements in ({2: "second"}, {}):
        table.replace_keys(
            make_key_value_df(spark, {2: None}), make_key_value_df(spark, replacements)
        )
        assert dict(table.read().collect()) == {1: "stays", **replacements}
    assert [Path(path).name for path in table.superseded()] == ["00000002-full"]


def test_upserted_table_is_read_with_single_column_pruned_scan(spark, tmp_path):
    table = ListingTable(
        spark, str(tmp_path), SALE, make_df(spark, FLAT_SCHEMA, map(flat, range(200)))
    )
    for i in range(4):
        observations_df = make_df(
            spark,
            OBSERVATION_SCHEMA,
            [make_observation(i, 199 + i, at(1), price=1_000)],
        )
        table.upsert(upsert.observations_to_merge_input(observations_df))
    listings_df = scan_listings(spark, str(tmp_path), SALE, ["district", "price"])
    plan = listings_df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<price:bigint,district:string>" in plan
    assert not any(
        token in plan for token in ("Exchange", "Join", "Union", "description")
    )
    assert dict(listings_df.groupBy("price").count().collect()) == {
        5_000_000: 199,
        1_000: 4,
    }


def test_only_missing_rent_table_reads_as_empty(spark, tmp_path):
    missing_path = str(tmp_path / "nothing")
    rentals_df = scan_listings(spark, missing_path, RENT)
    assert rentals_df.isEmpty() and len(rentals_df.columns) == 50
    with pytest.raises(AnalysisException):
        scan_listings(spark, missing_path, SALE)

    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "broken.parquet").write_text("no table")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_listings(spark, str(tmp_path / "broken.parquet"), RENT).count()


def test_scan_listings_supports_column_projection(spark, tmp_path):
    path = write(tmp_path / "flats.parquet", FLAT_SCHEMA, [flat(1)])
    assert len(scan_listings(spark, path, SALE).columns) == 52
    assert scan_listings(spark, path, SALE, ["price", "hash_id"]).first() == (
        5_000_000,
        1,
    )


def test_missing_model_is_logged_and_skipped(spark, tmp_path, caplog):
    assert load_models(spark, str(tmp_path / "nothing")) == {}
    path = write(
        tmp_path / "terms.parquet",
        schemas.MODEL_TERMS,
        [make_model_term("intercept", 1.0)],
    )
    caplog.clear()
    assert list(load_models(spark, path)) == [SALE]
    assert "no rent model" in caplog.text


def test_missing_metric_defaults_to_zero_and_missing_file_yields_no_row(
    spark, tmp_path
):
    store = MetricsStore(spark, str(tmp_path))
    assert store.load().isEmpty()
    store.save(RENT, {"rmse": 9.0, "mae": 9.0})
    store.save(RENT, {"rmse": 0.1 + 0.2})
    assert [tuple(row) for row in store.load().collect()] == [
        ("rent", 0, 0.1 + 0.2, 0, 0, 0)
    ]


def test_work_dirs_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get(session.SHARED_DIR_SETTING)
    assert session.new_work_dir(spark, "test").startswith(f"{shared_dir}/test-")
    assert session.checkpoint_to_shared_dir(spark.range(3)).count() == 3
    assert list(Path(shared_dir).glob("*/rdd-*"))


def test_cluster_without_shared_dir_raises():
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.ensure_shared_dir(fake_cluster_session)
