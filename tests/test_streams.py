"""Streaming results match batch results regardless of arrival order, batching, duplicates and restarts."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flatlens import schemas
from flatlens.markets import SALE
from flatlens.operators.joins import MAX_BROADCAST_ROWS
from flatlens.operators.screens import MAX_SCREEN_WORDS
from flatlens.plans import ingest_sql, streams_sql
from flatlens.sources.keyed_tables import TABLE_BUCKETS
from flatlens.sources.tables import DataFolder, LandingZone
from flatlens.sources.versions import VersionedFolder
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming import crawl, listings, requests, runner, scores, summaries
from tests.samples import (
    FLAT_SCHEMA,
    OBSERVATION_SCHEMA,
    at,
    make_detail_fetch,
    flat,
    items,
    make_observation,
    make_page_fetch,
    summary,
    make_model_term,
    write,
    write_landing,
)
from tests.support import assert_same_rows, index_by_key, column, run_duckdb_query


@pytest.fixture
def folder(spark, data_root) -> DataFolder:
    return DataFolder(spark, str(data_root / "sf0.001"))


@pytest.fixture
def warehouse(spark, folder, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), folder.table_paths())


@pytest.fixture
def deliver(monkeypatch) -> Callable:
    """Return a helper that writes a table as three shuffled, overlapping files and runs a stream after each.

    The second run is interrupted just after its first write, before the batch is committed to the checkpoint.
    """
    original_commit = VersionedFolder.commit

    def commit_and_interrupt(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    def run_with_restarts(
        source_path: str, landing_dir: Path, run_stream: Callable[[], object]
    ) -> object:
        rows = pq.read_table(source_path)
        indices = random.Random(3).sample(range(len(rows)), len(rows))
        chunk_size = len(rows) // 3
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows.take(indices[:chunk_size]), landing_dir / "first.parquet")
        run_stream()
        pq.write_table(
            rows.take(indices[chunk_size // 2 : 2 * chunk_size]),
            landing_dir / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedFolder, "commit", commit_and_interrupt)
            run_stream()
        pq.write_table(
            rows.take(indices[: chunk_size // 2] + indices[2 * chunk_size :]),
            landing_dir / "third.parquet",
        )
        return run_stream()

    return run_with_restarts


def test_page_stream_matches_batch(spark, folder, warehouse, deliver, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    for name in ("listing_details", "code_labels"):
        Path(landing.path(name)).symlink_to(folder.path(name))
    pages_dir = Path(landing.path("result_pages"))
    deliver(
        folder.path("result_pages"),
        pages_dir,
        lambda: listings.ingest_new_pages(landing, warehouse),
    )

    for market, sql in zip(
        warehouse.table_paths(),
        (ingest_sql.INGESTED_FLATS, ingest_sql.INGESTED_RENTALS),
    ):
        assert_same_rows(
            warehouse.table(market).rows(), run_duckdb_query(sql, folder.root)
        )
    rejected = run_duckdb_query(ingest_sql.REJECTED_SUMMARIES, folder.root)
    assert_same_rows(
        warehouse.quarantine().read().select(*rejected.column_names), rejected
    )


def test_live_crawl_matches_batch_when_details_arrive_after_pages(
    spark, folder, warehouse, deliver, tmp_path
):
    landing = LandingZone(spark, str(tmp_path))
    for name in ("result_pages", "code_labels"):
        Path(landing.path(name)).write_bytes(Path(folder.path(name)).read_bytes())
    details_dir = Path(landing.path("listing_details"))
    details_dir.mkdir()
    crawl.ingest_live_crawl(landing, warehouse)
    deliver(
        folder.path("listing_details"),
        details_dir,
        lambda: crawl.ingest_live_crawl(landing, warehouse),
    )

    for market, sql in zip(
        warehouse.table_paths(),
        (ingest_sql.INGESTED_FLATS, ingest_sql.INGESTED_RENTALS),
    ):
        assert_same_rows(
            warehouse.table(market).rows(), run_duckdb_query(sql, folder.root)
        )
    rejected = run_duckdb_query(ingest_sql.REJECTED_SUMMARIES, folder.root)
    assert_same_rows(
        warehouse.quarantine().read().select(*rejected.column_names), rejected
    )


def test_newer_details_retract_or_correct_live_crawl_rows(spark, tmp_path):
    valid = items(("Výtah", True))
    invalid = items(("Plocha", "55,5"))
    landing = LandingZone(
        spark,
        write_landing(
            tmp_path / "in",
            [],
            [make_detail_fetch(11, 3, invalid), make_detail_fetch(12, 4, valid)],
        ),
    )
    flats_path = write(tmp_path / "flats.parquet", FLAT_SCHEMA, [flat(1, price=100)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), {SALE: flats_path})

    def write_and_ingest(table_name, schema, rows):
        write(Path(landing.path(table_name)) / "second.parquet", schema, rows)
        crawl.ingest_live_crawl(landing, warehouse)
        flats_df = warehouse.table(SALE).rows().select("hash_id", "price", "lift")
        return sorted(flats_df.collect()), column(
            warehouse.quarantine().read(), "hash_id"
        )

    page_fetch = make_page_fetch(
        1, *(summary(hash_id, price=200) for hash_id in (1, 2, 3, 4)), fetched_at=at(1)
    )
    flats, rejected_ids = write_and_ingest(
        "result_pages", schemas.RESULT_PAGES, [page_fetch]
    )
    assert (flats, rejected_ids) == (
        [(1, 200, None), (2, 200, None), (4, 200, True)],
        [3],
    )
    newer_details = [
        make_detail_fetch(20 + hash_id, hash_id, body)
        for hash_id, body in {1: invalid, 2: invalid, 3: valid, 4: None}.items()
    ]
    flats, rejected_ids = write_and_ingest(
        "listing_details", schemas.LISTING_DETAILS, newer_details
    )
    assert (flats, rejected_ids) == (
        [(1, 100, None), (3, 200, True), (4, 200, True)],
        [1, 2],
    )


@pytest.mark.parametrize("screen_words", [1, 0], ids=["screen", "shuffle"])
def test_large_live_batch_writes_unobserved_listing_only_twice(
    spark, configure, tmp_path, screen_words
):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure(MAX_SCREEN_WORDS.setting, screen_words)
    configure(TABLE_BUCKETS.setting, 1)
    page_fetch = make_page_fetch(
        1, *(summary(hash_id, price=200) for hash_id in (1, 2, None)), fetched_at=at(1)
    )
    lift_details = [
        make_detail_fetch(10 + hash_id, hash_id, items(("Výtah", True)))
        for hash_id in (1, 2, 3)
    ]
    flats_path = write(
        tmp_path / "flats.parquet",
        FLAT_SCHEMA,
        [flat(1, price=100), flat(9, price=100)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), {SALE: flats_path})
    crawl.ingest_live_crawl(
        LandingZone(spark, write_landing(tmp_path / "in", [page_fetch], lift_details)),
        warehouse,
    )

    flats_df = warehouse.table(SALE).rows().select("hash_id", "price", "lift")
    assert sorted(flats_df.collect()) == [
        (1, 200, None),
        (2, 200, True),
        (9, 100, None),
    ]
    assert column(warehouse.quarantine().read(), "reason") == ["no_key"]
    files = (tmp_path / "warehouse").rglob("*.parquet")
    assert (
        sum(
            pq.ParquetFile(file).read(["hash_id"])["hash_id"].to_pylist().count(9)
            for file in files
        )
        == 2
    )


def test_live_crawl_resumes_when_sightings_table_contains_seed_rows(spark, tmp_path):
    flats_path = write(tmp_path / "flats.parquet", FLAT_SCHEMA, [flat(1, price=100)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), {SALE: flats_path})
    table = warehouse.table(SALE)
    table.create_if_missing()
    crawl._get_sightings_table(warehouse, SALE).replace(
        table.read().selectExpr("*", f"{-(2**63)} AS run_id")
    )
    landing = LandingZone(
        spark,
        write_landing(
            tmp_path / "in",
            [make_page_fetch(1, summary(1, price=200), fetched_at=at(1))],
        ),
    )
    crawl.ingest_live_crawl(landing, warehouse)
    assert column(table.rows(), "price") == [200]

    invalid_details = [make_detail_fetch(11, 1, items(("Plocha", "55,5")))]
    write(
        Path(landing.path("listing_details")) / "second.parquet",
        schemas.LISTING_DETAILS,
        invalid_details,
    )
    crawl.ingest_live_crawl(landing, warehouse)
    assert column(table.rows(), "price") == [100]


def test_observation_stream_matches_batch_and_rerun_is_noop(
    folder, warehouse, deliver, tmp_path
):
    def run_stream():
        return listings.merge_new_observations(
            f"{tmp_path}/in", warehouse, SALE, files_per_batch=1
        )

    result_df = deliver(folder.path("flat_observations"), tmp_path / "in", run_stream)
    assert_same_rows(
        result_df, run_duckdb_query(ingest_sql.FLATS_WITH_OBSERVATIONS, folder.root)
    )

    versions = warehouse.table(SALE).current()
    run_stream()
    assert warehouse.table(SALE).current() == versions


def test_score_stream_matches_batch(folder, warehouse, deliver, tmp_path):
    def run_stream():
        return scores.refresh_scores(
            f"{tmp_path}/in", warehouse, folder.model_path(), SALE
        )

    result_df = deliver(folder.path("flat_observations"), tmp_path / "in", run_stream)
    assert_same_rows(
        result_df, run_duckdb_query(streams_sql.REFRESHED_SCORES, folder.root)
    )


def test_valuation_request_stream_matches_batch(spark, folder, deliver, tmp_path):
    def run_stream():
        table_paths = folder.table_paths()
        model_path = folder.model_path()
        return requests.answer_new_requests(
            spark, f"{tmp_path}/in", table_paths, model_path, f"{tmp_path}/out"
        )

    responses_df = deliver(
        folder.path("valuation_requests"), tmp_path / "in", run_stream
    )
    assert_same_rows(responses_df, run_duckdb_query(streams_sql.ANSWERS, folder.root))


def test_district_daily_stream_matches_batch(spark, folder, deliver, tmp_path):
    def run_stream():
        return summaries.update_district_daily(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", SALE
        )

    result_df = deliver(folder.path("flat_observations"), tmp_path / "in", run_stream)
    assert_same_rows(
        result_df, run_duckdb_query(streams_sql.DISTRICT_DAILY, folder.root)
    )


def test_refresh_scores_reflects_eligibility_and_model_changes(spark, tmp_path):
    flats_path = write(
        tmp_path / "flats.parquet", FLAT_SCHEMA, [flat(1), flat(2, title=None), flat(3)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), {SALE: flats_path})

    def refresh(model_price):
        terms = [
            make_model_term("intercept", math.log1p(model_price)),
            make_model_term("lift", 1.0, threshold=0.5),
        ]
        model_path = write(
            tmp_path / f"model-{model_price}.parquet", schemas.MODEL_TERMS, terms
        )
        return scores.refresh_scores(f"{tmp_path}/in", warehouse, model_path, SALE)

    (tmp_path / "in").mkdir()
    assert sorted(index_by_key(refresh(100))) == [1, 3]
    observations = [
        make_observation(1, 1, at(1), price=None),
        make_observation(2, 2, at(1), lift=True),
    ]
    write(tmp_path / "in" / "first.parquet", OBSERVATION_SCHEMA, observations)
    assert column(refresh(100), "hash_id") == [2, 3]
    assert column(refresh(200), "predicted_price") == pytest.approx([200, 200])


def test_failed_run_is_logged_and_does_not_block_next_run(
    spark, tmp_path, monkeypatch, caplog
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    sleep_durations = []

    def write_input_during_sleep(seconds):
        sleep_durations.append(seconds)
        write_landing(tmp_path / "landing", [make_page_fetch(1, summary(1))])

    monkeypatch.setattr(runner, "sleep", write_input_during_sleep)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert len(listings.scheduled_ingest(landing, warehouse, runs=2)) == 1
    assert "Run 1 failed" in caplog.text
    assert sleep_durations == [
        pytest.approx(timedelta(hours=24).total_seconds(), abs=60)
    ]
    assert column(warehouse.table(SALE).rows(), "hash_id") == [1]
