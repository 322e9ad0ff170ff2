"""Completeness checks for crawl runs and profiling of the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from flatlens import schemas
from flatlens.functions.json_values import Json
from flatlens.functions.literals import look_up
from flatlens.markets import by_market
from flatlens.operators import payloads
from flatlens.operators.joins import lookup_join
from flatlens.operators.payloads import DETAIL_KEY, parsed_body
from flatlens.session import checkpoint_to_shared_dir

RUN_KEY = ("market", "run_id")
PAGE_SIZE = 60

# Page numbers are generated in blocks, so that no task builds the whole range of a huge run.
_PAGES_PER_BLOCK = 10_000


def ingest_report(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the collected, skipped, failed and saved summaries per run. Runs without summaries get zero counts."""
    is_saved = col("outcome") == "saved"
    summaries = outcomes.select(*RUN_KEY, "outcome", "hash_id", "detail_fetch_id")
    return (
        summaries.unionByName(pages.select(*RUN_KEY), allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            count("outcome").alias("collected"),
            count_if(col("outcome") == "skipped").alias("skipped"),
            count_if(col("outcome") == "failed").alias("failed"),
            count_if(is_saved).alias("saved"),
            count_distinct(when(is_saved, col("hash_id"))).alias("saved_listings"),
            count_if(is_saved & isnull("detail_fetch_id")).alias(
                "saved_without_detail"
            ),
        )
    )


def column_fill_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the non-null rate over the saved summaries, per run and column of its market's table.

    When the site renames a label, the fill rate of its column drops to zero.
    """
    counts = (expr(f"count({name}) AS {name}") for name in schemas.LISTING.names)
    runs = (
        outcomes.filter(col("outcome") == "saved")
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("saved"), *counts)
    )
    listing_col = col("listing_column")
    stored_name = by_market(
        lambda market: look_up(
            schemas.stored_column_names(market), listing_col, "string", "string"
        )
    )
    return (
        runs.unpivot(
            [*RUN_KEY, "saved"], schemas.LISTING.names, "listing_column", "filled"
        )
        .select(
            *RUN_KEY,
            stored_name.alias("column_name"),
            "saved",
            "filled",
            expr("filled / saved AS fill_rate"),
        )
        .dropna(subset="column_name")
    )


def page_states(pages: DataFrame) -> DataFrame:
    """Aggregate the fetches per run and page: the attempt count, whether any was readable, and the reported size.

    The size comes from the first readable fetch. The result is far smaller than the response bodies and is read
    several times, so it is checkpointed.
    """
    reported_size = greatest(parsed_body().at("result_size").integer(), lit(0))
    states = (
        payloads.parse_bodies(pages)
        .withColumn("announced", reported_size)
        .groupBy(*RUN_KEY, "page")
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            bool_or("readable").alias("readable"),
            min_by(
                "announced", when(col("readable"), struct("fetched_at", "fetch_id"))
            ).alias("announced"),
        )
    )
    return checkpoint_to_shared_dir(states)


def _expected_pages(states: DataFrame, max_pages: int) -> DataFrame:
    """Return each run's result size and expected page count from its first page; null if that page is unreadable."""
    sizes = states.groupBy(*RUN_KEY).agg(
        F.max(when(col("page") == 1, col("announced"))).alias("result_size")
    )
    expected = ceil(col("result_size").cast("decimal(19,0)") / PAGE_SIZE).cast("bigint")
    if max_pages:
        expected = when(expected > max_pages, max_pages).otherwise(expected)
    return sizes.withColumn("expected_pages", expected)


def page_coverage(pages: DataFrame, max_pages: int = 0) -> DataFrame:
    """Compare the expected and fetched page counts per run. ``max_pages`` is the crawl's page limit, if any."""
    states = page_states(pages)
    expected = col("expected_pages")
    return (
        lookup_join(
            states, _expected_pages(states, max_pages), RUN_KEY, spread_by=["page"]
        )
        .groupBy(*RUN_KEY, "result_size", "expected_pages")
        .agg(
            count("*").alias("fetched_pages"),
            count_if("readable").alias("readable_pages"),
            (
                expected - count_if(col("readable") & col("page").between(1, expected))
            ).alias("missing_pages"),
        )
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return the expected pages without a readable fetch. If a run's size is unknown, only page 1 is expected."""
    states = page_states(pages)
    last_page = coalesce("expected_pages", lit(1))
    block_start = col("block_start")
    expected = (
        _expected_pages(states, max_pages=0)
        .filter(last_page > 0)
        .withColumn(
            "block_start", explode(sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK)))
        )
        .repartition(
            pages.sparkSession.sparkContext.defaultParallelism, *RUN_KEY, "block_start"
        )
        .withColumn(
            "page",
            explode(
                sequence(
                    block_start, least(block_start + _PAGES_PER_BLOCK - 1, last_page)
                )
            ),
        )
    )
    return _pending_fetches(
        expected.join(states, [*RUN_KEY, "page"], "left"), "page", col("page")
    )


def missing_details(pages: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Return the priced listings that have no readable detail fetch in the same run."""
    expected = (
        payloads.filter_priced(payloads.read_summaries(pages))
        .select(*DETAIL_KEY)
        .distinct()
        .dropna()
    )
    fetched = (
        payloads.parse_bodies(detail_fetches)
        .groupBy(*DETAIL_KEY)
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            bool_or("readable").alias("readable"),
        )
    )
    return _pending_fetches(
        expected.join(fetched, list(DETAIL_KEY), "left"), "detail", col("hash_id")
    )


def _pending_fetches(expected: DataFrame, kind: str, target: Column) -> DataFrame:
    return expected.filter("readable IS NOT TRUE").select(
        *RUN_KEY,
        lit(kind).alias("kind"),
        target.alias("target"),
        coalesce("attempts", lit(0)).alias("attempts"),
    )


def refetch_backlog(pages: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Return the pages and details that each run still has to fetch, with their attempt counts."""
    return missing_pages(pages).unionByName(missing_details(pages, detail_fetches))


def attribute_label_profile(detail_fetches: DataFrame) -> DataFrame:
    """Profile attribute labels by value type, with counts and first and last seen times. A renamed label adds a row."""

    def describe_item(item: Column) -> Column:
        return struct(
            coalesce(item["name"], lit("")).alias("label"),
            coalesce(Json(item["value"]).kind(), lit("null")).alias("value_kind"),
        )

    items = transform(payloads.attribute_items(), describe_item).alias("items")
    details = payloads.parse_details(detail_fetches).select(
        "fetch_id", "market", "hash_id", "fetched_at", items
    )
    is_duplicate = array_position("items", col("item")) <= col("position")
    profile_key = ("market", "label", "value_kind")
    return (
        payloads.deduplicate_fetches(details)
        .select("*", posexplode("items").alias("position", "item"))
        .select(
            "market", "item.*", "hash_id", "fetched_at", is_duplicate.alias("repeats")
        )
        .groupBy(*profile_key)
        .agg(
            count("*").alias("occurrences"),
            count_if(~col("repeats")).alias("details"),
            count_distinct("hash_id").alias("listings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
