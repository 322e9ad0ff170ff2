"""Parse raw responses into summaries and details, and join the two.

A crawl writes one row per fetch attempt, with the response as JSON text. A *result page* lists up to 60
listing *summaries*; a *detail* describes one listing in full. Fetches can fail, be retried or be
delivered twice, and a body is valid only if it is a single complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    format_string,
    lit,
    posexplode,
    when,
)

from flatlens.frames import with_expensive_column
from flatlens.functions.json_values import (
    Json,
    get_body,
    is_complete_object,
    parse_body,
)
from flatlens.markets import PLACEHOLDER_PRICE
from flatlens.operators.joins import broadcast_or_shuffle, salted_join
from flatlens.operators.ordering import first_per_group
from flatlens.session import checkpoint_to_shared_dir

SUMMARY_KEY = ("fetch_id", "slot")
DETAIL_KEY = ("market", "run_id", "hash_id")
# Columns identifying the detail fetch joined to a summary, in the sort order used to select the latest fetch.
DETAIL_STAMP = ("detail_fetched_at", "detail_fetch_id")


def parsed_body() -> Json:
    """Return the body parsed by :func:`parse_bodies`."""
    return get_body(col("parsed"))


def attribute_items() -> Column:
    """Return a parsed detail's attributes as an array of ``name``/``value`` structs. Non-string names become null."""
    items = (
        parsed_body().at("items").cast("array<struct<name: binary, value: variant>>")
    )
    return items.cast("array<struct<name: string, value: variant>>")


def parse_bodies(fetches: DataFrame) -> DataFrame:
    """Add the ``parsed`` body and a ``readable`` flag.

    Objects with duplicate keys are readable, and the last value is used. Spark supports this only through a
    session-level config, which this function enables as a side effect.
    """
    fetches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = with_expensive_column(fetches, "parsed", parse_body(col("body")))
    return parsed.withColumn(
        "readable", coalesce(is_complete_object(col("parsed"), col("body")), lit(False))
    )


def limit_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Keep the first ``max_pages`` pages of each run, for trial runs; 0 means no limit."""
    return pages.filter(col("page") <= max_pages) if max_pages else pages


def filter_to_matching_runs(fetches: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep fetches whose run appears in ``reference``. The run ID range is pushed down to skip old files."""
    run_ids = checkpoint_to_shared_dir(reference.select("run_id").distinct())
    min_id, max_id = run_ids.agg(F.min("run_id"), F.max("run_id")).first()
    return fetches.filter(col("run_id").between(min_id, max_id)).join(
        broadcast_or_shuffle(run_ids), "run_id", "left_semi"
    )


def read_summaries(pages: DataFrame, max_pages: int = 0) -> DataFrame:
    """Explode distinct readable pages into one typed row per summary, with ``floor_text`` and the full ``summary``."""
    deduplicated = limit_pages(pages, max_pages).dropDuplicates(["fetch_id"])
    estates = when(col("readable"), parsed_body().at("_embedded", "estates").elements())
    exploded = parse_bodies(deduplicated).select(
        "fetch_id",
        "market",
        "run_id",
        "page",
        "fetched_at",
        "body",
        posexplode(estates).alias("position", "summary"),
    )
    summary = Json(col("summary"))
    floor_path = format_string("$._embedded.estates[%d].floor", "position")
    return exploded.select(
        "fetch_id",
        (col("position") + 1).alias("slot"),
        "market",
        "run_id",
        "page",
        "fetched_at",
        summary.at("hash_id").integer().alias("hash_id"),
        summary.at("name").string().alias("name"),
        summary.at("locality").string().alias("locality"),
        summary.at("price").number().alias("price"),
        summary.at("price").string().alias("price_text"),
        summary.at("category_sub_cb").integer("int").alias("category_sub_cb"),
        summary.at("new_today").boolean().alias("new_today"),
        summary.at("gps", "lat").number().alias("latitude"),
        summary.at("gps", "lon").number().alias("longitude"),
        summary.at("floor")
        .as_written(col("body"), "floor", floor_path)
        .alias("floor_text"),
        "summary",
    )


def filter_priced(summaries: DataFrame) -> DataFrame:
    """Keep summaries with a numeric, non-placeholder price."""
    return summaries.filter(col("price") > PLACEHOLDER_PRICE)


def parse_details(fetches: DataFrame) -> DataFrame:
    """Return one row per readable detail fetch, with the fields that can be extracted directly."""
    detail = parsed_body()
    locality = detail.at("locality")
    return (
        parse_bodies(fetches)
        .filter("readable")
        .withColumns(
            {
                "detail_title": detail.at("name", "value").string(),
                "description": detail.at("text", "value").string(),
                "detail_locality": coalesce(
                    locality.at("value").string(), locality.string()
                ),
                "locality_is_object": locality.is_object(),
                "detail_price": detail.at("price_czk", "value_raw").integer(),
                "detail_price_note": detail.at("price_czk", "name").string(),
                "item_count": coalesce(detail.at("items").length(), lit(0)),
            }
        )
    )


def deduplicate_fetches(details: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. Call after extraction to shuffle a few columns instead of full bodies."""
    return details.dropDuplicates(["fetch_id"])


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest successful fetch per listing and run, keeping the extracted columns and dropping the body."""
    extracted = details.drop("body", "parsed", "readable", "items")
    return first_per_group(
        extracted, DETAIL_KEY, [desc("fetched_at"), desc("fetch_id")]
    )


def count_detail_attempts(fetches: DataFrame) -> DataFrame:
    """Count the detail fetch attempts per listing and run."""
    return fetches.groupBy(*DETAIL_KEY).agg(
        count_distinct("fetch_id").alias("attempts")
    )


def read_details(fetches: DataFrame) -> DataFrame:
    """Return the attempt count and latest detail per listing and run. The detail is null if all attempts failed."""
    details = get_latest_details(parse_details(fetches)).selectExpr(
        *DETAIL_KEY,
        "fetch_id",
        "fetched_at",
        "detail_title AS title",
        "description",
        "detail_locality AS locality",
        "detail_price AS price",
        "item_count",
    )
    return count_detail_attempts(fetches).join(
        details.hint("merge"), list(DETAIL_KEY), "left"
    )


def attach_details(summaries: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each summary to the latest of its parsed ``details`` from the same run.

    Promoted listings appear on every page of a run and skew the join key, so the join is salted. The summaries are
    checkpointed so that hot key detection doesn't parse their pages a second time.
    """
    latest = get_latest_details(details).withColumnsRenamed(
        dict(zip(("fetched_at", "fetch_id"), DETAIL_STAMP))
    )
    return salted_join(
        checkpoint_to_shared_dir(summaries), latest, DETAIL_KEY, spread_by=SUMMARY_KEY
    )
