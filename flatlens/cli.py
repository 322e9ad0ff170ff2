"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from flatlens.jobs import daily, ingest, replication, serving, training
from flatlens.markets import MARKETS, MARKETS_BY_NAME, SALE, Market
from flatlens.model.tuning import Search
from flatlens.operators.normalize import DEFAULT_BASE_URL
from flatlens.plans import catalog
from flatlens.session import build_session
from flatlens.sources.stores import (
    CHUNK_ROWS,
    JDBC_SETTINGS_PREFIX,
    Database,
    FolderStore,
    JsonStore,
)
from flatlens.sources.tables import LandingZone
from flatlens.sources.versions import publish_table, read_published_table
from flatlens.sources.warehouse import Warehouse
from flatlens.streaming import crawl, listings, requests, scores, summaries

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

SHOWN_ROWS = 20


def _parse_market(name: str) -> Market:
    if name not in MARKETS_BY_NAME:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(MARKETS_BY_NAME)}")
    return MARKETS_BY_NAME[name]


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Shared option definitions. Each command lists the options it accepts; a trailing "?" marks one as optional.
OPTIONS = {
    "landing": {"help": "folder with result_pages, listing_details and code_labels"},
    "landing-format": {"choices": ("parquet", "json"), "default": "parquet"},
    "base-url": {
        "default": DEFAULT_BASE_URL,
        "help": "site that listing links point to",
    },
    "max-pages": {
        "type": int,
        "default": 0,
        "help": "pages to take from each run; 0 takes all",
    },
    "interval-hours": {"type": float, "default": 24.0},
    "runs": {"type": int, "help": "stop after this many runs"},
    "warehouse": {"help": "folder that holds the listing tables"},
    "flats": {"help": "sale table: plain Parquet or WAREHOUSE/flats"},
    "rentals": {"help": "rent table: plain Parquet or WAREHOUSE/rentals"},
    "market": {"type": _parse_market, "metavar": "{sale,rent}"},
    "source": {"help": "table to read"},
    "observations": {"help": "Parquet files of parsed sightings"},
    "requests": {"help": "Parquet files of valuation requests"},
    "model": {"help": "model store (OUTPUT/models of train) or Parquet table of terms"},
    "output": {"help": "folder to write to"},
    "trained": {"help": "OUTPUT of train"},
    "stream": {
        "action": "store_true",
        "help": "take only the files that have landed since the last run",
    },
    "tree-divisor": {
        "type": int,
        "default": 1,
        "help": "divide all tree counts, for a short run",
    },
    "filters": {
        "type": json.loads,
        "help": 'JSON object such as {"max_price": 8000000, "need_lift": true}',
    },
    "flat": {
        "type": json.loads,
        "default": {},
        "help": 'JSON object such as {"usable_area": 55, "floor": 4}',
    },
    "to": {"choices": ("folder", "json", "database"), "default": "folder"},
    "mode": {"choices": ("replace", "append"), "default": "replace"},
    "chunk-rows": {"type": int, "default": CHUNK_ROWS},
    "dry-run": {
        "action": "store_true",
        "help": "show what would be copied and write nothing",
    },
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "data": {"help": "folder with one NAME.parquet per table"},
}

COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options.split())
        return handler

    return register


def _get_table_paths(args: Arguments) -> dict[Market, str]:
    return {market: path for market in MARKETS if (path := getattr(args, market.table))}


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Open the warehouse, seeding any missing tables from the paths given on the command line."""
    return Warehouse(spark, args.warehouse, _get_table_paths(args))


def _open_database(spark: SparkSession, chunk_rows: int = CHUNK_ROWS) -> Database:
    database = Database.from_settings(spark, chunk_rows)
    if database is None:
        raise SystemExit(
            f"Set {JDBC_SETTINGS_PREFIX}url, and the user and password beside it, in Spark's settings."
        )
    return database


@_register_command(
    "ingest",
    "landing warehouse market? max-pages? landing-format? base-url? flats? rentals?",
)
def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the landed pages and details and merge them into the listing tables."""
    landing = LandingZone(spark, args.landing, args.landing_format)
    markets = [args.market] if args.market else MARKETS
    return ingest.ingest(
        landing, _open_warehouse(spark, args), markets, args.max_pages, args.base_url
    )


@_register_command(
    "schedule",
    "landing warehouse interval-hours? runs? landing-format? base-url? flats? rentals?",
)
def _schedule(spark: SparkSession, args: Arguments) -> None:
    """Ingest newly landed pages now, and again after every interval."""
    landing = LandingZone(spark, args.landing, args.landing_format)
    interval = timedelta(hours=args.interval_hours)
    if failures := listings.scheduled_ingest(
        landing, _open_warehouse(spark, args), interval, args.runs, args.base_url
    ):
        raise SystemExit(f"{len(failures)} of {args.runs} runs failed.")


@_register_command(
    "live-ingest", "landing warehouse landing-format? base-url? flats? rentals?"
)
def _live_ingest(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest pages and details from a running crawl, including late-arriving details."""
    landing = LandingZone(spark, args.landing, args.landing_format)
    crawl.ingest_live_crawl(
        landing, _open_warehouse(spark, args), base_url=args.base_url
    )


@_register_command(
    "daily", "landing warehouse model landing-format? base-url? flats? rentals?"
)
def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest both markets, rescore them and report by district."""
    landing = LandingZone(spark, args.landing, args.landing_format)
    return daily.refresh_and_report(
        landing, _open_warehouse(spark, args), args.model, args.base_url
    )


@_register_command("backlog", "landing output landing-format?")
def _backlog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the pages and details that the crawler still has to fetch."""
    return ingest.write_refetch_backlog(
        LandingZone(spark, args.landing, args.landing_format), args.output
    )


@_register_command("merge", "observations warehouse market stream? flats? rentals?")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert parsed observations into a listing table."""
    merge_fn = (
        listings.merge_new_observations if args.stream else ingest.merge_observations
    )
    merge_fn(args.observations, _open_warehouse(spark, args), args.market)


@_register_command("train", "source market output tree-divisor?")
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit the baseline, tune boosted trees, and deploy the best model."""
    search = Search(tree_divisor=args.tree_divisor)
    predictions = training.train_model(
        spark, args.source, args.output, args.market, search
    )
    if predictions.isEmpty():
        raise SystemExit("There are too few listings to train on.")
    return training.holdout_metrics(predictions)


@_register_command("score", "flats model output rentals?")
def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict every served listing's price and mark it as under- or overpriced."""
    return serving.write_scores(spark, _get_table_paths(args), args.model, args.output)


@_register_command("live-scores", "observations warehouse market model flats? rentals?")
def _live_scores(spark: SparkSession, args: Arguments) -> None:
    """Upsert new observations and rescore the affected listings."""
    scores.refresh_scores(
        args.observations, _open_warehouse(spark, args), args.model, args.market
    )


@_register_command("dashboard", "source market model output filters?")
def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a market's table, map points and summary panels."""
    return serving.build_dashboard(
        spark, args.source, args.model, args.output, args.market, args.filters
    )["kpis"]


@_register_command("value", "requests flats model output rentals? stream?")
def _value(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate the price or rent for each valuation request."""
    valuation_fn = (
        requests.answer_new_requests if args.stream else serving.write_valuations
    )
    return valuation_fn(
        spark, args.requests, _get_table_paths(args), args.model, args.output
    )


@_register_command("estimate", "source market model flat?")
def _estimate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate the price or rent of one flat."""
    return serving.estimate_flat_price(
        spark, args.source, args.model, args.market, args.flat
    )


@_register_command("diagnose", "flats model output rentals?")
def _diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate the deployed models on the current listings."""
    return serving.diagnose_models(
        spark, _get_table_paths(args), args.model, args.output
    )


@_register_command("model-report", "trained")
def _model_report(spark: SparkSession, args: Arguments) -> None:
    """Show the stored hold-out metrics and the most used features of the trained models."""
    report = training.load_model_report(spark, args.trained).orderBy(
        "market", "feature_rank", "name"
    )
    report.show(report.count(), truncate=False)


@_register_command("explain", "flats model output rentals?")
def _explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute per-feature contributions to a trained model's prediction for every served listing."""
    return serving.write_price_drivers(
        spark, _get_table_paths(args), args.model, args.output
    )


@_register_command("district-daily", "observations output market?")
def _district_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the daily district summary with new observations."""
    return summaries.update_district_daily(
        spark, args.observations, args.output, args.market or SALE
    )


@_register_command("replicate", "flats rentals? to? output? mode? chunk-rows? dry-run?")
def _replicate(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Copy the listing tables to a folder, to JSON chunks or to a database, and verify the copies."""
    if args.dry_run:
        return replication.dry_run(spark, _get_table_paths(args))
    if args.to == "database":
        target = _open_database(spark, args.chunk_rows)
    elif not args.output:
        raise SystemExit("Name the target folder with --output.")
    elif args.to == "json":
        target = JsonStore(spark, args.output, args.chunk_rows)
    else:
        target = FolderStore(spark, args.output)
    if not all(
        report.counts_match
        for report in replication.replicate(
            spark, _get_table_paths(args), target, args.mode
        )
    ):
        raise SystemExit("The copies don't have the expected number of rows.")
    return None


@_register_command("import-database", "warehouse market")
def _import_database(spark: SparkSession, args: Arguments) -> None:
    """Merge a listing table from a relational database into the warehouse."""
    ingest.import_from_database(
        _open_database(spark), Warehouse(spark, args.warehouse), args.market
    )


@_register_command("load-export", "source market output")
def _load_export(spark: SparkSession, args: Arguments) -> None:
    """Load a loosely typed export and conform it to the market's schema."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    ingest.load_export(spark, args.source, args.output, args.market, now)


@_register_command("query", "name data output?")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    result = catalog.QUERIES[args.name](spark, args.data)
    return publish_table(result, args.output) if args.output else result


@_register_command("show", "source")
def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first rows of a report or table that a batch job has published."""
    return read_published_table(spark, args.source)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatlens", description="Listing analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit names, or all local cores",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            flag = option.removesuffix("?")
            subparser.add_argument(
                f"--{flag}", required=flag == option, **OPTIONS[flag]
            )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and show the first rows of its result. A command that fails exits with a message."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:28}{catalog.describe_query(name)}" for name in catalog.QUERIES
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flatlens").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(spark or build_session(args.master, dict(args.conf)), args)
    if result is not None:
        result.show(SHOWN_ROWS, truncate=40)
    return 0
