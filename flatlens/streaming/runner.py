"""Helpers for reading file streams and running incremental streaming queries.

Queries use the ``availableNow`` trigger: each run processes the files that earlier runs have not processed and
then stops, so no cluster idles between daily crawls. Progress is stored in the checkpoint directory. An
interrupted batch is replayed, and every sink here is idempotent.
"""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Callable
from datetime import timedelta
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flatlens.sources.files import Location

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = timedelta(hours=24)

# By default Spark ignores files a week older than the newest one it has seen. Raise the limit to keep late files.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return a streaming DataFrame over ``path``, which may be a directory or a single file."""
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so wrap the file name in a single-alternative glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.load(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the ``update`` output mode.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and its state shows whether a row has appeared in more than one batch. There is no
    watermark, so duplicates are dropped however late they arrive.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint. Raise if the query fails."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_periodically(
    job: Callable[[], object],
    interval: timedelta = DEFAULT_INTERVAL,
    runs: int | None = None,
) -> list[Exception]:
    """Call ``job`` every ``interval``, ``runs`` times or indefinitely, and return the exceptions it raised.

    A failure is logged and the next run starts on schedule, retrying the unfinished batch.
    """
    failures = []
    for run_number in itertools.islice(itertools.count(1), runs):
        next_start = monotonic() + interval.total_seconds()
        try:
            job()
        except Exception as error:
            failures.append(error)
            log.exception("Run %d failed.", run_number)
        if run_number != runs:
            sleep(max(0.0, next_start - monotonic()))
    return failures
