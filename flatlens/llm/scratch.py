"""Temporary Parquet tables for the intermediate results of multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from flatlens.session import new_work_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """A function that writes a frame to a new folder under ``spark.checkpoint.dir`` and reads it back.

    Such a table outlives any executor, so the shuffle files behind it are released at once. Unlike a checkpoint it
    also resets Catalyst's size estimates, which in a loop of joins grow until they stall the planner. The folder is
    removed on leaving, so a result must be checkpointed before.
    """
    scratch_dir = new_work_dir(spark, purpose)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
