"""Output locations for the jobs that queries run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flatlens.session import new_work_dir
from flatlens.sources.tables import DataFolder
from flatlens.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in a new working directory, seeded with the data folder's listing tables."""
    return Warehouse(
        spark,
        new_work_dir(spark, "warehouse"),
        DataFolder(spark, data_dir).table_paths(),
    )
