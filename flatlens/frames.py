"""Helpers for combining DataFrames and moving small datasets between the driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as JSON parsing or model inference.

    Catalyst inlines a projected expression into every pushed-down filter, and into lambdas, where it runs
    once per array element. Generator output is never inlined, so this explodes a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def local_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that Catalyst knows its size."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def single_row(
    spark: SparkSession, values: Mapping[str, object], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame from user input. Omitted fields are null; unknown fields raise ``ValueError``."""
    if unknown_fields := sorted(set(values) - set(schema.names)):
        raise ValueError(
            f"There are no fields named {unknown_fields}; choose from {schema.names}."
        )
    return local_frame(spark, [values], schema)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a model. Raise ``ValueError`` rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows
