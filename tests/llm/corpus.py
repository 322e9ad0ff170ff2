"""Test helpers for building and inspecting small synthetic corpora."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row",
    "key",
    "result",
    "group",
    "words",
    "order",
    "count",
    "place",
    "_salt",
    "a.b",
    "c`d",
)

# Null, empty, whitespace-only and non-ASCII text, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n"),
    (-2, "Žluťoučký KŮŇ\u00a0úpěl 漢字 🙂 e\u0301"),
    (-1, "12 345 !?"),
    (None, "a text without an id"),
    (None, None),
    (-6, "one id"),
    (-6, "with two texts"),
    (-7, "a row that comes twice"),
    (-7, "a row that comes twice"),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_columns))
    )


def assert_clashing_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert {
        row[name] for row in rows for name in (*CLASHING_NAMES, *extra_columns)
    } == {"mine"}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def vocabulary(
    size: int, alphabet: str = string.ascii_lowercase, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(size)]


def generate_text(rng: random.Random, words: list[str], num_words: int) -> str:
    return " ".join(rng.choices(words, k=num_words))


def tokenize_lowercase(
    text: str | None, token_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(token_pattern, (text or "").translate(_ASCII_LOWER))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_write(df: DataFrame, unit: str) -> int:
    """Execute ``df`` and return its total shuffle write in ``Records`` or ``Bytes``. AQE must be disabled."""

    def sum_shuffle_write(node) -> int:
        metric = node.metrics().get(f"shuffle{unit}Written")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_write(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_write(df._jdf.queryExecution().executedPlan())
