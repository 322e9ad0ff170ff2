"""Factories for small test inputs. All listings, sellers and addresses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructField, StructType

from flatlens import schemas
from flatlens.markets import SALE

START = datetime(2025, 7, 1, 6)

LISTING_SCHEMA = StructType([StructField("market", schemas.TEXT), *schemas.LISTING])
FLAT_SCHEMA = schemas.table_schema(SALE)
OBSERVATION_SCHEMA = schemas.observation_schema(SALE)

CODE_LABELS = {
    "layout": {4: "2+kk", 6: "3+kk"},
    "building_type": {1: "Cihlová", 2: "Panelová"},
    "building_condition": {1: "Velmi dobrý"},
    "ownership_type": {1: "Osobní"},
    "furnished": {1: "Vybavený", 3: "Nevybavený"},
}


def at(days: float = 0, hours: float = 0) -> datetime:
    return START + timedelta(days=days, hours=hours)


def table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``schema``. Omitted columns are null, and values in decimal columns are cast."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def cast_value(name: str, value: object) -> object:
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    typed_rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)


def write(path: Path, schema: StructType, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(schema, rows), path)
    return str(path)


def flat(hash_id: int, **columns: object) -> dict:
    """Build a stored sale listing whose default values pass every filter."""
    return {
        "market": "sale",
        "hash_id": hash_id,
        "scraped_at": START,
        "updated_at": START,
        "price": 5_000_000,
        "title": "Byt 2+kk 50 m²",
        "usable_area": 50,
        "district": "Praha 3",
        "address_full": "Lipová, Praha 3 - Žižkov",
        "latitude": 50.08,
        "longitude": 14.45,
        **columns,
    }


def rental(hash_id: int, **columns: object) -> dict:
    row = flat(hash_id, **{"market": "rent", "price": 20_000, **columns})
    return {**row, "monthly_rent": row["price"]}


def listings(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, LISTING_SCHEMA, rows)


def make_observation(
    observation_id: int, hash_id: int, observed_at: datetime, **columns: object
) -> dict:
    return flat(
        hash_id,
        **{
            "observation_id": observation_id,
            "run_id": 1,
            "scraped_at": observed_at,
            **columns,
        },
    )


def summary(hash_id: int | None, **members: object) -> dict:
    return {"hash_id": hash_id, "name": "Byt 2+kk 50 m²", "price": 5_000_000, **members}


def make_fetch(fetch_id: int, body: object, **columns: object) -> dict:
    """Build a landing zone response row. ``body`` is serialized to JSON unless it is a string or ``None``."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": fetch_id,
        "market": "sale",
        "run_id": 1,
        "fetched_at": START,
        "body": body_text,
        **columns,
    }


def make_page_fetch(
    fetch_id: int, *summaries: object, result_size: object = 1, **columns: object
) -> dict:
    return make_fetch(
        fetch_id,
        {"result_size": result_size, "_embedded": {"estates": summaries}},
        **{"page": 1, **columns},
    )


def make_detail_fetch(
    fetch_id: int, hash_id: int, body: object, **columns: object
) -> dict:
    return make_fetch(fetch_id, body, hash_id=hash_id, **columns)


def items(*pairs: tuple[str, object]) -> dict:
    return {"items": [{"name": name, "value": value} for name, value in pairs]}


def write_landing(
    root: Path, pages: Iterable[Mapping], details: Iterable[Mapping] = ()
) -> str:
    code_label_rows = (
        {"code_list": name, "code": code, "label": label}
        for name, labels in CODE_LABELS.items()
        for code, label in labels.items()
    )
    write(root / "code_labels.parquet", schemas.CODE_LABELS, code_label_rows)
    write(
        root / "listing_details.parquet" / "first.parquet",
        schemas.LISTING_DETAILS,
        details,
    )
    write(root / "result_pages.parquet" / "first.parquet", schemas.RESULT_PAGES, pages)
    return str(root)


def make_model_term(
    feature: str, weight: float, market: str = "sale", **condition: object
) -> dict:
    return {"market": market, "feature": feature, "weight": weight, **condition}
