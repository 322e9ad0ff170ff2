"""Helpers for passing input columns through an operator and sampling labelled training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, xxhash64

from flatlens.llm.columns import uniform
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.session import checkpoint_to_shared_dir


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add the working ``columns``, avoiding name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(df: DataFrame, *added: str) -> DataFrame:
    """Unpack the :func:`pack_rows` struct and append the ``added`` columns, which replace any of the same name."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *added
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. Expanding it with a generator stops filters from re-evaluating it."""
    expanded = pack_rows(docs, result=struct_column).select(
        "row", inline(array("result"))
    )
    return unpack_rows(expanded, *expanded.columns[1:])


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their documents' ``text`` and boolean ``label``.

    Null ids and null labels are skipped. An id with conflicting labels counts as positive.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("boolean").alias("label")
    ).dropna()
    deduplicated = checkpoint_to_shared_dir(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Downsample first to keep the final merge of the per-partition top rows small.
    downsampled = deduplicated.filter(
        uniform("doc_id") * deduplicated.count() <= 2 * max_rows + 100
    )
    sampled = checkpoint_to_shared_dir(
        downsampled.orderBy(uniform("doc_id"), "doc_id").limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_or_shuffle(sampled), "doc_id")
        .select("text", "label")
    )
