"""Partition documents into shards of roughly equal byte size using a k-d tree over their metadata.

Each leaf is a shard that covers a small bounding box of the metadata. The tree is built level by level, splitting all
nodes of a level at once. A node is split along its widest dimension at the exact weighted median of its documents. If
it covers an odd number of shards, it is split at the quantile proportional to the shard count on each side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    conv,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from flatlens.llm.rows import pack_rows, unpack_rows
from flatlens.llm.scratch import Store, scratch_tables
from flatlens.operators.joins import broadcast_or_shuffle
from flatlens.operators.ordering import number_rows
from flatlens.session import checkpoint_to_shared_dir

TARGET_BYTES = 512 * 1024 * 1024
ID_BYTES = 8
# Identical texts share a shard unless their total size exceeds both this fraction of a shard and the largest document.
SKEWED_GROUP_FRACTION = 0.02

# The median search first uses per-chunk weights to narrow down to one chunk of 2^16 sorted points.
_CHUNK_BITS = 16
_STRING_BYTES = 6


@dataclass(frozen=True)
class KdTree:
    """``levels`` holds the splits per level; ``heavy_groups`` holds hashes of skewed texts that may span shards."""

    dimensions: Sequence[Column | str]
    shards: int
    heavy_groups: DataFrame
    levels: Sequence[DataFrame]

    def route(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` and ``shard`` by traversing the tree. Also works for unseen documents."""
        return unpack_rows(self._descend(docs), "size", "shard")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``shard`` and ``slot``, the zero-based row index within the shard, ordered by ``doc_id``."""
        routed = self._descend(docs).select("row", "doc_id", "group", "size", "shard")
        return unpack_rows(
            with_slots(routed, ["doc_id", "group"]), "size", "shard", "slot"
        )

    def _descend(self, docs: DataFrame) -> DataFrame:
        rows = pack_rows(
            docs, doc_id=col("doc_id"), **_point_columns(docs, self.dimensions)
        )
        return reduce(
            _descend_level, self.levels, _assign_to_root(rows, self.heavy_groups)
        )


def with_slots(routed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slot``, the zero-based row index within each ``shard``, without moving a whole shard to one task."""
    return number_rows(routed, ["shard"], order_by, "slot").withColumn(
        "slot", col("slot") - 1
    )


def write_shards(docs: DataFrame, tree: KdTree, path: str) -> None:
    """Write one Parquet file per shard, sorted by ``doc_id``, under the new directory ``path``."""
    routed = tree.route(docs).repartitionById(tree.shards, "shard")
    routed.sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(
        path
    )


def build_tree(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> KdTree:
    """Build a k-d tree over ``docs`` with at most about ``target_bytes`` per leaf, or exactly ``shards`` leaves.

    A document's size is the UTF-8 byte length of its text (0 for null) plus 8 bytes for its id. ``dimensions`` are
    numeric or string columns; only the first six bytes of a string are used. Widths are normalized by the corpus-wide
    range, and the first dimension is split if several are equally wide. Null and non-finite values sort first. Ties
    are broken by a hash of the text, so only rows with identical dimensions, texts and ids can never be separated.
    Some shards stay empty if there are too few documents.
    """
    point_columns = _point_columns(docs, dimensions)
    with scratch_tables(docs.sparkSession, "kd-tree") as store:
        rows = store(
            docs.select(
                "doc_id", *(value.alias(name) for name, value in point_columns.items())
            )
        )
        total_bytes, max_doc_bytes, *widths = rows.agg(
            F.sum("size"), F.max("size"), *_axis_widths(len(dimensions))
        ).first()
        shards = shards or math.ceil((total_bytes or 1) / target_bytes)
        skew_threshold = max(
            SKEWED_GROUP_FRACTION * (total_bytes or 0) / shards, max_doc_bytes or 0
        )
        groups = rows.groupBy("group").agg(
            (F.sum("size") > skew_threshold).alias("is_heavy")
        )
        skewed_groups = broadcast_or_shuffle(
            checkpoint_to_shared_dir(groups.filter("is_heavy"))
        )

        points = (
            _assign_to_root(rows, skewed_groups)
            .groupBy("shard", "place", "tie")
            .agg(F.sum("size").alias("size"))
        )
        points, levels = store(points.withColumn("span", lit(shards))), []
        for _ in range((shards - 1).bit_length()):
            sorted_points = _sort_by_widest_axis(
                points.filter("span > 1"), widths, store
            )
            levels.append(
                broadcast_or_shuffle(
                    checkpoint_to_shared_dir(_weighted_medians(sorted_points))
                )
            )
            points = _descend_level(sorted_points.select(*points.columns), levels[-1])
    return KdTree(dimensions, shards, skewed_groups, levels)


def _point_columns(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> dict[str, Column]:
    def to_coordinate(dimension: Column | str) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(docs.select(value).schema[0].dataType, StringType):
            value = conv(rpad(F.hex(value), 2 * _STRING_BYTES, "0"), 16, 10)
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))

    return {
        "size": coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES,
        "group": xxhash64("text"),
        "place": array(*map(to_coordinate, dimensions)),
    }


def _assign_to_root(rows: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    tiebreaker = when(col("is_heavy"), xxhash64("group", "doc_id")).otherwise(
        col("group")
    )
    # Catalyst would constant-fold a literal 0 into the root-level join and plan it as a nested loop join.
    root = (col("group") % 1).cast("int")
    return rows.join(skewed_groups, "group", "left").withColumns(
        {"tie": tiebreaker, "shard": root}
    )


def _axis_widths(num_dimensions: int) -> list[Column]:
    return [
        F.max(col("place")[axis]) - F.min(col("place")[axis])
        for axis in range(num_dimensions)
    ]


def _sort_key(axis: Column) -> Column:
    return struct(col("place")[axis].alias("value"), "tie")


def _sort_by_widest_axis(
    points: DataFrame, corpus_widths: Sequence[float | None], store: Store
) -> DataFrame:
    """Range-sort each node's points along its widest ``axis`` and materialize them with their sort ``position``."""
    widths = _axis_widths(len(corpus_widths))
    relative_widths = [
        width / corpus_width if corpus_width else lit(0.0)
        for width, corpus_width in zip(widths, corpus_widths)
    ]
    widest_axis = coalesce(array_position("widths", array_max("widths")) - 1, lit(0))
    axes = (
        points.groupBy("shard")
        .agg(array(*relative_widths).alias("widths"))
        .select("shard", widest_axis.alias("axis"))
    )
    keyed = points.join(broadcast_or_shuffle(store(axes)), "shard").withColumn(
        "key", _sort_key(col("axis"))
    )
    return store(
        keyed.orderBy("shard", "key").withColumn(
            "position", monotonically_increasing_id()
        )
    )


def _weighted_medians(sorted_points: DataFrame) -> DataFrame:
    """Find each node's split point (``cut``). The boundary point goes to the side that holds most of its bytes."""
    chunked = sorted_points.withColumn("chunk", shiftright("position", _CHUNK_BITS))
    node_window = Window.partitionBy("shard")

    def find_row_at_offset(
        df: DataFrame, order_by: str, byte_offset: Column
    ) -> DataFrame:
        """Return each node's row that contains ``byte_offset``, with the offset within that row as ``wanted``."""
        offset_in_row = byte_offset - (
            F.sum("size").over(node_window.orderBy(order_by)) - col("size")
        )
        return df.withColumn("wanted", offset_in_row).filter(
            "wanted >= 0 AND wanted < size"
        )

    chunks = chunked.groupBy("shard", "span", "chunk").agg(F.sum("size").alias("size"))
    left_bytes = F.sum("size").over(node_window) / col("span") * shiftright("span", 1)
    median_chunks = find_row_at_offset(chunks, "chunk", left_bytes).select(
        "shard", "chunk", "wanted"
    )
    candidates = chunked.join(
        broadcast_or_shuffle(checkpoint_to_shared_dir(median_chunks)),
        ["shard", "chunk"],
    )
    medians = find_row_at_offset(candidates, "position", col("wanted"))
    return medians.selectExpr(
        "shard", "struct(span, axis, key, 2 * wanted > size AS goes_left) AS cut"
    )


def _descend_level(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Route rows to their node's left or right child. A node is identified by the first ``shard`` it covers."""
    key = _sort_key(col("cut.axis"))
    median = col("cut.key")
    left_span = shiftright("cut.span", 1)
    goes_right = (key > median) | ((key == median) & ~col("cut.goes_left"))
    child_columns = {
        "shard": col("shard") + when(goes_right, left_span).otherwise(0),
        "span": when(goes_right, col("cut.span") - left_span).otherwise(left_span),
    }
    return rows.join(cuts, "shard", "left").withColumns(child_columns).drop("cut")
