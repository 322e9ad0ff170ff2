"""Connected components of an edge list, computed with iterative joins (based on Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from flatlens.llm.scratch import Store
from flatlens.operators.joins import broadcast_if_small, salted_join


class _ParentTable:
    """A materialised node-to-parent lookup table whose broadcast size check runs once for all lookups."""

    def __init__(self, parents: DataFrame) -> None:
        self._stored = parents
        self._small = broadcast_if_small(parents)

    def added_to(
        self, df: DataFrame, node_col: str, parent_col: str, counted_in: DataFrame
    ) -> DataFrame:
        """Left-join the parent of ``node_col`` onto ``df`` as ``parent_col``.

        Key counts for salting come from ``counted_in``, which has the same nodes as ``df`` and is cheaper to scan.
        """
        if self._small is not None:
            return df.join(self._small.toDF(node_col, parent_col), node_col, "left")
        counts = counted_in.groupBy(node_col).count()
        return salted_join(
            df,
            self._stored.toDF(node_col, parent_col),
            [node_col],
            spread_by=df.columns,
            counts=counts,
        )


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` in ``input_edges`` (``a``, ``b``) to its ``root``, the smallest node in its component.

    A node's parent is the minimum of its smaller neighbours. Each iteration redirects the parent edge to the
    grandparent, and every other edge to the parents of its endpoints. This halves path lengths until only star graphs
    remain. No step collects a node's neighbours, and if the parent table is too large to broadcast, the edges of hot
    nodes are salted.
    """
    edges = input_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).filter("node != root")
    while True:
        parents = _ParentTable(
            store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        )
        with_parent = parents.added_to(edges, "node", "parent", counted_in=edges)
        with_both_parents = parents.added_to(
            with_parent, "root", "above", counted_in=edges
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        updated_edges = with_both_parents.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            expr("root != parent OR above IS NOT NULL").alias("has_moved"),
        )
        distinct_edges = store(
            updated_edges.groupBy("node", "root").agg(
                F.max("has_moved").alias("has_moved")
            )
        )
        edges = distinct_edges.filter("node != root").drop("has_moved")
        if distinct_edges.filter("has_moved").isEmpty():
            return edges


def replace_with_roots(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with the root of its component."""
    joined = _ParentTable(components).added_to(df, node_col, "root", counted_in=df)
    return joined.withColumn(node_col, coalesce("root", node_col)).select(*df.columns)
