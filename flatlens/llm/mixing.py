"""Mix sources by target weight into shards that each resemble a slice of a global shuffle.

Each source's documents form a stream in seeded order, repeated over epochs until it reaches the source's target word
count, and the stream is split into blocks. A binary tree over the shards then distributes the exact per-source block
quotas: each node splits its quotas between its two children with a multivariate hypergeometric draw, which matches the
distribution of a global shuffle. Each leaf takes its share of every source's permuted blocks and shuffles them locally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from flatlens.frames import with_expensive_column
from flatlens.llm.columns import word_count
from flatlens.llm.hypergeometric import sample_multivariate_hypergeometric, array_sum
from flatlens.llm.rows import pack_rows, unpack_rows
from flatlens.operators.joins import lookup_join, broadcast_or_shuffle, salted_join
from flatlens.session import checkpoint_to_shared_dir

# A prime larger than any quota, so multiplying by it permutes the residues modulo the quota.
_STRIDE = 2_850_178_704_830_799_389
# Number of tree levels between repartitions of the nodes across the cluster.
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps copies per document."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 4_096
    shard_words: int = 1 << 24
    min_shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``stream`` has one row per document, and ``placements`` one row per occurrence in the mix."""

    stream: DataFrame
    placements: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each document's ``size``, source size, source ``target`` and words ``taken``, including repeats."""
        use_counts = self.placements.groupBy("source_number", "offset", "size").agg(
            F.count("*").alias("uses")
        )
        joined = self.stream.join(
            use_counts.hint("merge"), ["source_number", "offset", "size"], "left"
        ).fillna({"uses": 0})
        return joined.selectExpr(
            "doc_id", "size", "source_size", "target", "size * uses AS taken", "source"
        )

    def documents(
        self, docs: DataFrame, added: Sequence[str] = ("shard", "epoch")
    ) -> DataFrame:
        """Return one ``docs`` row per placement with the ``added`` columns, in one shuffled partition per shard."""
        unique_docs = pack_rows(docs, row_key=_row_key()).dropDuplicates(["row_key"])
        joined = salted_join(
            self.placements, unique_docs, ["row_key"], spread_by=["offset"], how="inner"
        )
        shuffled = joined.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shuffle_key"
        )
        return unpack_rows(shuffled, *added)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[position % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the documents selected by :func:`plan_mix` with the input schema. Writing gives one file per shard."""
    return plan_mix(docs, weights, config).documents(docs, added=())


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` that matches ``weights`` (``source``, ``weight``), using only word counts.

    Documents are never split, so each source ends within half a document of its target. A source completes a full
    epoch before any of its documents repeat. Null is treated as a regular source. Sources without a weight and null or
    empty texts are excluded. Duplicate rows are sampled as separate documents. The plan is deterministic for the given
    rows and seed, regardless of partitioning.
    """
    sort_key = xxhash64(lit(config.seed), "doc_id", "text")
    size = word_count(col("text"))
    doc_sizes = checkpoint_to_shared_dir(
        docs.select(
            "doc_id", "source", size.alias("size"), sort_key.alias("order"), _row_key()
        )
    )
    sources = checkpoint_to_shared_dir(
        compute_source_targets(doc_sizes, weights, config)
    )
    stream = checkpoint_to_shared_dir(_with_stream_offsets(doc_sizes, sources))

    # Keep an occurrence if its midpoint is before the target, and assign it to the block containing that midpoint.
    occurrences = stream.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
    )
    midpoint = expr("epoch * source_size + offset + size / 2")
    selected = occurrences.filter(midpoint < col("target")).withColumn(
        "block", floor(midpoint / config.block_words)
    )

    total_words = sources.agg(F.sum(ceil("target"))).first()[0] or 0
    num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
    quotas = sources.select(
        "source_number", ceil(col("target") / config.block_words).alias("quota")
    )
    blocks = checkpoint_to_shared_dir(
        assign_blocks_to_shards(quotas, num_shards, config.seed)
    )
    placements = selected.join(
        broadcast_or_shuffle(blocks), ["source_number", "block"]
    ).selectExpr(
        "row_key",
        "source_number",
        "offset",
        "size",
        "epoch",
        "shard",
        "xxhash64(order, offset, epoch) AS shuffle_key",
    )
    return MixPlan(stream, placements, num_shards)


def _row_key() -> Column:
    return unhex(md5(to_json(struct("*")))).alias("row_key")


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight into a ``target`` per source, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in order of cap / weight. Assuming that only the preceding sources
    are capped gives each source a candidate level in words per unit of weight. The true level is the maximum of these.
    """
    sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy(col("source").alias("weighed")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.join(
        source_weights, col("source").eqNullSafe(col("weighed")), "left"
    ).fillna({"weight": 0.0})

    cap = col("source_size") * config.max_epochs
    weight = greatest("weight", lit(0.0))
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = F.sum("source_size").over(full_window) * config.budget - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    return sources.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    ).select(
        "source",
        row_number()
        .over(Window.orderBy(asc_nulls_last("source")))
        .alias("source_number"),
        "documents",
        "source_size",
        least(cap.cast("double"), F.max("level").over(full_window) * weight).alias(
            "target"
        ),
    )


def _with_stream_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source statistics and ``offset``, the number of words preceding a document in its source's stream.

    A source of n documents is hashed into sqrt(n) buckets, so both running sums cover at most about sqrt(n) rows.
    """

    def with_null_safe_key(df: DataFrame) -> DataFrame:
        return df.withColumn("source_key", struct("source"))

    joined = lookup_join(
        with_null_safe_key(doc_sizes),
        with_null_safe_key(sources).drop("source"),
        ["source_key"],
        spread_by=["order"],
    )
    bucketed = joined.withColumn("run", pmod("order", ceil(sqrt("documents")))).drop(
        "source_key", "documents"
    )
    bucket_keys = ["source_number", "run"]

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    starts = bucket_sizes.select(
        *bucket_keys,
        sum_preceding_words(Window.partitionBy("source_number").orderBy("run")).alias(
            "start"
        ),
    )
    offset = col("start") + sum_preceding_words(
        Window.partitionBy(*bucket_keys).orderBy("order", "row_key")
    )
    return (
        bucketed.join(starts.hint("merge"), bucket_keys)
        .withColumn("offset", offset)
        .drop("run", "start")
    )


def assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of each ``source_number``, given each source's block ``quota``.

    A node covers ``span`` shards starting at ``shard`` and holds a range of each source's permuted blocks. Each node
    is a single row, which scales to tens of thousands of sources.
    """
    full_range = expr("struct(source_number, quota, 0L AS first, quota AS count)")
    nodes = quotas.agg(sort_array(collect_list(full_range)).alias("ranges")).select(
        lit(0).alias("shard"), lit(num_shards).alias("span"), "ranges"
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, quotas.sparkSession.sparkContext.defaultParallelism),
                "shard",
            )
    leaves = nodes.select("shard", inline("ranges")).filter("count > 0")
    slots = leaves.withColumn(
        "slot", explode(expr("sequence(first, first + count - 1)"))
    )
    permuted = col("slot").cast("decimal(18,0)") * _STRIDE + xxhash64(
        lit(seed), "source_number"
    )
    return slots.select(
        "source_number",
        pmod(permuted, col("quota")).cast("long").alias("block"),
        "shard",
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its two children. A single-shard node has an empty left child, so leaves are unchanged."""
    shard = col("shard")
    span = col("span")
    counts = col("ranges.count")
    left_span = shiftright(span, 1)
    num_left_blocks = call_function("div", array_sum(counts) * left_span, span)
    left_counts = sample_multivariate_hypergeometric(
        counts, num_left_blocks, xxhash64(lit(seed), shard, span)
    )

    def take_blocks(block_range: Column, count: Column) -> Column:
        return block_range.withField("count", count)

    def skip_blocks(block_range: Column, count: Column) -> Column:
        return block_range.withField("first", block_range["first"] + count).withField(
            "count", block_range["count"] - count
        )

    def build_node(first_shard: Column, num_shards: Column, ranges: Column) -> Column:
        non_empty_ranges = F.filter(
            ranges, lambda block_range: block_range["count"] > 0
        )
        return struct(
            first_shard.alias("shard"),
            num_shards.alias("span"),
            non_empty_ranges.alias("ranges"),
        )

    children = array(
        build_node(shard, left_span, zip_with("ranges", "to_left", take_blocks)),
        build_node(
            shard + left_span,
            span - left_span,
            zip_with("ranges", "to_left", skip_blocks),
        ),
    )
    return (
        with_expensive_column(nodes, "to_left", left_counts)
        .select(inline(children))
        .filter(span > 0)
    )
