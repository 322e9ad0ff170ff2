"""Queries that run each operator on the full tables of a data directory, as functions of ``(spark, data_dir)``.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    replace,
    try_divide,
)

from flatlens import schemas
from flatlens.frames import local_frame
from flatlens.llm import (
    decontamination,
    importance,
    jaccard,
    kd_sharding,
    language,
    maxscore,
    mixing,
    token_store,
    toxicity,
    url_filter,
)
from flatlens.llm.columns import assign_fold, utf8_bytes
from flatlens.llm.rows import labelled_sample
from flatlens.session import checkpoint_to_shared_dir, new_work_dir

# Active URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
MAX_QUALITY_EXAMPLES = 200_000
QUERY_ID_STEP = 100
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return assign_fold(col("doc_id"), num_folds).eqNullSafe(fold).alias("held_out")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight relative to high-quality text and whether resampling selects it.

    The target set is the high-quality documents in a labelled sample. The selection rate is the labels' positive rate.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = labelled_sample(docs, labels, "quality", MAX_QUALITY_EXAMPLES).filter(
        "label"
    )
    positive_rate = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    ranked = importance.rank_documents(
        docs,
        importance.fit_log_ratios(target, docs),
        round(positive_rate * docs.count()),
    )
    return ranked.select(
        "doc_id", "n_ngrams", "log_weight", "gumbel_key", "rank", "selected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    schema = schemas.build_schema(
        host=schemas.TEXT, path=schemas.TEXT, verdict=schemas.TEXT
    )
    rules = local_frame(
        spark, (dict(zip(schema.names, rule)) for rule in URL_RULES), schema
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).drop("url")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` and the ``labels`` table, holding out a fifth of the labels."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", _is_held_out(5, 0), "score", "predicted", "hits")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.filter(~_is_held_out(4, 2)))
    predictions = language.predict_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", _is_held_out(4, 2), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by quantized inner product, excluding itself."""
    vectors = maxscore.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = maxscore.top_k_search(
        vectors.filter(col("id") % QUERY_ID_STEP == 0), vectors
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of roughly equal byte size.

    The dimensions are length, line count and bytes per character, which distinguishes writing systems. All are derived
    from the text, so identical texts share a shard.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = octet_length("text")
    line_breaks = size - octet_length(replace("text", lit("\n")))
    dimensions = [log1p(size), log1p(line_breaks), try_divide(size, length("text"))]
    routed = kd_sharding.build_tree(docs, dimensions, shards=SHARDS).route(docs)
    manifest = checkpoint_to_shared_dir(
        routed.select(
            "doc_id",
            "size",
            crc32(utf8_bytes(col("text"))).alias("text_crc32"),
            "shard",
        )
    )
    return kd_sharding.with_slots(manifest, ["doc_id", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages, the matched items and a contamination flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def stored_token_digests(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store at ``path`` and read back each document's offset, token count and checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    stored_docs = token_store.write_token_store(docs, tokenizer_file, path).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum after a round trip through a token store."""
    return stored_token_digests(
        read_table(spark, data_dir, "documents"), new_work_dir(spark, "tokens")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    groups = jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")
