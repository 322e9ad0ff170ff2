"""Build a tokenized training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR [OUTPUT]``.

Each stage takes the session, the output of the previous stage, and the data directory containing ``labels`` and
``benchmark``. Every stage except the last preserves its input columns, regardless of their names.
An empty table passes through every stage and produces an empty token store.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flatlens.llm import decontamination, jaccard, mixing, queries, toxicity
from flatlens.session import build_session, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept, and duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Null and empty texts are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is at least 5% benchmark passages. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Null and empty texts are dropped."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a token store and return its position and the ``store`` path.

    Null text is encoded as just the end-of-document token.
    """
    path = new_work_dir(spark, "tokens")
    return queries.stored_token_digests(docs, path).withColumn("store", lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's result under ``output_dir``."""
    output_dir = output_dir or new_work_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).groupBy("store").agg(
        count("*"), F.sum("n_tokens")
    ).show(truncate=False)
