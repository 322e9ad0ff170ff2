"""Test the pipeline end to end on a synthetic corpus with toxic, duplicate and contaminated documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from flatlens.llm.token_store import TokenStore
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    table,
    vocabulary,
)

WORDS = vocabulary(3_000)
DOC_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
PASSAGE = generate_text(random.Random(0), WORDS, 30)


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(150)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    table(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = random.Random(1)
    toxic_rows = [
        (doc_id, f"grobnik {generate_text(rng, WORDS, 80)} vrekk snorp")
        for doc_id in (*range(30), 500)
    ]
    clean_rows = [(doc_id, generate_text(rng, WORDS, 100)) for doc_id in range(30, 200)]
    clean_rows += [
        (200, f"{generate_text(rng, WORDS, 200_000)} {PASSAGE}"),
        *dict.fromkeys(EDGE_CASE_ROWS),
    ]
    duplicate_rows = [
        (300, clean_rows[0][1]),
        (301, f"{clean_rows[1][1]} and more"),
        clean_rows[2],
    ]
    contaminated_rows = [(400, f"{generate_text(rng, WORDS, 100)} {PASSAGE}")]
    rows = [
        (*row, "long" if row[0] == 200 else None)
        for row in toxic_rows + clean_rows + duplicate_rows + contaminated_rows
    ]
    docs_df = corpus.with_clashing_columns(
        table(spark, rows, DOC_WITH_SOURCE_SCHEMA),
        "score",
        "shard",
        "epoch",
        "contaminated",
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))

    result_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))

    stage_outputs = {
        name: spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    rows_by_stage = {
        name: collect_row_counts(stage_df, "doc_id", "text")
        for name, stage_df in stage_outputs.items()
    }
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_outputs.values())
    assert rows_by_stage["toxicity"] == Counter(
        clean_rows + duplicate_rows + contaminated_rows
    )
    assert rows_by_stage["near_duplicates"] == Counter(clean_rows + contaminated_rows)
    assert rows_by_stage["decontamination"] == Counter(clean_rows)
    assert rows_by_stage["mixing"] == {
        row: 1 if row[0] == 200 else 3 for row in clean_rows if (row[1] or "").strip()
    }
    assert collect_row_counts(result_df, "doc_id") == collect_row_counts(
        stage_outputs["mixing"], "doc_id"
    )
    assert collect_row_counts(
        TokenStore(spark, result_df.first().store).documents(), "doc_id", "start"
    ) == collect_row_counts(result_df, "doc_id", "start")


def test_empty_corpus_produces_empty_output(spark, folder):
    table(spark, [], DOC_WITH_SOURCE_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
