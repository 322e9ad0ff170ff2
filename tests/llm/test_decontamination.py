"""Test decontamination against brute-force n-gram matching, using synthetic benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from flatlens.llm import decontamination
from flatlens.llm.decontamination import MAX_BROADCAST_NGRAMS
from flatlens.llm.verdicts import MAX_SCREEN_WORDS
from flatlens.operators.joins import MAX_BROADCAST_ROWS
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    tokenize_lowercase,
    generate_text,
    table,
    vocabulary,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = "Which of the 13 little words in this made-up question é comes last?"


def brute_force_contamination(text, items):
    words = tokenize_lowercase(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_lowercase(item_text, WORD_PATTERN))
        for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def collect_contamination_results(spark, rows, items):
    marked_df = decontamination.mark_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    )
    return collect_row_counts(
        marked_df.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
        )
    )


@pytest.mark.parametrize("fits_one_broadcast", [True, False])
def test_hits_match_brute_force(spark, configure, fits_one_broadcast):
    if not fits_one_broadcast:
        configure(MAX_BROADCAST_NGRAMS.setting, 70)
        configure(MAX_BROADCAST_ROWS.setting, 0)
    rng, words = random.Random(6), vocabulary(40)
    items = [(i, generate_text(rng, words, i)) for i in range(30)]
    items += [
        (100, items[20][1].upper()),
        (7, "one ID"),
        (None, "kůň"),
        (None, "two texts"),
        (101, None),
        (102, "?!"),
    ]
    rows = [*EDGE_CASE_ROWS]
    for doc_id in range(120):
        passages = [
            " ".join(rng.choice(items[:30])[1].split()[rng.randint(0, 3) :])
            for _ in range(doc_id % 3)
        ]
        rows.append(
            (
                doc_id,
                "_\n".join(
                    [generate_text(rng, words, rng.randint(0, 400)), *passages]
                ).title(),
            )
        )
    assert collect_contamination_results(spark, rows, items) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_hash_collisions_are_not_hits(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_xxhash64(*cols) % 2)
    rows = [
        (i, f"{QUESTION} {i}".replace("little", f"small{i}" if i else "little"))
        for i in range(20)
    ]
    assert {
        row[0]
        for row in collect_contamination_results(spark, rows, [(1, QUESTION)])
        if row[2]
    } == {0}


def test_five_percent_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rows = [
        (doc_id, "filler " * count + QUESTION)
        for doc_id, count in enumerate((266, 267, 400_000))
    ]
    expected = {
        (0, 280, 14, "1", True): 1,
        (1, 281, 14, "1", False): 1,
        (2, 400_014, 14, "1", False): 1,
    }
    assert collect_contamination_results(spark, rows, [(1, QUESTION)]) == expected


def test_removes_contaminated_spans_or_documents_and_preserves_other_text(spark):
    contaminated_texts = {
        1: f"- Keep THIS,\n{QUESTION.upper()} and {QUESTION}\n\nthis. Fin",
        2: QUESTION * 2,
    }
    docs_df = corpus.with_clashing_columns(
        table(spark, [*EDGE_CASE_ROWS, *contaminated_texts.items()]),
        "spans",
        "contaminated",
    )
    benchmark_df = corpus.with_clashing_columns(
        table(spark, [(1, QUESTION), (2, "fin")], ITEM_SCHEMA)
    )
    cleaned_df = decontamination.remove_spans(docs_df, benchmark_df)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    cleaned_rows = [(1, f"- Keep THIS,\n{QUESTION.upper()} and this. "), (2, "")]
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS + cleaned_rows
    )
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    for result_df in (cleaned_df, filtered_df):
        assert not re.search(
            "Python|Arrow|hashpartitioning", corpus.get_physical_plan(result_df)
        )
        corpus.assert_clashing_columns_preserved(result_df, "spans", "contaminated")


def test_clean_texts_are_not_shuffled_when_hits_exceed_broadcast_limit(
    spark, configure
):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure("spark.sql.adaptive.enabled", False)
    rng, words = random.Random(7), vocabulary(5_000)
    clean_rows = [(doc_id, generate_text(rng, words, 500)) for doc_id in range(200)]
    docs_df = table(spark, [*clean_rows, (200, QUESTION)])
    benchmark_df = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    cleaned_df = decontamination.remove_spans(docs_df, benchmark_df)
    assert collect_row_counts(filtered_df) == Counter(
        clean_rows
    ) and collect_row_counts(cleaned_df) == Counter([*clean_rows, (200, "")])
    configure(MAX_SCREEN_WORDS.setting, 0)
    report_df = decontamination.mark_contamination(docs_df, benchmark_df).drop("text")
    for result_df in (filtered_df, cleaned_df, report_df):
        assert (
            0
            < corpus.measure_shuffle_write(result_df, "Bytes")
            < sum(len(text) for _, text in clean_rows) / 20
        )


def test_empty_tables(spark):
    assert not collect_contamination_results(spark, [], [(1, QUESTION)])
    assert collect_contamination_results(spark, [(1, QUESTION)], []) == {
        (1, 14, 0, "", False): 1
    }
