"""Test Naive Bayes language identification on synthetic languages with different alphabets."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from flatlens.llm import language
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    table,
    vocabulary,
)

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {
    "aa": "aaeeioustnr",
    "bb": "aeiouustkkz",
    "cc": "aeéèçoustnr",
    "dd": "абвгдежзик",
}


def generate_labelled_docs(seed: int, num_docs: int) -> list[tuple[int, str, str]]:
    """Generate labelled documents. Each seed has its own vocabulary, so only character statistics generalise."""
    rng = random.Random(seed)
    words_by_lang = {
        lang: vocabulary(500, alphabet, seed) for lang, alphabet in ALPHABETS.items()
    }
    return [
        (i, generate_text(rng, words_by_lang[lang], 30), lang)
        for i, lang in enumerate(rng.choices(list(ALPHABETS), k=num_docs))
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "no language", None),
        (None, None, "xx"),
        (None, "123", "yy"),
    ]
    return language.fit_languages(
        table(spark, generate_labelled_docs(1, 300) + invalid_rows, LABELLED_DOC_SCHEMA)
    )


def test_predicts_language_of_unseen_documents(spark, model):
    assert model.languages == tuple(ALPHABETS)
    predictions_df = language.predict_languages(
        table(spark, generate_labelled_docs(2, 400), LABELLED_DOC_SCHEMA), model
    )
    assert predictions_df.filter("lang = lang_pred AND score > 0.9").count() == 400


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    training_rows = [(1, "Aba, 12 cab", "x"), (2, "bácá b", "y"), (3, "ab ba", "y")]
    bucket_bits, smoothing = 18, 0.5

    def count_ngrams(text: str) -> Counter:
        padded = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        return Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )

    def compute_joint_likelihood(text: str, lang: str) -> float:
        counts_per_doc = [
            count_ngrams(row[1]) for row in training_rows if row[2] == lang
        ]
        counts = sum(counts_per_doc, Counter())
        total = counts.total() + smoothing * 2**bucket_bits
        return len(counts_per_doc) * math.prod(
            ((counts[ngram] + smoothing) / total) ** n
            for ngram, n in count_ngrams(text).items()
        )

    model = language.fit_languages(
        table(spark, training_rows, LABELLED_DOC_SCHEMA),
        bucket_bits=bucket_bits,
        smoothing=smoothing,
    )
    for row in language.predict_languages(
        table(spark, enumerate(["CAB!", "á", "b a", "q"])), model
    ).collect():
        likelihoods = {lang: compute_joint_likelihood(row.text, lang) for lang in "xy"}
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )


def test_each_ngram_in_long_text_is_counted_once(spark):
    model = language.fit_languages(
        table(spark, [(1, "ab" * 600_000, "x")], LABELLED_DOC_SCHEMA), smoothing=1e-9
    )
    counts = np.rint(np.exp(model.log_likelihoods[0]) * (3 * 1_200_002 - 3))
    assert sorted(counts[counts > 0]) == [1, 1, 1, 1, 2, *[599_999] * 3, *[600_000] * 3]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    prefix, body = (
        generate_text(rng, vocabulary(500, ALPHABETS[lang]), n)
        for lang, n in (("aa", 20_000), ("bb", 200_000))
    )
    assert (
        language.predict_languages(table(spark, [(1, f"{prefix} {body}")]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = corpus.with_clashing_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "— 🙂 ½")]), "score"
    )
    predictions_df = language.predict_languages(docs_df, model)
    corpus.assert_clashing_columns_preserved(predictions_df)
    assert predictions_df.count() == len(EDGE_CASE_ROWS) + 1
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1) == (has_letter, has_letter)


def test_ties_are_broken_alphabetically(spark):
    docs_df = table(spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_DOC_SCHEMA)
    assert collect_row_counts(
        language.predict_languages(docs_df, language.fit_languages(docs_df)),
        "lang_pred",
        "score",
    ) == {("x", 0.5): 2}


def test_empty_tables_and_model_size_limit(spark, model):
    assert language.predict_languages(table(spark, []), model).isEmpty()
    empty_model = language.fit_languages(table(spark, [], LABELLED_DOC_SCHEMA))
    assert collect_row_counts(
        language.predict_languages(table(spark, [(1, "abc")]), empty_model), "lang_pred"
    ) == {("und",): 1}
    with pytest.raises(ValueError, match="max_model_bytes"):
        language.fit_languages(
            table(spark, generate_labelled_docs(1, 20), LABELLED_DOC_SCHEMA),
            max_model_bytes=1_000,
        )
