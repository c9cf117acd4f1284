"""Tests for language identification."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import language
from stargauge.llm.language import RIDGE, fit_languages, identify_language
from stargauge.llm.queries import document_languages, read_text_table
from tests.llm import plain
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import to_pandas

LABELLED_DOC_SCHEMA = f"{DOC_SCHEMA}, lang string"
LANGUAGES = sorted(SYLLABLES)


def make_labelled_docs(doc_ids: range, n_words: int) -> list[tuple]:
    return [
        (n, generate_sentence(n, n_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(frame):
    invalid_rows = [
        (None, None, "aa"),
        (1, "12 34", "zz"),
        (2, generate_sentence(2, 20), None),
    ]
    train_df = frame(
        2 * make_labelled_docs(range(90), 40) + invalid_rows, LABELLED_DOC_SCHEMA
    )
    return fit_languages(with_conflicting_columns(train_df), n_landmarks=24)


def test_short_unseen_texts_are_identified(frame, model):
    result = to_pandas(
        identify_language(
            frame(make_labelled_docs(range(100, 190), 4), LABELLED_DOC_SCHEMA), model
        )
    )
    assert model.languages == tuple(LANGUAGES)
    assert (result.lang_pred == result.lang).all() and (result.score > 0.5).all()


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    frame, monkeypatch
):
    def compute_kernel(texts: list[str], other_texts: list[str]) -> np.ndarray:
        def extract_ngrams(text: str) -> set:
            padded = f" {text.lower().replace('.', ' ')} "
            return {
                ngram for size in (1, 2, 3, 4) for ngram in plain.ngrams(padded, size)
            }

        rows = [*map(extract_ngrams, texts)]
        columns = [*map(extract_ngrams, other_texts)]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
        )

    # Use enough buckets to avoid hash collisions among these n-grams.
    monkeypatch.setattr(language, "SPACE", replace(language.SPACE, bits=26))
    train = make_labelled_docs(range(18), 6)
    test = [text for _, text, _ in make_labelled_docs(range(20, 29), 6)]
    texts = [text for _, text, _ in train]
    targets = np.tile(np.eye(3), (6, 1))
    alpha = np.linalg.solve(compute_kernel(texts, texts) + RIDGE * np.eye(18), targets)
    outputs, _ = fit_languages(frame(train, LABELLED_DOC_SCHEMA)).judge(pa.array(test))
    assert outputs == pytest.approx(compute_kernel(test, texts) @ alpha, abs=1e-4)


def test_edge_case_rows_are_undetermined_only_without_letters(model, odd_docs):
    predictions = identify_language(odd_docs, model)
    assert predictions.columns == odd_docs.columns
    result = to_pandas(predictions.select("lang_pred", "score"))
    has_no_letters = [
        not any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_DOCS
    ]
    assert (
        (result.lang_pred == "und").tolist()
        == (result.score == 0).tolist()
        == has_no_letters
    )
    assert result.score.between(0, 1).all() and result.lang_pred.iloc[-2] == "aa"


def test_unknown_script_gets_low_score(frame, model):
    assert (
        identify_language(frame([(1, "これは日本語の文章です")], DOC_SCHEMA), model)
        .first()
        .score
        < 0.1
    )


def test_model_fit_on_empty_input_predicts_undetermined(frame, no_docs):
    model = fit_languages(frame([], LABELLED_DOC_SCHEMA))
    assert identify_language(frame([(1, "abc")], DOC_SCHEMA), model).first() == (
        1,
        "abc",
        "und",
        0,
    )
    assert identify_language(no_docs, model).collect() == []


def test_held_out_documents_are_identified(spark, corpus_dir):
    predictions = document_languages(spark, corpus_dir).join(
        read_text_table(spark, corpus_dir), "doc_id"
    )
    result = to_pandas(predictions.where("held_out").select("lang", "lang_pred"))
    assert (result.lang_pred == result.lang).mean() > 0.98


def test_rejects_more_labels_than_max_languages(frame):
    docs = frame(
        [(n, generate_sentence(n, 5), f"l{n}") for n in range(5)], LABELLED_DOC_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 4"):
        fit_languages(docs, max_languages=4)
    assert len(fit_languages(docs, max_languages=5).languages) == 5
