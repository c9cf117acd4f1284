"""Tests for toxicity scoring. All insults are synthetic test data."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import ngrams, toxicity
from stargauge.llm.queries import read_text_table, toxicity_scores
from stargauge.llm.toxicity import SPACE, fit_toxicity, score_toxicity
from stargauge.session import use_default_settings
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    generate_sentence,
    with_conflicting_columns,
)
from tests.measures import NO_COALESCE_SETTINGS
from tests.support import to_pandas

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorgwit", "blaxhead", "quenchbag")


def make_example_text(doc_id: int) -> str:
    insult = f" You {INSULTS[doc_id % 3]}! " if doc_id % 4 == 0 else " "
    return (
        generate_sentence(doc_id, 10 + doc_id % 50)
        + insult
        + generate_sentence(-doc_id, 20)
    )


@pytest.fixture(scope="module")
def model(frame):
    docs_df = frame(
        [(doc_id, make_example_text(doc_id)) for doc_id in range(100, 400)]
        + EDGE_CASE_DOCS,
        DOC_SCHEMA,
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (7, 0),
        (7, 0),
        (None, 1),
        (99, 1),
        (100, 0),
    ]
    labels_df = frame(labels + edge_case_labels, LABEL_SCHEMA)
    return fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_classifies_unseen_texts(model):
    scores = model.scores(
        pa.array([make_example_text(doc_id) for doc_id in range(400, 500)])
    )
    assert (scores >= 0.5).tolist() == [doc_id % 4 == 0 for doc_id in range(400, 500)]


def test_detects_insults_at_end_of_long_text(model):
    long_text = generate_sentence(1, 60_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} ZORGWIT, blaxhead, quenchbag"])
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("stretch", [7, 50, ngrams.STRETCH])
def test_features_are_short_ngrams_and_whole_words(monkeypatch, stretch):
    texts = [
        "",
        "a",
        "listen silent listen",
        generate_sentence(1, 12, "cc"),
        f"{'x' * 30} {'y' * 31} end",
    ]
    unchunked_features = SPACE.presence(pa.array(texts)).to_arrow().to_pylist()
    monkeypatch.setattr(ngrams, "STRETCH", stretch)
    chunked_features = SPACE.presence(pa.array(texts)).to_arrow().to_pylist()
    for text, unchunked, chunked in zip(texts, unchunked_features, chunked_features):
        padded = f" {text.lower()} ".replace(".", " ")
        short_ngrams = {
            padded[i : i + n] for n in SPACE.sizes for i in range(len(padded) - n + 1)
        }
        words = {
            f" {word} " for word in padded.split() if len(word) + 2 <= SPACE.word_size
        }
        assert sorted(unchunked) == sorted(chunked) and len(unchunked) == len(
            short_ngrams | words
        )


def test_distinguishes_insult_from_benign_words_containing_its_short_ngrams(frame):
    def make_text(doc_id: int) -> str:
        insult = "quenchbag" if doc_id % 8 == 0 else ""
        return f"{generate_sentence(doc_id, 20)} quenchbagel {insult} unquenchbag quenchbagel unquenchbag"

    docs_df = frame([(doc_id, make_text(doc_id)) for doc_id in range(400)], DOC_SCHEMA)
    labels_df = frame(
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    scores = fit_toxicity(docs_df, labels_df).scores(
        pa.array(map(make_text, range(400, 480)))
    )
    assert (scores >= 0.5).tolist() == [doc_id % 8 == 0 for doc_id in range(400, 480)]


@pytest.mark.parametrize("n_toxic", [20, 40], ids=["many features", "many entries"])
def test_selects_all_discriminative_ngrams(frame, monkeypatch, n_toxic):
    # Feature selection happens before the first solver step, so convergence is not needed.
    monkeypatch.setattr(toxicity, "TOLERANCE", np.inf)
    rng = random.Random(0)
    clean_text, toxic_text = (
        "".join(rng.choices(string.ascii_letters, k=25_000)) for _ in range(2)
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(2 * n_toxic)]
    docs_df = frame(
        [(doc_id, f"{(clean_text, toxic_text)[y]} {doc_id}") for doc_id, y in labels],
        DOC_SCHEMA,
    )
    clean_buckets, toxic_buckets = map(
        set, SPACE.presence(pa.array([clean_text, toxic_text])).to_arrow().to_pylist()
    )
    clean_buckets.update(
        SPACE.presence(pa.array(f"{clean_text[-6:]} {n}" for n, _ in labels)).columns
    )
    toxic_only_buckets = toxic_buckets - clean_buckets
    assert len(toxic_only_buckets) > 2**16
    assert (
        len(
            toxic_only_buckets.difference(
                fit_toxicity(docs_df, frame(labels, LABEL_SCHEMA)).buckets
            )
        )
        == 0
    )


def fit_reference_model(
    texts: list[str], labels: np.ndarray
) -> tuple[dict[int, float], np.ndarray]:
    """Fit on the first `len(labels)` texts by coordinate descent.

    Return the log ratios of the selected features and the scores of all texts.
    """
    sparse_presence = SPACE.presence(pa.array(texts))
    buckets, columns = np.unique(sparse_presence.columns, return_inverse=True)
    presence = np.zeros((len(texts), len(buckets)), bool)
    presence[sparse_presence.rows, columns] = True
    counts = np.stack(
        [presence[: len(labels)][labels == y].sum(axis=0) for y in (0, 1)]
    )
    class_shares = counts.sum(axis=1, keepdims=True) / counts.sum()
    clean_freq, toxic_freq = counts / class_shares + 1
    log_ratios = np.log(toxic_freq / clean_freq)
    expected_counts = class_shares * counts.sum(axis=0).clip(min=1)
    significance = 2 * (counts * np.log(counts.clip(min=1) / expected_counts)).sum(
        axis=0
    )
    is_selected = (log_ratios >= toxicity.MIN_RATIO) & (
        significance >= toxicity.MIN_SIGNIFICANCE
    )

    log_lengths = np.log1p(
        [len(text.encode()) / toxicity.LENGTH_UNIT for text in texts]
    )
    features = np.column_stack(
        [
            presence[:, is_selected] * log_ratios[is_selected],
            -np.ones(len(texts)),
            -log_lengths,
        ]
    )
    penalties = [toxicity.PENALTY] * is_selected.sum()
    penalties += toxicity.OFFSET_PENALTY, toxicity.LENGTH_PENALTY
    sample_weights = np.where(
        labels, toxicity.MIN_TOXIC_WEIGHT * (1 / labels.mean() - 1), 1
    )
    weights = np.zeros(len(penalties))
    train_features = features[: len(labels)]
    for _ in range(400):
        for i, (column, penalty) in enumerate(zip(train_features.T, penalties)):
            probs = 1 / (
                1 + np.exp(-toxicity.NEUTRAL_LOG_ODDS - train_features @ weights)
            )
            gradient = sample_weights * (probs - labels) @ column + penalty * weights[i]
            curvature = sample_weights * probs * (1 - probs) @ column**2 + penalty
            weights[i] = max(0, weights[i] - gradient / curvature)
    scores = 1 / (1 + np.exp(-toxicity.NEUTRAL_LOG_ODDS - features @ weights))
    return dict(zip(buckets[is_selected], log_ratios[is_selected])), scores


def test_log_ratios_and_scores_match_dense_reference(spark, frame, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_ENTRIES", 500)
    monkeypatch.setattr(toxicity, "TOLERANCE", 1e-9)
    texts = [make_example_text(doc_id) for doc_id in range(400)]
    labels = 1 * (np.arange(300) % 4 == 0)
    labels[::37] ^= 1
    expected_ratios, expected_scores = fit_reference_model(texts, labels)
    examples_df = frame(zip(texts, labels.tolist()), "text string, y int")
    assert dict(zip(*toxicity._select_toxic_ngrams(examples_df))) == pytest.approx(
        expected_ratios
    )
    docs_df = frame(enumerate(texts), DOC_SCHEMA)
    labels_df = frame(enumerate(labels.tolist()), LABEL_SCHEMA)
    with use_default_settings(
        spark,
        NO_COALESCE_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"},
    ):
        model = fit_toxicity(docs_df, labels_df)
    assert model.scores(pa.array(texts)) == pytest.approx(expected_scores, abs=1e-4)


def test_fit_converges_within_48_passes(model):
    assert 2 < model.n_passes <= 48


def test_edge_case_rows_get_low_scores(model, odd_docs):
    scored_df = score_toxicity(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    result_pdf = to_pandas(scored_df.select("score", "predicted"))
    assert len(result_pdf) == len(EDGE_CASE_DOCS)
    assert result_pdf.score.between(0, 0.49).all() and not result_pdf.predicted.any()
    assert result_pdf.score[0] == result_pdf.score[1]


@pytest.mark.parametrize(
    "marks", [[], [(7, 1), (8, 1)]], ids=["no labels", "one class"]
)
def test_scores_are_zero_with_fewer_than_two_classes(frame, odd_docs, marks):
    model = fit_toxicity(odd_docs, frame(marks, LABEL_SCHEMA))
    assert model.scores(pa.array(["any text", "", None])).tolist() == [0, 0, 0]


def test_fit_and_score_handle_empty_input(frame, no_docs):
    assert (
        score_toxicity(
            no_docs, fit_toxicity(no_docs, frame([(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("scale, min_recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_accuracy_and_recall_meet_thresholds(spark, scale, min_recall):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels_df = read_text_table(spark, data_dir, "labels")
    result_pdf = to_pandas(
        toxicity_scores(spark, data_dir).join(labels_df, "doc_id").where("held_out")
    )
    assert (result_pdf.predicted == result_pdf.toxic).mean() > 0.95
    assert result_pdf.predicted[result_pdf.toxic == 1].mean() >= min_recall
