"""Toxicity scores from a linear classifier on naive Bayes features (Wang and Manning, 2012).

Each feature indicates the presence of a character n-gram, scaled by its log-count ratio between
toxic and clean examples. Weights are fitted by logistic regression and constrained to be
non-negative, so an insult cannot be cancelled by adding polite words. Only text length can lower
the score, since long texts contain more n-grams by chance.

Short n-grams match inflected and misspelt insults. Whole-word n-grams distinguish insults from
harmless words that share their substrings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import build_struct_array
from stargauge.llm.frames import (
    Batches,
    with_arrow_columns,
    map_batches,
    stratified_sample,
    to_valid_utf8,
)
from stargauge.llm.ngrams import NgramSpace, PresenceMatrix
from stargauge.llm.quasi_newton import Loss, minimize
from stargauge.sources.scratch import materialize, materialize_observing, release

SPACE = NgramSpace(sizes=(3, 4, 5, 6), bits=22, word_size=32)
MAX_EXAMPLES = 10_000
THRESHOLD = 0.5

# Minimum log-count ratio and G-statistic for an n-gram to be selected as a feature.
MIN_RATIO = 2.5
MIN_SIGNIFICANCE = 11.0

# Maximum log-odds for a text with no features, so it is never classified as toxic.
NEUTRAL_LOG_ODDS = -1.0
LENGTH_UNIT = 1000
# Ridge (L2) penalties. The length weight stays near zero unless the training data supports it.
PENALTY = 200.0
OFFSET_PENALTY = 0.001
LENGTH_PENALTY = 20.0
# Toxic examples are upweighted to at least this multiple of the clean examples' total weight.
MIN_TOXIC_WEIGHT = 2.0
# Training stops when the expected relative decrease in loss falls below this value.
TOLERANCE = 1e-5
# Non-zero matrix entries per task in each training pass. Each task returns one gradient.
TASK_ENTRIES = 2**20
MAX_FIT_TASKS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over toxic n-gram buckets, weighted by log-count ratio times fitted weight."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = -np.inf
    length_weight: float = 0.0
    n_passes: int = 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _extract_ngram_features(self.buckets, texts)
        ngram_scores = np.bincount(
            features.rows, self.weights[features.columns], len(texts)
        )
        return _sigmoid(
            ngram_scores + self.intercept + self.length_weight * _log_length(texts)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of up to `max_examples` labelled documents, half from each class.

    Labels other than 0 and 1, null ids and null texts are ignored. Examples are deduplicated by id
    and by text, and count as toxic if any duplicate is. If no n-gram separates the classes, for
    example when one class is missing, the model scores every text 0.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    sampled_labels = stratified_sample(
        labels_df.filter("id IS NOT NULL AND y IN (0, 1)"), "y", max_examples
    )
    examples = materialize(
        docs.select(
            F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"), F.max("y").alias("y"))
        .filter("text IS NOT NULL")
        .groupBy("text")
        .agg(F.max("y").alias("y"))
    )
    buckets, ratios = _select_toxic_ngrams(examples)
    model = (
        _fit_logistic_regression(examples, buckets, ratios)
        if len(buckets)
        else ToxicityModel(buckets, ratios)
    )
    release(examples)
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold` and 0 otherwise.

    Every row, including duplicates, is scored on its full text, with null treated as empty. Empty
    input gives empty output. Existing columns with these names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores = model.scores(texts)
        return build_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_arrow_columns(
        docs, to_valid_utf8(text_column), score_batch, "score double, predicted int"
    )


def _select_toxic_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets significantly more frequent in toxic examples, and their log-count ratios."""
    partial_counts = map_batches(
        examples, _count_ngrams, "bucket long, clean long, toxic long"
    )
    counts, totals = materialize_observing(
        partial_counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic"))
        ),
        clean="sum(clean)",
        toxic="sum(toxic)",
    )
    if not all(totals.values()):
        release(counts)
        return np.empty(0, np.intp), np.empty(0)
    toxic_fraction = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = F.col("toxic") + F.col("clean")
    ratio = F.log((toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1))
    g_statistic = 2 * sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (expected_fraction * total))
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    selected = (
        counts.filter((ratio >= MIN_RATIO) & (g_statistic >= MIN_SIGNIFICANCE))
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by([("ratio", "descending"), ("bucket", "ascending")])
    )
    release(counts)
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Batches) -> Batches:
    """Compute each bucket's document frequency in a partition's clean and toxic examples."""
    counts = np.zeros((2, 2**SPACE.bits), np.int32)
    for batch in batches:
        presence = SPACE.presence(batch["text"])
        buckets_per_text = np.split(presence.columns, presence.offsets[1:-1])
        for label, buckets in zip(batch["y"].to_numpy(), buckets_per_text):
            counts[label][buckets] += 1
    nonzero_buckets = np.flatnonzero(counts[0] | counts[1])
    clean, toxic = counts[:, nonzero_buckets].astype(np.int64)
    yield pa.record_batch({"bucket": nonzero_buckets, "clean": clean, "toxic": toxic})


def _fit_logistic_regression(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> ToxicityModel:
    """Minimise the L2-regularised logistic loss, summed by Spark over the materialized examples."""
    features_df = with_arrow_columns(
        examples,
        F.col("text"),
        partial(_build_feature_struct, buckets),
        "found array<int>, length double",
    )
    matrix, metrics = materialize_observing(
        features_df.select("found", "length", "y"),
        n_clean="count_if(y = 0)",
        n_toxic="count_if(y = 1)",
        n_entries="sum(size(found))",
    )
    train_df = matrix.coalesce(
        min(MAX_FIT_TASKS, 1 + metrics["n_entries"] // TASK_ENTRIES)
    )
    toxic_weight = max(1, MIN_TOXIC_WEIGHT * metrics["n_clean"] / metrics["n_toxic"])
    penalty = np.append(
        np.full(len(buckets), PENALTY), [OFFSET_PENALTY, LENGTH_PENALTY]
    )

    def compute_loss(weights: np.ndarray) -> Loss:
        partial_sums = map_batches(
            train_df,
            partial(_compute_partition_loss, ratios, toxic_weight, weights),
            "sum double",
        )
        sums = (
            partial_sums.toArrow()["sum"]
            .to_numpy()
            .reshape(-1, 1 + 2 * len(weights))
            .sum(axis=0)
        )
        gradient, curvature = sums[1:].reshape(2, -1)
        l2_grad = penalty * weights
        return Loss(
            sums[0] + l2_grad @ weights / 2, gradient + l2_grad, curvature + penalty
        )

    weights, n_passes = minimize(compute_loss, len(penalty), TOLERANCE)
    release(matrix)
    intercept = NEUTRAL_LOG_ODDS - weights[-2]
    return ToxicityModel(
        buckets, ratios * weights[:-2], intercept, -weights[-1], n_passes
    )


def _compute_partition_loss(
    ratios: np.ndarray, toxic_weight: float, weights: np.ndarray, batches: Batches
) -> Batches:
    """Yield a partition's loss, gradient and curvature, concatenated into one vector.

    The last two weights (offset and length) lower the log-odds. A weight's curvature is its absolute
    row sum in the Hessian. N-grams from the same word co-occur, so this spreads one step over all
    of them.
    """
    sums = np.zeros(1 + 2 * len(weights))
    for batch in batches:
        features = PresenceMatrix.from_arrow(pa.chunked_array([batch["found"]]))
        rows, columns, is_toxic = features.rows, features.columns, batch["y"].to_numpy()
        dense_features = np.column_stack(
            [np.ones(len(batch)), batch["length"].to_numpy()]
        )
        ngram_scores = np.bincount(rows, (ratios * weights[:-2])[columns], len(batch))
        row_sums = np.bincount(rows, ratios[columns], len(batch)) + dense_features.sum(
            axis=1
        )
        log_odds = NEUTRAL_LOG_ODDS + ngram_scores - dense_features @ weights[-2:]
        probs = _sigmoid(log_odds)
        sample_weights = np.where(is_toxic, toxic_weight, 1)
        error = sample_weights * (probs - is_toxic)
        sample_curvature = sample_weights * probs * (1 - probs) * row_sums
        loss = sample_weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        gradient, curvature = (
            ratios * np.bincount(columns, x[rows], len(ratios))
            for x in (error, sample_curvature)
        )
        sums += np.concatenate(
            [
                [loss],
                gradient,
                -error @ dense_features,
                curvature,
                sample_curvature @ dense_features,
            ]
        )
    yield pa.record_batch({"sum": sums})


def _build_feature_struct(buckets: np.ndarray, texts: pa.Array) -> pa.StructArray:
    return build_struct_array(
        found=_extract_ngram_features(buckets, texts).to_arrow(),
        length=_log_length(texts),
    )


def _extract_ngram_features(buckets: np.ndarray, texts: pa.Array) -> PresenceMatrix:
    feature_ids = SPACE.numbering(buckets)
    return SPACE.presence(texts, wanted=feature_ids > 0).renumbered(feature_ids - 1)


def _log_length(texts: pa.Array) -> np.ndarray:
    return np.log1p(pc.binary_length(texts).fill_null(0).to_numpy() / LENGTH_UNIT)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
