"""Language identification with string kernels (Popescu and Ionescu, 2013).

Similarity is the number of character n-grams, of all sizes up to four, that two texts share: the
blended-spectrum presence kernel, normalised so that self-similarity is 1. Each language has a
one-vs-rest kernel ridge regression. The Nystrom method expands each regression over a few landmark
texts, so a text is compared with those rather than with every training example.

With presence matrices X for a batch and L for the landmarks, the outputs are `X @ L.T @ alpha`.
`L.T @ alpha` is precomputed, leaving one matrix product per batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import build_list_array, build_struct_array
from stargauge.llm.frames import (
    MAX_LABELS,
    with_arrow_columns,
    stratified_sample,
    to_valid_utf8,
)
from stargauge.llm.ngrams import NgramSpace, PresenceMatrix
from stargauge.sources.scratch import materialize_observing, release

SPACE = NgramSpace(sizes=(1, 2, 3, 4), bits=20)
MAX_EXAMPLES = 4096
N_LANDMARKS = 256
RIDGE = 0.1
# Softmax scale: an output margin of 1, as for a typical text, gives odds of e**SHARPNESS to one.
SHARPNESS = 8.0
# Below this coverage (fraction of a text's n-grams seen in landmarks), the score scales down to 0.
KNOWN_NGRAM_RATIO = 0.25
# A text's language is unknown if its top output and n-gram coverage are both below these. Short or
# mixed texts in trained languages also have low outputs, but their coverage is high.
FOREIGN_OUTPUT_THRESHOLD = 0.4
FOREIGN_COVERAGE_THRESHOLD = 0.65

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# Numbers, identifiers and email addresses, which are out of vocabulary in any language.
CODE_PATTERN = r"[!-~]*[0-9@][!-~]*"


@dataclass(frozen=True)
class LanguageModel:
    """The landmarks' n-gram buckets and the weights `L.T @ alpha`, at most 4 MiB per language.

    `weights` starts with a row of zeros for unknown buckets, followed by one row per known bucket.
    """

    languages: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's regression outputs (near 1 for its language) and n-gram coverage."""
        features = _reindex_ngrams(self.buckets, texts)
        n_known = np.add.reduceat(
            features.columns > 0, features.offsets[:-1], dtype=np.int32
        )
        return (
            features @ self.weights / np.sqrt(features.sizes)[:, None],
            n_known / features.sizes,
        )

    def is_foreign(
        self, texts: pa.Array, outputs: np.ndarray, coverage: np.ndarray
    ) -> np.ndarray:
        """Flag scored texts that match no trained language, even after removing `CODE_PATTERN`."""
        is_unknown = _is_unknown_language(outputs, coverage)
        if is_unknown.any():
            cleaned_texts = pc.replace_substring_regex(
                texts.filter(is_unknown), CODE_PATTERN, ""
            )
            is_unknown[np.flatnonzero(is_unknown)] = _is_unknown_language(
                *self.judge(cleaned_texts)
            )
        return is_unknown


def fit_languages(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    max_languages: int = MAX_LABELS,
) -> LanguageModel:
    """Fit a model on the full texts of at most `max_examples` rows, stratified by language.

    Landmarks are also stratified, with at least one per language. Rows without a label or a letter
    are ignored, and duplicates count once. With no examples, the model always predicts 'und'.

    The model has a weight column per language and is sent to every task, so having more labels than
    `max_languages` (1,024 by default) or `max_examples` raises ValueError.
    """
    label = F.col(label_column).cast("string").alias("lang")
    text = to_valid_utf8(text_column)
    labeled = docs.select(F.col(id_column).alias("id"), label, text.alias("text"))
    sampled = stratified_sample(labeled, "lang", max_examples, max_languages).drop("id")
    valid_examples = sampled.filter(F.col("text").rlike(LETTER_PATTERN)).distinct()
    examples, metrics = materialize_observing(valid_examples, names="collect_set(lang)")
    languages = tuple(sorted(metrics["names"]))
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), np.empty(0, np.intp), np.zeros((1, 1), np.float32)
        )

    examples_with_keys = examples.withColumn("key", F.xxhash64("lang", "text"))
    landmark_keys, landmarks = _select_landmarks(
        examples_with_keys, max(1, n_landmarks // len(languages))
    )
    compute_kernel = partial(_compute_kernel_rows, landmarks)
    with_kernel = with_arrow_columns(
        examples_with_keys, F.col("text"), compute_kernel, "kernel array<double>"
    )
    table = with_kernel.drop("text").toArrow().sort_by("key")
    release(examples)

    kernel = pc.list_flatten(table["kernel"]).to_numpy().reshape(len(table), -1)
    landmark_kernel = kernel[np.searchsorted(table["key"].to_numpy(), landmark_keys)]
    targets = np.eye(len(languages))[
        pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    ]
    alpha = np.linalg.lstsq(
        kernel.T @ kernel + ridge * landmark_kernel, kernel.T @ targets
    )[0]
    return LanguageModel(languages, *_fold(landmarks, alpha))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    reject_foreign: bool = False,
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text, and its confidence `score` from 0 to 1.

    The score is low for a text that is ambiguous between languages or matches none of them.
    Null texts and texts without letters get 'und' with score 0. Ties are broken alphabetically.
    All rows are preserved, and existing columns with these names are overwritten.

    With `reject_foreign`, texts that match no trained language also get 'und', in any script.
    """

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        outputs, coverage = model.judge(texts)
        odds = np.exp(SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True)))
        confidence = np.minimum(coverage / KNOWN_NGRAM_RATIO, 1) / odds.sum(axis=1)
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        top_languages = pa.array(model.languages).take(outputs.argmax(axis=1))
        predictions = pc.if_else(has_letter, top_languages, UNDETERMINED)
        if reject_foreign:
            predictions = pc.if_else(
                model.is_foreign(texts, outputs, coverage), UNDETERMINED, predictions
            )
        scores = pc.if_else(pc.equal(predictions, UNDETERMINED), 0.0, confidence)
        return build_struct_array(lang_pred=predictions, score=scores)

    return with_arrow_columns(
        docs,
        to_valid_utf8(text_column),
        predict_batch,
        "lang_pred string, score double",
    )


def _is_unknown_language(outputs: np.ndarray, coverage: np.ndarray) -> np.ndarray:
    return (outputs.max(axis=1) < FOREIGN_OUTPUT_THRESHOLD) & (
        coverage < FOREIGN_COVERAGE_THRESHOLD
    )


def _select_landmarks(
    examples: DataFrame, per_language: int
) -> tuple[np.ndarray, PresenceMatrix]:
    """Select up to `per_language` examples of each language and return their keys and n-grams."""

    def extract_ngrams(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(buckets=SPACE.presence(texts).to_arrow())

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    selected = examples.withColumn("place", row_number).filter(
        F.col("place") <= per_language
    )
    with_ngrams = with_arrow_columns(
        selected, F.col("text"), extract_ngrams, "buckets array<int>"
    )
    table = with_ngrams.select("key", "buckets").toArrow().sort_by("key")
    return table["key"].to_numpy(), PresenceMatrix.from_arrow(table["buckets"])


def _compute_kernel_rows(landmarks: PresenceMatrix, texts: pa.Array) -> pa.StructArray:
    """Compute the kernel between each text and each landmark."""
    buckets, indices = np.unique(landmarks.columns, return_inverse=True)
    transposed = np.zeros((len(buckets) + 1, len(landmarks.sizes)), np.uint8)
    transposed[indices + 1, landmarks.rows] = 1
    features = _reindex_ngrams(buckets, texts)
    kernel = features @ transposed / np.sqrt(np.outer(features.sizes, landmarks.sizes))
    return build_struct_array(
        kernel=build_list_array(
            kernel.ravel(), np.arange(len(texts) + 1) * kernel.shape[1]
        )
    )


def _fold(
    landmarks: PresenceMatrix, alpha: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' buckets and the weights `L.T @ alpha` for normalised landmarks L."""
    buckets, indices = np.unique(landmarks.columns, return_inverse=True)
    weights = np.zeros((len(buckets) + 1, alpha.shape[1]), np.float32)
    for weight_rows, coefficients in zip(
        np.split(indices + 1, landmarks.offsets[1:-1]), alpha
    ):
        weights[weight_rows] += coefficients / np.sqrt(len(weight_rows))
    return buckets, weights


def _reindex_ngrams(buckets: np.ndarray, texts: pa.Array) -> PresenceMatrix:
    """Map the texts' n-grams to their 1-based index in `buckets`, or to 0 if unknown."""
    return SPACE.presence(texts).renumbered(SPACE.numbering(buckets))
