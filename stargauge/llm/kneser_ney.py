"""Perplexity under an interpolated modified Kneser-Ney word model (Chen and Goodman, 1998).

    p(word | context) = (count - discount(count)) / total + backoff * p(word | shorter context)

`total` is the sum of the counts of all words following the context, and `backoff` is the fraction
of it freed by discounting. Unigrams back off to a uniform distribution over all known tokens plus
one unknown token. There is no pruning, so the model grows with its corpus: Spark aggregates the
counts (`ngram_counts`) into sorted hash arrays (`hash_arrays`), which scoring tasks memory-map from
the shared folder.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import task_files
from stargauge.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    sliding_windows,
    build_struct_array,
)
from stargauge.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    with_arrow_columns,
    map_batches,
    to_valid_utf8,
)
from stargauge.llm.hash_arrays import HashArrays, Shard, bundle_shards
from stargauge.llm.ngram_counts import (
    COUNT_FIELDS,
    TokenBatch,
    Vocabulary,
    count_ngrams,
    count_words,
)
from stargauge.llm.words import TokenizedBatch
from stargauge.session import use_default_settings
from stargauge.sources import files
from stargauge.sources.scratch import new_scratch_path, staging_folder

ORDER = 3
SHARD_ENTRIES = 2**20
# A task's fan-out is the square root of the entries per shard, with this lower bound.
MIN_FAN_OUT = 8
# Every bigram shard emits per-word counts, so unigram tasks read about one entry per this many tokens.
UNIGRAM_REDUCTION = 6
# Discounts for counts of 0, 1, 2 and 3+ when a corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A saved model. `n_shards` and `discounts` have one entry per order, starting with unigrams.

    `unigram_followers` holds the empty context's follower counts. `n_bytes` is the total file size.
    """

    folder: str
    vocabulary: Vocabulary
    n_shards: list[int]
    discounts: list[list[float]]
    unigram_followers: list[int]
    n_bytes: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load a model saved to `folder` by `fit_kneser_ney`."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        folder = files.qualify_path(spark, folder)
        vocabulary = Vocabulary(
            **metadata["vocabulary"] | {"folder": f"{folder}/words"}
        )
        return cls(**metadata | {"folder": folder, "vocabulary": vocabulary})

    @property
    def table_folders(self) -> list[str]:
        """The folder of the n-gram table for each order."""
        return [
            f"{self.folder}/{size}-grams" for size in range(1, len(self.n_shards) + 1)
        ]


def fit_kneser_ney(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_entries: int = SHARD_ENTRIES,
    text_column: str = "text",
) -> KneserNeyModel:
    """Fit a model by counting every n-gram in every row, without deduplicating rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; null is
    treated as empty. The model is written to the shared `folder`, which must not exist yet, or to
    scratch space by default. Each task holds about `shard_entries` n-grams.
    """
    spark = docs.sparkSession
    texts = docs.select(to_valid_utf8(text_column).alias("text"))
    folder = files.qualify_path(spark, folder or new_scratch_path(spark, "kneser-ney"))
    if order < 1:
        raise ValueError("the order must be at least 1")
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} is in use")
    with use_default_settings(spark, SHUFFLE_CLEANUP_CONF), staging_folder(
        spark, "shards"
    ) as unqualified:
        staging = files.qualify_path(spark, unqualified)
        vocabulary = count_words(
            texts, f"{staging}/words", f"{folder}/words", shard_entries
        )
        n_ngram_shards = 1 + vocabulary.n_tokens // shard_entries
        n_unigram_shards = max(vocabulary.n_shards, n_ngram_shards // UNIGRAM_REDUCTION)
        n_shards = [n_unigram_shards] + [n_ngram_shards] * (order - 1)
        model = KneserNeyModel(folder, vocabulary, n_shards, [], [])
        if vocabulary.n_tokens:
            staged_folders = replace(model, folder=staging).table_folders
            fan_out = max(MIN_FAN_OUT, math.isqrt(shard_entries))
            count_ngrams(texts, vocabulary, staged_folders, n_shards, fan_out)
            model = _with_discounts(spark, model, staged_folders)
            sizes = map(
                partial(bundle_shards, spark),
                staged_folders,
                model.table_folders,
                n_shards,
            )
            model = replace(model, n_bytes=vocabulary.n_bytes + sum(sizes))
    files.create_text(
        spark, f"{folder}/model.json", json.dumps(asdict(model), indent=1)
    )
    return model


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    text_column: str = "text",
    cache_bytes: int = task_files.CACHE_BYTES,
) -> DataFrame:
    """Score each full text, treating null as empty, and add these columns:

    - `n_tokens` and `n_known`: the number of tokens, and how many are in the training vocabulary;
    - `base_score`: the log10 probability under a smoothed unigram baseline;
    - `score` and `perplexity`: the log10 probability under the model, and per-token perplexity.

    A model fitted on no rows has only the unknown token, so both scores are 0. All rows are
    preserved, and existing columns with these names are overwritten.

    Every executor has to cache a model held in remote storage, so one larger than `cache_bytes`
    raises ValueError. A model in a mounted folder is memory-mapped in place, regardless of size.
    """
    if model.n_bytes > cache_bytes and not task_files.is_mounted(model.folder):
        raise ValueError(
            f"the model takes {model.n_bytes} bytes; mount it, or raise cache_bytes"
        )
    return with_arrow_columns(
        docs, to_valid_utf8(text_column), _Scorer(model, cache_bytes), SCORES_SCHEMA
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts `n1` to `n4`."""
    if min(n1, n2, n3, n4) > 0:
        scale = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        ]
        if min(discounts) > 0:
            return [0.0, *discounts]
    return list(FALLBACK_DISCOUNTS)


def _with_discounts(
    spark: SparkSession, model: KneserNeyModel, staged_folders: list[str]
) -> KneserNeyModel:
    """Aggregate counts of counts per order and return the model with its discounts estimated."""
    shard_offsets = lengths_to_offsets(model.n_shards)
    stat_columns = ["n1", "n2", "n3", "n4", "n_more", "total"]

    def compute_shard_stats(batches: Batches) -> Batches:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_numpy()
        ):
            level = int(np.searchsorted(shard_offsets, shard_id, side="right")) - 1
            shard = Shard.load(staged_folders[level], shard_id - shard_offsets[level])
            counts, frequencies = shard.rows[:, 0].astype(np.int64), shard.uses()
            sums = [
                *(frequencies[counts.clip(max=5) == n].sum() for n in range(1, 6)),
                frequencies @ counts,
            ]
            yield pa.record_batch(
                [[value] for value in (level, *sums)], ["level", *stat_columns]
            )

    schema = ", ".join(f"{name} long" for name in ("level", *stat_columns))
    shard_stats = map_batches(
        spark.range(int(shard_offsets[-1])), compute_shard_stats, schema
    )
    aggregated = shard_stats.groupBy("level").agg(*map(F.sum, stat_columns)).collect()
    stats_by_order = [row[1:] for row in sorted(aggregated)]
    n1, n2, *n_more, total = stats_by_order[0]
    discounts = [estimate_discounts(*sums[:4]) for sums in stats_by_order]
    return replace(
        model, discounts=discounts, unigram_followers=[total, n1, n2, sum(n_more)]
    )


class _Scorer:
    """Scores batches of texts. Each worker memory-maps the model files lazily."""

    def __init__(self, model: KneserNeyModel, cache_bytes: int):
        open_table = partial(HashArrays, cache_bytes=cache_bytes)
        self.vocabulary = model.vocabulary
        self.words = open_table(model.vocabulary.folder, model.vocabulary.n_shards)
        padding = [list(FALLBACK_DISCOUNTS)]
        discount_pairs = pairwise(padding + model.discounts + padding)
        decode_empty, *decoders = (
            partial(_compute_weights, current, higher)
            for current, higher in discount_pairs
        )
        self.tables = list(
            map(open_table, model.table_folders, model.n_shards, decoders)
        )
        self.empty_context = decode_empty(np.array([[0, *model.unigram_followers]]))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        if self.tables:
            order = len(self.tables)
            tokens = TokenBatch.of(texts, self.words, order)
            all_probs = np.concatenate(
                [self._probabilities(ids) for ids in tokens.stretches(order)]
            )
            sizes = tokens.sizes
            counts = tokens.counts
            probs = all_probs[tokens.places - order + 1]
        else:
            sizes = TokenizedBatch.split(texts).counts + 1
            counts = np.zeros(sizes.sum())
            probs = np.ones(sizes.sum())
        sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(sizes)[:-1])
        n_outcomes = self.vocabulary.n_distinct + 1
        smoothed_total = self.vocabulary.n_tokens + BASE_SMOOTHING * n_outcomes
        score = sum_per_text(np.log10(probs))
        return build_struct_array(
            n_tokens=sizes,
            n_known=sum_per_text(counts > 0, dtype=np.int64),
            base_score=sum_per_text(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total)
            ),
            score=score,
            perplexity=10 ** (-score / sizes),
        )

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token ID that is preceded by a full context."""
        probs = np.full(len(ids) + 1, 1 / (self.vocabulary.n_distinct + 1))
        contexts = self.empty_context
        for size, table in enumerate(self.tables, 1):
            lookup = table.find_repetitive if size == 1 else table.find
            ngrams = lookup(hash_rows(sliding_windows(ids, size)))
            probs = ngrams[:, 0] * contexts[:, 1] + contexts[:, 2] * probs[1:]
            contexts = ngrams[:-1]
        return probs


def _compute_weights(
    discounts: list[float], higher: list[float], tallies: np.ndarray
) -> np.ndarray:
    """Return each n-gram's discounted count, plus its inverse total and backoff as a context.

    Followers use the discounts of the `higher` order. A context with no followers has backoff 1.
    """
    count, total, *followers = np.pad(
        tallies, ((0, 0), (0, len(COUNT_FIELDS) - tallies.shape[1]))
    ).T
    inverse_total = 1 / np.maximum(total, 1)
    backoff = np.where(total > 0, inverse_total * np.dot(higher[1:], followers), 1)
    return np.column_stack(
        [count - np.take(discounts, count, mode="clip"), inverse_total, backoff]
    )
