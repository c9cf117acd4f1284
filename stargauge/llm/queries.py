"""Ready-made jobs for the text operators. Most take `(spark, data_dir)`; all return a DataFrame.

A data directory contains `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. Jobs
that train a model hold out some documents and flag them, so the output can be used for evaluation.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import byte_level
from stargauge.llm.bpe import BytePairTokenizer, encode_and_decode
from stargauge.llm.chat import format_chats
from stargauge.llm.collocations import select_top_phrases, mine_phrases
from stargauge.llm.decontamination import find_contamination
from stargauge.llm.kneser_ney import fit_kneser_ney, score_texts
from stargauge.llm.language import LanguageModel, fit_languages, identify_language
from stargauge.llm.main_text import extract_main_text
from stargauge.llm.merkle import build_manifest, fold_proof, leaf_hash, proof_text
from stargauge.llm.quality import apply_quality_rules
from stargauge.llm.simhash import group_near_duplicates
from stargauge.llm.token_counts import document_lengths
from stargauge.llm.tool_json import Schema
from stargauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from stargauge.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = b"<|endoftext|>"
TOKEN_DTYPE = "<u2"
# One in N documents is held out when training the classifiers and the n-gram model, respectively.
CLASSIFIER_FOLDS = 5
NGRAM_FOLDS = 10
PHRASES_PER_LANGUAGE = 2000
# Columns hashed into a manifest leaf along with the document text.
METADATA_COLUMNS = ("doc_id", "source", "lang", "n_chars")


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Check whether a document is in the held-out fold, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return BytePairTokenizer.from_file(_vocabulary_path(tokenizer_dir, TOKENIZER_FILE))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_text_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return fit_toxicity(read_text_table(spark, data_dir), labels)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return fit_languages(
        read_text_table(spark, data_dir).filter(~held_out(CLASSIFIER_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and score every document."""
    scored = score_toxicity(
        read_text_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the corpus and predict the language of every document."""
    predictions = identify_language(
        read_text_table(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    round_tripped = encode_and_decode(read_text_table(spark, data_dir), tokenizer)
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and from which items."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(read_text_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an n-gram model on the corpus and score the likelihood of every document."""
    docs = read_text_table(spark, data_dir)
    model = fit_kneser_ney(docs.filter(~held_out(NGRAM_FOLDS)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(NGRAM_FOLDS),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_file_lengths(
    spark: SparkSession, token_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Locate every document in a directory of flat token files, using the end-of-text token id."""
    separator = load_tokenizer(tokenizer_dir).specials[END_OF_TEXT]
    lengths = document_lengths(spark, token_dir, separator, TOKEN_DTYPE)
    return lengths.withColumn("file", F.substring_index("file", "/", -1))


def chat_records(events: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Convert chat events into one training record per conversation, with its validation errors."""
    return format_chats(events, tools).drop("piece", "whole")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    groups = group_near_duplicates(read_text_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-quality lines from each document and flag whether it passes the quality rules."""
    docs = read_text_table(spark, data_dir).select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations for each language, ranked by association score."""
    top_phrases = select_top_phrases(
        mine_phrases(read_text_table(spark, data_dir)), PHRASES_PER_LANGUAGE
    )
    count_exprs = "n_phrase AS a", "n_head AS l", "n_tail AS r", "n_words AS n"
    return top_phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def multilingual_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like `token_digests`, but with a multilingual rank file and token ids packed as bytes."""
    tokenizer = byte_level.RankTokenizer.from_file(
        _vocabulary_path(tokenizer_dir, RANKS_FILE)
    )
    encoded = byte_level.encode_texts(
        read_text_table(spark, data_dir), tokenizer, offsets=False
    )
    return byte_level.pack_tokens(byte_level.decode_tokens(encoded, tokenizer)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def audit_received_texts(docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of the documents and verify each `received_text` against it.

    A text is `verified` if hashing it with its row's metadata and proof gives the manifest's root.
    """
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_hash(*METADATA_COLUMNS, "text").alias("leaf"),
        leaf_hash(*METADATA_COLUMNS, "received_text").alias("received_leaf"),
    )
    manifest = build_manifest(leaves)
    audited = manifest.entries.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(proof_text("proof"), 256).alias("proof_sha256"),
        fold_proof("received_leaf", "proof").alias("folded_root"),
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
