"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. The data directory `sf_dir`
provides the labelled training data and the benchmark. Filter stages preserve the input schema and
values, so empty input produces empty output and extra columns pass through. No stage truncates
long texts. All stages except deduplication evaluate each row independently, so duplicate rows get
the same result and null or duplicate ids have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.bpe import encode_and_decode
from stargauge.llm.decontamination import drop_contaminated
from stargauge.llm.language import UNDETERMINED, identify_language
from stargauge.llm.queries import (
    train_language_model,
    train_toxicity_model,
    load_tokenizer,
    read_text_table,
)
from stargauge.llm.simhash import drop_near_duplicates
from stargauge.llm.toxicity import score_toxicity
from stargauge.sources.scratch import materialize, release, workspace

# Low enough to keep a text that mixes known languages, or is too short to tell them apart.
MIN_LANGUAGE_SCORE = 0.25


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the model.

    Long texts are not truncated. Texts that tie between known languages are kept.
    """
    predictions_df = identify_language(
        _packed(docs), train_language_model(spark, sf_dir), reject_foreign=True
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept.

    Long texts are not truncated. A score of exactly 0.5 counts as toxic.
    """
    scored_df = score_toxicity(_packed(docs), train_toxicity_model(spark, sf_dir))
    return scored_df.filter("predicted = 0").select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last, and ties are broken by a hash of the text. Identical rows are kept once.
    Null, empty and blank texts are duplicates of each other. Signatures cover the full text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept.

    A single match anywhere in the text is enough, regardless of text length.
    """
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a `round_trip` decoding check for each row.

    Null and empty texts have no tokens. Long texts are neither truncated nor split across rows.
    """
    return encode_and_decode(docs, load_tokenizer()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_text_table(spark, sf_dir)
    for _, stage in STAGES:
        with workspace() as keep:
            result = keep(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the row in a `doc` struct so operators can't overwrite its columns."""
    return docs.select("text", F.struct("*").alias("doc"))
