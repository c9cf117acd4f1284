"""Shared table and tokenizer fixtures for the text operator tests."""

from __future__ import annotations

import os

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stargauge.llm.bpe import BytePairTokenizer
from stargauge.llm.queries import TOKENIZER_FILE, load_tokenizer
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_DOCS, with_conflicting_columns

# A background Spark session makes example run times too variable for a Hypothesis deadline.
settings.register_profile("no deadline", deadline=None)
settings.load_profile("no deadline")


@pytest.fixture(scope="session")
def odd_docs(frame) -> DataFrame:
    return with_conflicting_columns(frame(EDGE_CASE_DOCS, DOC_SCHEMA))


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame([], DOC_SCHEMA)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
