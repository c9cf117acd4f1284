"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_SCHEMA = "doc_id bigint, text string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri mo tu sen la vi no".split(),
    "bb": "sch ung ö ber keit ach pf ie".split(),
    "cc": "да ро ми ск ов ет пу жи".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score predicted lang_pred token_ids decoded n_tokens n_words n_hit kept fingerprint
    component_id row_key doc id key root words record link event n n_keepers _salt _place
    token_starts decoded_bytes packed_ids entries block rank phrase tree position width hash row
    subroot proof top left group_id _id _source conversation message order piece""".split()


def generate_sentence(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate a sentence of random words from the given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "One"),
    (5, "12 345 !!! <|endoftext|>"),
    (6, "ÉCOLE école Straße İ 日本語\N{NO-BREAK SPACE}🙂 a\x00b"),
    (7, generate_sentence(7, 40)),
    (7, generate_sentence(7, 40)),
    (7, generate_sentence(70, 40)),
    (8, generate_sentence(7, 40)),
    (None, generate_sentence(9, 30)),
    (None, generate_sentence(9, 30)),
    (None, None),
    (-(2**63), generate_sentence(10, 60_000)),
    (2**63 - 1, "x" * 70_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names could collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
