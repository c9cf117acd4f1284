"""Column expressions for parsing delimited lines, titles and genre lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a release year in a title: 1000 to 2999, directly enclosed in parentheses.
RELEASE_YEAR_PATTERN = r"\(([12][0-9]{3})\)"
TAG_SEPARATOR = "|"


def split_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split `text` on a literal separator, keeping empty fields."""
    return F.split(text, re.escape(separator), limit)


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split into `n_fields` fields. The last holds any remainder and missing fields are empty."""
    fields = split_literal(text, separator, n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def release_year(title: Column) -> Column:
    """Extract the first parenthesized year from a title, or null if there is none."""
    return F.regexp_extract(title, RELEASE_YEAR_PATTERN, 1).try_cast("int")


def split_tags(genres: Column) -> Column:
    """Split a genre list into tags, preserving order, empty tags and duplicates."""
    return split_literal(genres, TAG_SEPARATOR)


def distinct_tags(genres: Column) -> Column:
    """Return the distinct non-empty tags in a genre list."""
    return F.array_remove(F.array_distinct(split_tags(genres)), "")
