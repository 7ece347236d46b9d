"""Column expressions for text processing, such as splitting text into words and lines."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a fixed-size list or mapping, parsed once during plan optimization."""
    return from_json(lit(json.dumps(value)), data_type)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return extract_matches(text, WORD_PATTERN)


def count_words(text: Column) -> Column:
    """Return the number of words, as defined by ``extract_words``, as a long."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(WORD_PATTERN)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds, keeping empty lines so that rejoining restores the original."""
    return split(text, "\n")


def array_indices(array_col: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.slice(sequence(lit(0), size(array_col)), 1, size(array_col))


def drop_first(array_col: Column, n: int) -> Column:
    """Drop the first ``n`` elements of an array, returning an empty array if none remain."""
    return F.slice(array_col, n + 1, size(array_col))
