"""Text trimming, normalisation and tokenisation."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    split,
    trim,
    upper,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\x09\x0a\x0b\x0c\x0d\x20\x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
NON_SPACE_PATTERN = r"\P{IsWhite_Space}"

# Token patterns for search tags, tags long enough for term weighting, and product name terms.
TAG_PATTERN = r"[\p{L}\p{N}]+"
TAG_TERM_PATTERN = r"[\p{L}\p{N}]{2,}"
NAME_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

_WORD_BOUNDARY_PATTERN = r"[\s_]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` misses tabs, but runs first as it is faster on padding."""
    return btrim(trim(text), lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return regexp_like(text, lit(NON_SPACE_PATTERN))


def split_first_word(text: Column | str) -> Column:
    """Split the text into an array of the first word and the remainder, if any."""
    return split(text, SPACE_PATTERN + "+", 2)


def to_snake_case(name: str) -> str:
    """Convert a name to snake case: ``OrderGroupId`` and ``Order Group Id`` both become ``order_group_id``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name.strip()).lower()


def tokens(text: Column | str, pattern: str, stop_words: Collection[str]) -> Column:
    """Extract lowercase tokens matching ``pattern`` and remove stop words, preserving order and duplicates."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)
    return (
        F.filter(words, lambda word: ~word.isin(list(stop_words)))
        if stop_words
        else words
    )


def normalize_market_code(market: Column | str) -> Column:
    """Trim and uppercase a market id."""
    return upper(strip(market))
