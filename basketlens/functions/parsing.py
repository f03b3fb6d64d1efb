"""Strict parsing of strings into numbers and timestamps. Invalid input becomes null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_substr, when

# A plain cast would also accept "NaN", "1d" and a date without a time.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)


def _null_if_infinite(number: Column) -> Column:
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return _null_if_infinite(
        _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds as ``timestamp_ntz``."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def extract_first_number(text: Column | str) -> Column:
    """Extract the first sequence of digits as a double, since it could overflow an integer type."""
    return _null_if_infinite(regexp_substr(text, lit("[0-9]+")).try_cast("double"))
