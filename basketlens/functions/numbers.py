"""Numeric aggregates, scaling, score comparison and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    md5,
    pmod,
    rint,
    sequence,
    skewness,
    sqrt,
    stddev_samp,
    substring,
    when,
    xxhash64,
)

# Scores are compared at this precision so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9
SCORE_TOLERANCE = 1e-9


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))


def rounded_sum(value: Column | str) -> Column:
    """Aggregate function: return the sum rounded to 2 decimals, treating nulls as 0."""
    return F.round(sum_or_zero(value), 2)


def has_variance(value: Column | str) -> Column:
    """Aggregate function: check whether values differ. Uses min and max because moments carry rounding error."""
    return F.min(value) < F.max(value)


def mean(value: Column | str) -> Column:
    """Aggregate function: return the mean, with no rounding error when all values are equal."""
    return when(has_variance(value), avg(value)).otherwise(F.min(value))


def sample_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation (null if n < 2, exactly 0 for constant values)."""
    return when(has_variance(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def sample_skewness(value: Column | str) -> Column:
    """Aggregate function: return the bias-corrected skewness (null if n < 3, 0 for constant values)."""
    n = count(value).cast("double")
    adjusted = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n > 2, when(has_variance(value), adjusted).otherwise(0.0))


def rescale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``[low, high]`` to [0, 1] without clipping. Returns 0 if the bounds are equal within tolerance."""
    has_range = high - low > 1e-14 * F.abs(high)
    return when(has_range, (value - low) / (high - low)).when(value.isNotNull(), 0.0)


def zero_if_tiny(value: Column, tolerance: float = SCORE_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with 0."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def score_sort_key(score_col: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a sort key that compares scores rounded to ``decimals`` decimal places."""
    return rint(col(score_col) * 10.0**decimals)


def score_desc(score_col: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a descending sort expression on ``score_sort_key``."""
    return score_sort_key(score_col, decimals).desc()


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket from 0 to ``n_buckets - 1``. Deterministic, so it is safe under task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket from 0 to ``n_buckets - 1``."""
    return explode(sequence(lit(0), (lit(n_buckets) - 1).cast("int")))


def seeded_digest(seed: int, *keys: Column | str) -> Column:
    """Return the hex MD5 of ``seed:key:...``, a pseudorandom sort key that is independent of partitioning."""
    return md5(concat_ws(":", lit(str(seed)), *keys))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from the seed and keys."""
    return (
        conv(substring(seeded_digest(seed, *keys), 1, 8), 16, 10).cast("long") / 2**32
    )
