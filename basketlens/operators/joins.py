"""Skew-resistant joins and aggregations, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from basketlens import limits
from basketlens.functions.numbers import hash_bucket, explode_buckets
from basketlens.sources.storage import (
    materialize_with_count,
    materialize,
    materialize_with_size,
)

# Maximum number of keys to salt. Any remaining key holds less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their fact rows over many tasks.

    A hot key's rows in ``lookup_df`` are replicated for each salt value. Fact rows are salted by their
    position in a checkpoint, which also distributes duplicate rows and is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted table"
        )
    fact_df = materialize(fact_df)
    rows_per_bucket = limits.HOT_KEY_ROWS.of(fact_df)
    salt_factor = least(
        ceil(col("_rows") / rows_per_bucket),
        lit(4 * limits.default_partition_count(fact_df)),
    )
    hot_keys, n_hot_keys = materialize_with_count(
        fact_df.groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_bucket)
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
        .select(xxhash64(*on).alias("_key"), salt_factor.alias("_pieces"))
        .groupBy("_key")
        .agg(F.max("_pieces").alias("_pieces"))
    )
    # Force a sort-merge join: size estimates of derived tables are too unreliable for automatic broadcasts.
    if not n_hot_keys:
        return fact_df.join(lookup_df.hint("merge"), list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Join on the key's hash so that a hot null key matches too.
        key_hash = xxhash64(
            *(col(name).cast(dict(fact_df.dtypes)[name]) for name in on)
        )
        return df.join(broadcast(hot_keys), key_hash == col("_key"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    n_buckets = coalesce("_pieces", lit(1))
    salted_df = add_salt(fact_df, hash_bucket(n_buckets, monotonically_increasing_id()))
    replicated_df = add_salt(lookup_df, explode_buckets(n_buckets))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the measured size of ``lookup_df`` allows it, otherwise a salted join."""
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df, size_bytes = materialize_with_size(lookup_df)
    if size_bytes <= limits.BROADCAST_BYTES.of(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_keys, how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def with_group_stats(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this avoids shuffling a hot group to one task."""
    stats = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, stats, key, "left")
