"""Deterministic sampling and train/test splits.

Every random value is a hash of the seed and the row's key, so it is unaffected by input order and
task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    conv,
    count,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    substring,
    when,
)

from basketlens.functions.dates import coalesce_to_epoch
from basketlens.functions.numbers import seeded_digest, seeded_uniform
from basketlens.operators.joins import lookup_join, global_aggregate
from basketlens.operators.ranking import first_per_group, replicate_rows
from basketlens.schema import CUSTOMER_ID_COL, ITEM_ID_COL, LINE_ID_COL, ORDER_TIME_COL
from basketlens.sources.storage import (
    materialize_with_count,
    materialize,
    materialize_with_size,
)

SEED = 42
TRAIN, TEST = "train", "test"

# Number of leading hex digits of the hash used as the bucket ID, giving 4096 buckets per group.
_BUCKET_PREFIX_DIGITS = 3
# Each stratum is oversampled by this many standard deviations above its quota.
_SAFETY_DEVIATIONS = 6


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def side(split_df: DataFrame, name: str) -> DataFrame:
    """Return the ``TRAIN`` or ``TEST`` rows of a split."""
    return split_df.filter(col("split") == name).drop("split")


def _assign_sample_keys(
    df: DataFrame, group_col: str, key: str, digest: Column
) -> DataFrame:
    """Assign each row a random sort key (``draw``), whose prefix is its bucket (``slice``) within its ``group``."""
    sample_keys = df.select(group_col, key, digest).toDF("group", "key", "draw")
    return sample_keys.withColumn("slice", substring("draw", 1, _BUCKET_PREFIX_DIGITS))


def _compute_bucket_offsets(sample_keys: DataFrame) -> DataFrame:
    """Compute each bucket's row ``count`` and its offset within the group (``before``)."""
    offset = F.sum("count").over(Window.partitionBy("group").orderBy("slice")) - col(
        "count"
    )
    return sample_keys.groupBy("group", "slice").count().withColumn("before", offset)


def _select_buckets_within_quota(sample_keys: DataFrame, quota: Column) -> DataFrame:
    """Return the buckets holding each group's first ``quota`` rows; ``quota`` is an expression over ``group_rows``."""
    buckets = _compute_bucket_offsets(sample_keys).withColumn(
        "group_rows", F.sum("count").over(Window.partitionBy("group"))
    )
    return buckets.withColumn("quota", quota).filter(col("before") < col("quota"))


def _select_rows_within_quota(sample_keys: DataFrame) -> DataFrame:
    """Keep rows ranked within the quota, given their bucket offsets and quotas. Sorts buckets, never whole groups."""
    rank = col("before") + row_number().over(
        Window.partitionBy("group", "slice").orderBy("draw", "key")
    )
    ranked_df = sample_keys.withColumn("place", rank)
    return ranked_df.filter(col("place") <= col("quota")).select(
        "key", "group_rows", "quota"
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int = 100_000,
    key: str = LINE_ID_COL,
    seed: int = SEED,
) -> DataFrame:
    """Sample about ``size`` rows without replacement, preserving the proportions of the strata.

    Each stratum contributes exactly its proportional ``quota``, rounded down; null is a valid stratum
    value. Rows with the same ``key`` must be exact duplicates. Keys are counted so that each duplicate
    gets its own chance of selection. Only candidates whose hash is below a threshold, slightly more
    than ``size``, are materialized and ranked; the threshold is raised in the unlikely case that a
    stratum has too few.
    """
    stratum = struct(*strata).alias("group")
    stratum_sizes = df.groupBy(stratum).agg(count("*").alias("group_rows"))
    allocation = call_function(
        "div",
        col("group_rows").cast("decimal(19)") * size,
        global_aggregate(stratum_sizes, F.sum("group_rows")),
    )
    quota = col("quota")
    quotas, _ = materialize_with_size(
        stratum_sizes.withColumn("quota", least("group_rows", allocation)).filter(
            quota > 0
        )
    )
    target_size = quotas.agg(F.sum(quota)).first()[0] or 0

    replicated_keys = replicate_rows(
        df.groupBy(stratum, col(key).alias("key")).count(), col("count"), "copy"
    )
    sample_keys = lookup_join(
        _assign_sample_keys(
            replicated_keys, "group", "key", seeded_digest(seed, "key", "copy")
        ),
        quotas,
        "group",
    )
    uniform = conv(substring("draw", 1, 13), 16, 10).cast("long") / 16**13
    n_stddevs, n_sampled = _SAFETY_DEVIATIONS, -1
    while n_sampled < target_size:
        candidates = materialize(
            sample_keys.filter(
                uniform * col("group_rows") < quota + n_stddevs * (sqrt(quota) + 1)
            )
        )
        with_offsets = lookup_join(
            candidates,
            _compute_bucket_offsets(candidates).drop("count"),
            ["group", "slice"],
        )
        selected_keys, n_sampled = materialize_with_count(
            materialize_with_size(
                _select_rows_within_quota(with_offsets).toDF(
                    key, "stratum_rows", "quota"
                )
            )[0]
        )
        n_stddevs = 2 * n_stddevs + 1
    distinct_rows = lookup_join(df, selected_keys, key, "left_semi").distinct()
    return lookup_join(distinct_rows, selected_keys, key).select(
        *df.columns, "stratum_rows", "quota"
    )


def split_by_customer(
    lines: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, holding out ``test_fraction`` of each customer's lines, rounded up.

    Lines must be distinct. Customers with a single line stay in the training set.
    """
    sample_keys = _assign_sample_keys(
        lines, CUSTOMER_ID_COL, LINE_ID_COL, seeded_digest(seed, LINE_ID_COL)
    )
    # Use decimal arithmetic so that floating-point error cannot push an exact result (0.2 * 15 = 3) up by one.
    n_test_rows = ceil(col("group_rows") * lit(test_fraction).cast("decimal(10,9)"))
    buckets = _select_buckets_within_quota(
        sample_keys, when(col("group_rows") > 1, n_test_rows)
    )
    test_keys = _select_rows_within_quota(
        sample_keys.join(buckets, ["group", "slice"])
    ).select(col("key").alias(LINE_ID_COL), "quota")
    return lines.join(test_keys, LINE_ID_COL, "left").select(
        *lines.columns, _split_label(col("quota").isNotNull()).alias("split")
    )


def split_cells(
    interactions: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, holding out each customer-item pair with probability ``test_fraction``."""
    return interactions.withColumn(
        "split",
        _split_label(
            seeded_uniform(seed, CUSTOMER_ID_COL, ITEM_ID_COL) < test_fraction
        ),
    )


def leave_last_out(lines: DataFrame) -> DataFrame:
    """Add a ``split`` column, holding out each customer's latest line; ties go to the lowest line ID.

    Rows get a surrogate key so that exactly one copy of a duplicated line is held out and the join
    back to the input has no hot key.
    """
    indexed_df = materialize(lines.withColumn("_serial", monotonically_increasing_id()))
    latest_df = first_per_group(
        indexed_df,
        [CUSTOMER_ID_COL],
        [coalesce_to_epoch(ORDER_TIME_COL).desc(), LINE_ID_COL, "_serial"],
    )
    flagged_df = indexed_df.join(
        latest_df.select("_serial", lit(True).alias("_latest")), "_serial", "left"
    )
    return flagged_df.select(
        *lines.columns, _split_label(col("_latest")).alias("split")
    )
