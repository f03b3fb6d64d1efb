"""Tests for skew-safe joins, distributed row numbering and exact quantiles."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from basketlens.operators import joins, quantiles, ranking
from tests.builders import table
from tests.support import get_physical_plan, rows


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, tight_limits, how):
    facts_df = table(
        spark,
        "key int, x int",
        [(1, 0)] * 60 + [(None, i) for i in range(30)] + [(2, 1), (3, 1)],
    )
    lookup_df = table(
        spark,
        "key bigint, y string",
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
    )
    assert rows(joins.salted_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, tight_limits, no_broadcasts, uncoalesced
):
    joined_df = joins.lookup_join(
        table(spark, "key int", [[1]] * 900),
        table(spark, "key int, y int", [(1, 2)]),
        "key",
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 300


def test_lookup_join_broadcasts_based_on_measured_size(spark, configure):
    configure("spark.basketlens.broadcastBytes", 1000)
    facts_df = spark.range(3)
    small_df, large_df = (
        table(spark, "id bigint, text string", [(1, "x" * length)])
        for length in (10, 2000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts_df, small_df, "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        joins.lookup_join(facts_df, large_df, "id")
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = ranking.top_k_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert rows(top_k_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_top_k_with_large_k_splits_skewed_group(spark):
    top_k_df = ranking.top_k_per_group(
        spark.range(0, 9000, 1, 4).withColumn("key", col("id") % 1),
        ["key"],
        ["id"],
        1280,
    )
    plan = get_physical_plan(top_k_df)
    assert plan.count("Window [") == 2 and re.search(
        r"hashpartitioning\(key#\w+, _origin#", plan
    )
    assert rows(top_k_df) == [(i, 0, i + 1) for i in range(1280)]


def test_lookup_join_measures_and_materializes_table_in_one_job(spark):
    spark.sparkContext.setJobGroup("one lookup", "")
    joins.lookup_join(spark.range(3), spark.range(5), "id")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one lookup")) == 1


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    numbered_df = ranking.with_row_number(
        spark.range(500).repartition(5), [desc("id")], "place", start=1
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert rows(numbered_df) == [(i, 500 - i) for i in range(500)]


def test_ids_are_encoded_in_code_point_order(spark, uncoalesced):
    ids_df = table(
        spark, "id string", [["b"], ["\U0001f33f"], ["B"], ["\uffee"], ["b"], [None]]
    )
    assert rows(ranking.encode_ids(ids_df, "id", "no")) == [
        ("B", 0),
        ("b", 1),
        ("\uffee", 2),
        ("\U0001f33f", 3),
    ]


def test_replicate_rows_numbers_each_copy(spark, tight_limits):
    counts = [0, 1, 10, 11, 35]
    replicated_df = ranking.replicate_rows(
        table(spark, "n bigint", [[n] for n in counts]), col("n"), "copy"
    )
    assert rows(replicated_df) == [
        (n, copy) for n in counts for copy in range(1, n + 1)
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    series = {
        "one": [4.0],
        "few": [1.0, 2.0, 3.0, 10.0],
        "hot": [5.0] * 400 + list(rng.normal(5, 1, 300)),
        "crowded": list(1e9 + rng.random(500) * 1e-3) + [1.001e9],
        "tiny": list(rng.normal(0, 1e-30, 200)) + [0.0, -0.0],
        "vast": list(rng.choice([-1, 1], 300) * 10.0 ** rng.uniform(-10, 308, 300)),
    }
    input_rows = [
        (name, value) for name, values in series.items() for value in [*values, None]
    ] + [("none", None)]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    actual = quantiles.exact_quantiles(
        table(spark, "series string, value double", input_rows), probabilities
    )
    assert actual.keys() == series.keys()
    for name, values in series.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-14
        )


def test_single_quantile(spark):
    df = table(spark, "x double", [[1.0], [2.0], [3.0], [10.0]])
    assert quantiles.compute_quantile(df, "x", 0.99) == pytest.approx(9.79)
    assert quantiles.compute_quantile(df, "x", 0.99, exact=False) == 10.0
    assert quantiles.compute_quantile(df.limit(0), "x", 0.5) is None
