"""Check sparse matrix products and neighbour searches against brute-force results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from basketlens import limits
from basketlens.operators.ranking import top_k_per_group
from basketlens.similarity import neighbors, sparse_kernels
from basketlens.sources.storage import materialize_with_size
from tests.builders import make_entries_df, make_skewed_matrix, table
from tests.support import (
    assert_same_ranking,
    brute_force_top_k,
    cosine_matrix,
    get_physical_plan,
    rows,
)

RANKING_COLUMNS = ("id", "rank", "other", "score")


def nearest(similarity, k):
    return brute_force_top_k(
        similarity, k, (similarity > 0) & ~np.eye(len(similarity), dtype=bool)
    )


def pack_tile(matrix, key_col, indices_col):
    """Convert the non-zero rows of a matrix to an Arrow table with the tile schema."""
    schema = pa.schema(
        {
            key_col: pa.int64(),
            indices_col: pa.list_(pa.int64()),
            "weights": pa.list_(pa.float64()),
        }
    )
    nonzero_rows = [
        (i, np.flatnonzero(row)) for i, row in enumerate(matrix) if row.any()
    ]
    return pa.Table.from_pylist(
        [
            {key_col: i, indices_col: indices, "weights": matrix[i, indices]}
            for i, indices in nonzero_rows
        ],
        schema,
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 40), st.just(6)),
        elements=st.sampled_from([0, 0, 0.1, 0.2, 0.3]),
    ),
    st.integers(0, 40),
    st.integers(1, 4),
)
def test_multiply_tile_returns_exact_top_k_dot_products(matrix, n_queries, k):
    queries = matrix[:n_queries]
    targets = matrix[n_queries // 2 :]
    result = sparse_kernels.multiply_tile(
        pack_tile(queries, "id", "features"), pack_tile(targets.T, "feature", "ids"), k
    )
    scores = queries @ targets.T
    expected = [
        (row, column, score)
        for row, _, column, score in brute_force_top_k(scores, k, scores > 0)
    ]
    assert_same_ranking([tuple(row.values()) for row in result.to_pylist()], expected)


def test_cosine_neighbors(spark, any_limits):
    matrix = make_skewed_matrix(1)
    neighbors_df = neighbors.cosine_neighbors(make_entries_df(spark, matrix), 5)
    assert_same_ranking(
        rows(neighbors_df, *RANKING_COLUMNS), nearest(cosine_matrix(matrix), 5)
    )


def test_large_k_for_query_subset_without_broadcasts(
    spark, tight_limits, no_broadcasts
):
    matrix = make_skewed_matrix(2)
    query_ids = [0, 1, 5, 57, 61, 80, 999]
    query_ids_df = table(spark, "id bigint", [[query_id] for query_id in query_ids])
    neighbors_df = neighbors.cosine_neighbors(
        make_entries_df(spark, matrix), 25, query_ids_df
    )
    assert_same_ranking(
        rows(neighbors_df, *RANKING_COLUMNS),
        [row for row in nearest(cosine_matrix(matrix), 25) if row[0] in query_ids],
    )


def test_jaccard_neighbors(spark, any_limits):
    sets = (make_skewed_matrix(3) > 0).astype(int)
    intersection_sizes = sets @ sets.T
    jaccard = intersection_sizes / np.maximum(
        sets.sum(axis=1)[:, None] + sets.sum(axis=1) - intersection_sizes, 1
    )
    actual = rows(
        neighbors.jaccard_neighbors(make_entries_df(spark, sets), 5),
        "id",
        "rank",
        "other",
        "n_shared",
        "score",
    )
    assert_same_ranking(
        actual,
        [
            (a, rank, b, intersection_sizes[a, b], score)
            for a, rank, b, score in nearest(jaccard, 5)
        ],
    )


def test_feature_shared_by_all_vectors_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison of these vectors would require 3.6 billion dot products."""
    n = 60_000
    shared_feature_df = spark.range(n).selectExpr(
        "id", "-1L AS feature", f"1 + id / {n} AS weight"
    )
    unique_features_df = spark.range(n).selectExpr(
        "id", "id AS feature", "1.0D AS weight"
    )
    neighbors_df = neighbors.cosine_neighbors(
        shared_feature_df.union(unique_features_df), 1
    )
    assert rows(neighbors_df.groupBy("other").count()) == [(n - 2, 1), (n - 1, n - 1)]


def test_pairs_with_long_vectors_are_pruned_before_shuffle(spark, configure):
    configure(limits.MAX_VECTOR_LENGTH.key, 30)
    rng = np.random.default_rng(0)
    matrix = rng.random((120, 60)) * (
        rng.random((120, 60)) < np.repeat([0.9, 0.2], [20, 100])[:, None]
    )
    neighbors_df = neighbors.cosine_neighbors(make_entries_df(spark, matrix), 3)
    # Only partial sums between two long vectors are shuffled by pair.
    assert (
        len(
            re.findall(
                r"hashpartitioning\([^)]*other_size", get_physical_plan(neighbors_df)
            )
        )
        == 1
    )
    assert_same_ranking(
        rows(neighbors_df, *RANKING_COLUMNS), nearest(cosine_matrix(matrix), 3)
    )


def test_approximate_search_falls_back_to_exact_when_recall_is_unverified(
    spark, tight_limits
):
    matrix = make_skewed_matrix(9)
    expected = nearest(cosine_matrix(matrix), 5)
    assert_same_ranking(
        rows(
            neighbors.approximate_cosine_neighbors(make_entries_df(spark, matrix), 5),
            *RANKING_COLUMNS,
        ),
        expected,
    )


def test_vectors_with_common_features_are_not_replicated_per_feature(
    spark, configure, short_stretches, monkeypatch
):
    configure(limits.MAX_POSTING_LENGTH.key, 8)
    configure(limits.BLOCK_ENTRIES.key, 1500)
    rng = np.random.default_rng(1)
    df_class = type(spark.range(1))
    checkpoints = []
    matrix = rng.random((200, 150)) * (
        rng.random((200, 150)) < np.repeat([0.5, 0.03], [45, 105])
    )
    entries_df, input_size = materialize_with_size(make_entries_df(spark, matrix))
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, original=df_class.checkpoint: checkpoints.append(original(df))
        or checkpoints[-1],
    )
    assert_same_ranking(
        rows(neighbors.cosine_neighbors(entries_df, 3), *RANKING_COLUMNS),
        nearest(cosine_matrix(matrix), 3),
    )
    assert (
        sum(materialize_with_size(checkpoint_df)[1] for checkpoint_df in checkpoints)
        < 5 * input_size
    )
