"""Tests for the item-based, user-based, popularity and latent-factor recommenders."""

import numpy as np
import pytest
from basketlens.recommenders import popularity
from tests.builders import (
    make_entries_df,
    make_order_lines_df,
    make_skewed_matrix,
    table,
)
from tests.support import brute_force_top_k, rows

INTERACTION_COLUMNS = "customer_id catalog_entry_id weight"


def make_heavy_buyer_interactions(n_heavy_buyers, items_per_heavy_buyer, n_items=600):
    """Build an interaction matrix of 100 customers with three items each, followed by the heavy buyers."""
    rng = np.random.default_rng(0)
    matrix = np.zeros((100 + n_heavy_buyers, n_items))
    for customer_id, row in enumerate(matrix):
        row[
            rng.choice(
                n_items,
                3 if customer_id < 100 else items_per_heavy_buyer,
                replace=False,
            )
        ] = rng.integers(1, 4)
    return matrix


def test_popularity_excludes_purchased_items(spark, tight_limits):
    matrix = make_skewed_matrix(3)
    matrix[0, 40:45] = 0
    buyer_counts = np.tile((matrix > 0).sum(axis=0), (len(matrix), 1))
    customers_df = table(
        spark,
        "customer_id bigint",
        [[customer_id] for customer_id in range(len(matrix))],
    )
    expected = brute_force_top_k(buyer_counts, 10, (buyer_counts > 0) & (matrix == 0))
    assert rows(
        popularity.recommend(
            make_entries_df(spark, matrix, INTERACTION_COLUMNS), customers_df
        )
    ) == [row[:3] for row in expected]
