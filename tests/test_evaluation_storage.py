"""Tests for the shuffle and storage footprint of the latent-factor model and its popularity baseline."""

import numpy as np

from basketlens.recommenders import popularity
from tests.builders import make_entries_df, table
from tests.support import rows

INTERACTION_COLUMNS = "customer_id catalog_entry_id weight"


def test_popularity_does_not_shuffle_one_row_per_recommendation(spark, shuffled_bytes):
    interactions_df = make_entries_df(
        spark, np.arange(3000)[:, None] % 100 == np.arange(100), INTERACTION_COLUMNS
    )
    n_recommendations = 3000 * 40

    def recommend():
        assert (
            len(popularity.recommend(interactions_df, interactions_df, 40).toArrow())
            == n_recommendations
        )

    assert 0 < shuffled_bytes(recommend) < n_recommendations


def test_popularity_skips_purchased_items_and_ranks_consecutively(spark):
    baskets = {"all": "abcd", "gaps": "aac", "unlisted": "abb", None: "a"}
    purchases = [
        (customer, item) for customer, items in baskets.items() for item in items
    ]
    interactions_df = table(
        spark, "customer_id string, catalog_entry_id string", purchases
    )
    customers_df = table(
        spark, "customer_id string", [["all"], ["gaps"], ["new"], ["new"], [None]]
    )
    expected_items = {None: "abc", "gaps": "bd", "new": "abc"}
    expected = [
        (customer, rank, item)
        for customer, items in expected_items.items()
        for rank, item in enumerate(items, 1)
    ]
    assert rows(popularity.recommend(interactions_df, customers_df, 3)) == expected
    assert rows(popularity.recommend(interactions_df.limit(0), customers_df, 3)) == []
