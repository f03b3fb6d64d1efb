"""Tests that candidate generation does not shuffle a copy of the neighbor lists for every purchase."""

import numpy as np
import pyarrow as pa

from basketlens.recommenders import hybrid
from tests.builders import table


def test_candidates_are_built_without_shuffling_neighbor_lists_per_purchase(
    spark, shuffled_bytes
):
    rng, actual = np.random.default_rng(0), []
    purchases = rng.integers(0, 110, (3000, 5))
    neighbors = rng.integers(0, 2**60, (2, 100, 20))
    history = pa.table(
        {
            "customer_id": np.arange(3000).repeat(5),
            "catalog_entry_id": purchases.ravel(),
        }
    )
    rank_columns = {
        "id": np.arange(100).repeat(20),
        "rank": np.tile(np.arange(1, 21), 100),
    }
    collab_df, content_df = (
        spark.createDataFrame(pa.table(rank_columns | {"other": neighbor_ids.ravel()}))
        for neighbor_ids in neighbors
    )
    top_items_df = table(spark, "rank int, catalog_entry_id bigint", [(1, 7)])
    signals = hybrid.RetrievalSignals(
        spark.createDataFrame(history),
        None,
        top_items_df,
        top_items_df,
        None,
        collab_df,
        None,
        content_df,
    )

    shuffle_size = shuffled_bytes(
        lambda: actual.extend(hybrid.build_candidate_lists(signals, 20).collect())
    )
    assert 0 < shuffle_size < purchases.size * 40 * 8 / 4
    expected = {
        customer_id: {7, *neighbors[:, items[items < 100]].ravel()} - set(items)
        for customer_id, items in enumerate(purchases)
    }
    assert {
        row["customer_id"]: set(row["items"]) for row in actual
    } == expected and len(actual) == 3000
