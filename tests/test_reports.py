"""Tests for profiling, business reports, features and metrics, using inputs small enough to verify by hand."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, split

from basketlens.operators import (
    customers,
    features,
    interactions,
    products,
    profiling,
    text,
)
from basketlens.schema import MissingColumnsError
from tests.builders import NOON, make_entries_df, make_order_lines_df, table
from tests.support import assert_same_ranking, rows


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(spark):
    df = table(
        spark,
        "x double, constant double, nothing double",
        [(x, 7.0, None) for x in (0.0, 2.0, 3.0, 10.0)],
    )
    bins_df = profiling.compute_histograms(
        profiling.unpivot_to_series(df, *df.columns),
        {"x": 5, "constant": 2, "nothing": 3},
    )
    assert rows(bins_df) == [
        ("constant", 0, 6.5, 7.0, 0),
        ("constant", 1, 7.0, 7.5, 4),
        *(("x", i, 2.0 * i, 2.0 * i + 2, n) for i, n in enumerate([1, 2, 0, 0, 1])),
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    values = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1), (9.0, None, 5.0)]
    df = table(spark, "a double, b double, c double", values)
    correlations = {
        (a, b): (n, r)
        for a, b, n, r in profiling.correlation_matrix(df, "abc").collect()
    }
    assert len(correlations) == 9
    assert correlations["a", "b"] == correlations["b", "a"] == (3, pytest.approx(-1))
    assert correlations["b", "c"] == (3, None)


def test_box_plot_whiskers_stay_within_iqr_fences(spark):
    values_df = table(
        spark,
        "series string, value double",
        [("s", x) for x in (-9.0, 2.0, 3.0, 4.0, 7.0)],
    )
    assert rows(profiling.compute_box_plot_stats(values_df)) == [
        ("s", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1)
    ]


def test_recency_buckets_are_right_inclusive(spark):
    lines_df = make_order_lines_df(
        spark,
        [
            {"customer": str(days), "time": NOON - timedelta(days)}
            for days in (0, 2, 3, 10)
        ],
    )
    expected = [("R1", 1), ("R2", 0), ("R3", 0), ("R4", 1), ("R5", 2)]
    assert (
        rows(customers.recency_buckets(lines_df), "bucket", "n_customers") == expected
    )
    assert (
        rows(
            customers.recency_buckets(lines_df, NOON + timedelta(50)),
            "bucket",
            "n_customers",
        )
        == expected
    )
    assert ("R3", 1, 1.0) in rows(customers.recency_buckets(lines_df.limit(1)))


def test_recency_reference_time_includes_guest_purchases(spark):
    lines_df = make_order_lines_df(
        spark, [{}, {"customer": None, "time": NOON + timedelta(hours=71)}]
    )
    assert rows(customers.rfm_by_orders(lines_df), "customer_id", "recency_days") == [
        ("ann", 2)
    ]
    assert rows(customers.rfm_by_lines(lines_df), "customer_id", "recency") == [
        ("0", 1),
        ("ann", 3),
    ]


def test_customer_metrics_raises_on_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="extended_price"):
        customers.customer_metrics(
            make_order_lines_df(spark, [{}]).drop("extended_price")
        )


def test_trending_window_start_is_inclusive(spark):
    window_start = NOON - timedelta(days=30)
    before_window = window_start - timedelta(seconds=1)
    lines_df = make_order_lines_df(
        spark,
        [
            {},
            {"item": "edge", "time": window_start},
            {"item": "old", "time": before_window},
        ],
    )
    assert rows(products.trending_items(lines_df)) == [(1, "A", 1.0), (2, "edge", 1.0)]


def test_catalog_uses_first_name_and_imputes_median_price(spark):
    lines = [
        {"name": None},
        {"name": "", "price": 20.0},
        {"item": "B", "price": 5.0},
        {"item": "C", "name": None, "price": None},
    ]
    catalog_df = products.item_catalog(make_order_lines_df(spark, lines))
    assert rows(catalog_df) == [
        ("A", "", 15.0),
        ("B", "red bolt", 5.0),
        ("C", "", 10.0),
    ]


def test_identical_prices_are_treated_as_constant(spark):
    lines_df = make_order_lines_df(
        spark, [{"item": str(n), "price": 0.1} for n in (1, 3, 7) for _ in range(n)]
    )
    assert rows(products.item_catalog(lines_df), "price") == [(0.1,)] * 3
    price_correlations_df = products.correlation_matrices(lines_df).filter(
        "variable_a = 'avg_price'"
    )
    assert rows(price_correlations_df, "correlation") == [(None,)] * 5


def test_implicit_rating_and_scaling_with_fitted_bounds(spark):
    lines_df = make_order_lines_df(
        spark, [{"quantity": quantity} for quantity in (1.0, 3.0, 7.0)]
    )
    assert_same_ranking(
        rows(features.implicit_rating(lines_df), "implicit_rating"),
        [(0,), (0.5,), (1,)],
    )
    assert rows(
        features.implicit_rating(lines_df.filter("quantity = 3")), "implicit_rating"
    ) == [(0.0,)]
    scaled_df = features.min_max_scale(
        lines_df, "x", col("quantity"), fitted_on=lines_df.filter("quantity < 5")
    )
    assert rows(scaled_df, "x") == [(0.0,), (1.0,), (3.0,)]


def test_interaction_scores_are_summed_and_handle_refunds(spark):
    lines = [
        {"amount": 20.0, "quantity": 2.0},
        {},
        {"item": "B", "amount": -50.0, "quantity": -5.0},
    ]
    scores = rows(
        interactions.interaction_scores(make_order_lines_df(spark, lines)),
        "catalog_entry_id",
        "score",
    )
    assert scores == [("A", pytest.approx(8.042418)), ("B", 0.0)]


def test_bm25_weights(spark):
    matrix = np.array(
        [
            [2, 1, 0, 0, 1],
            [1, 0, 3, 0, 1],
            [0, 2, 1, 0, 1],
            [0, 0, 0, 1, 1],
            [0, 0, 0, 2, 0],
            [0, 0, 0, 0, 1],
        ]
    )
    interactions_df = make_entries_df(
        spark, matrix, "customer_id catalog_entry_id weight"
    )
    first_customer_weights = [
        row[2:] for row in rows(interactions.apply_bm25_weights(interactions_df))[:3]
    ]
    np.testing.assert_allclose(
        first_customer_weights,
        [(0.587787, 0.738932), (0.587787, 0.517252), (0, 0)],
        atol=1e-6,
    )
    assert rows(
        interactions.apply_bm25_weights(interactions_df, corpus="catalog_entry_id")
    )[0][2] == pytest.approx(0.336472, abs=1e-6)


def test_tfidf_weights_and_vocabulary_limit(spark):
    names_df = table(
        spark,
        "id int, name string",
        [(1, "red bolt"), (2, "red gear"), (3, "blue ring")],
    )
    weights = rows(text.tfidf(names_df, "id", split("name", " ")))
    assert weights[:2] == [
        (1, "bolt", 1, pytest.approx(0.795961)),
        (1, "red", 1, pytest.approx(0.605349)),
    ]
    limited_df = text.tfidf(names_df, "id", split("name", " "), vocabulary_size=2)
    assert rows(limited_df) == [(1, "red", 1, 1), (2, "red", 1, 1), (3, "blue", 1, 1)]
