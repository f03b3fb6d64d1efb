"""Tests for the quality classifier. The spam texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from basketlens.llm import quality_classifier, queries
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir


def _make_labels_df(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int").withColumns(
        {"text": lit("x"), "fold": lit(9)}
    )


def test_extracts_distinct_unigram_bigram_and_repetition_features_per_text():
    text_indices, features = quality_classifier.extract_features(
        pa.array(["a b a b", "", "b", "a,b", "internationalisation"])
    )
    assert np.bincount(text_indices).tolist() == [2 + 2 + 2, 0, 1, 3 + 2, 1]
    assert set(features[text_indices == 2]) < set(features[text_indices == 0]) & set(
        features[text_indices == 3]
    )


def test_log_count_ratios_favor_class_containing_feature():
    ratios = quality_classifier.log_count_ratios(
        np.array([[90, 10, 0, 0], [0, 100, 900, 0]])
    )
    assert (
        ratios[0] < -3
        and ratios[1] == pytest.approx(0, abs=0.02)
        and ratios[2] > 3
        and ratios[3] == 0
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0.5] + 0.3 + rng.normal(size=60))
    weights, bias = quality_classifier.dual_coordinate_descent(
        [(np.arange(3), row) for row in features], labels, 1.0, 1e-7
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - labels * (features @ params[:3] + params[3]), 0).sum()
        )

    fitted_params = np.append(weights[:3], bias)
    assert all(
        objective(fitted_params) < objective(fitted_params + perturbation)
        for perturbation in rng.normal(0, 0.01, (500, 4))
    )


def test_learns_word_order_from_bounded_sample_and_scores_edge_case_rows(spark):
    class_phrases = ["buy now click here", "now buy here click"]
    texts = [
        f"{make_random_text(i, 20, 50)} {class_phrases[i % 2]} {make_random_text(-i, 20, 50)}"
        for i in range(400)
    ]
    docs_df = make_documents_df(
        spark,
        input_rows := [
            *enumerate(texts),
            (1001, texts[1] * 5000),
            *make_edge_case_rows(),
        ],
    )
    labels_df = _make_labels_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(300)]
        + [(0, 1), (None, 1), (-1, 0), (-2, None), (-5, 7)],
    )
    model = quality_classifier.train(
        docs_df, labels_df, sample_rows=100, sample_bytes=20_000
    )
    scores = rows(quality_classifier.score_quality(docs_df, model))
    assert len(scores) == len(input_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[-1] == scores_by_id[-2] and all(
        round(scores_by_id[doc_id]) == doc_id % 2 for doc_id in [*range(300, 400), 1001]
    )

    filtered_df = quality_classifier.drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]
    retrained_model = quality_classifier.train(
        docs_df.repartition(7), labels_df, sample_rows=100, sample_bytes=20_000
    )
    np.testing.assert_array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0), (2, 0)], -1)]
)
def test_trains_with_no_labels_or_single_class(spark, labels, side):
    docs_df = make_documents_df(
        spark, [(1, "some words"), (2, "other words"), (3, None), (4, "unseen")]
    )
    model = quality_classifier.train(docs_df, _make_labels_df(spark, labels))
    assert {
        np.sign(score - 0.5)
        for _, score in rows(quality_classifier.score_quality(docs_df, model))
    } == {side}


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert quality_classifier.score_quality(
        docs_df, quality_classifier.train(docs_df, _make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark):
    labels_by_id = dict(load_sample_rows("labels", "sf0.1"))
    scored_rows = queries.quality_scores(spark, get_sample_data_dir("sf0.1")).collect()
    assert len(scored_rows) == len(load_sample_rows(scale="sf0.1")) and all(
        row.predicted == (row.score >= 0.3) for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
