"""Tests for the n-gram language model with deleted interpolation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from basketlens.llm import language_model, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
)
from tests.support import rows, get_sample_data_dir


def _assert_matches_baseline(scored_rows, texts, held_out):
    expected = brute_force.unigram_scores(texts, held_out)
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert row.held_out == (row.doc_id in held_out)
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected[row.doc_id], 1e-10)


def _reference_interpolated_scores(texts, held_out):
    """Score documents with an in-memory reference model that fits weights on exact rather than rounded estimates."""
    trigrams = {}
    for doc_id, text in texts.items():
        padded = [0, 0, *brute_force.lowercase_words(text), 1]
        trigrams[doc_id] = list(zip(padded, padded[1:], padded[2:]))
    counts_by_doc = {
        doc_id: Counter(
            key
            for ngram in ngrams
            for start in (2, 1, 0)
            for key in (ngram[start:], (*ngram[start:2], None))
        )
        for doc_id, ngrams in trigrams.items()
        if doc_id not in held_out
    }
    counts = Counter()
    for doc_counts in counts_by_doc.values():
        counts.update(doc_counts)
    uniform_prob = 1 / sum(len(key) == 1 for key in counts)

    def get_bucket_and_estimates(ngram, excluded_counts):
        count_pairs = [
            [
                counts[key] - excluded_counts[key]
                for key in (ngram[start:], (*ngram[start:2], None))
            ]
            for start in (2, 1, 0)
        ]
        return tuple(
            context_count.bit_length() for _, context_count in count_pairs[1:]
        ), [
            uniform_prob,
            *(n / max(context_count, 1) for n, context_count in count_pairs),
        ]

    estimates_by_bucket = defaultdict(list)
    for doc_id, excluded_counts in counts_by_doc.items():
        for ngram in trigrams[doc_id]:
            bucket, estimates = get_bucket_and_estimates(ngram, excluded_counts)
            estimates_by_bucket[bucket].append(estimates)
    weights, scores = {}, Counter()
    for doc_id, ngrams in trigrams.items():
        for bucket, estimates in (
            get_bucket_and_estimates(ngram, Counter()) for ngram in ngrams
        ):
            if bucket not in weights:
                samples = np.reshape(estimates_by_bucket[bucket], (-1, 4))
                active_mask = np.array([1, 1, *bucket]) > 0
                weights[bucket] = language_model.fit_em_weights(
                    samples, np.ones(len(samples)), active_mask
                )
            scores[doc_id] += math.log10(weights[bucket] @ estimates)
    return scores


def test_scores_match_reference_model_and_outperform_baseline(spark):
    phrases = [make_random_text(i, 4, vocabulary=60) for i in range(80)]
    rng = random.Random(0)
    input_rows = [
        (doc_id, "\n".join(rng.choices(phrases, k=2000 if doc_id == 1 else 15)).title())
        for doc_id in range(60)
    ] + make_edge_case_rows()
    texts = texts_by_id(input_rows)
    held_out = {doc_id for doc_id in texts if doc_id % 10 == 0}
    scored_rows = language_model.score_documents(
        make_documents_df(spark, input_rows), col("doc_id") % 10 == 0
    ).collect()
    _assert_matches_baseline(scored_rows, texts, held_out)
    expected = _reference_interpolated_scores(texts, held_out)
    assert {row.doc_id: row.score for row in scored_rows} == pytest.approx(
        expected, rel=0.03
    )
    assert all(row.score > 0.5 * row.base_score for row in scored_rows if row.held_out)


def test_em_recovers_known_mixture_weights():
    component_probs = np.random.default_rng(0).dirichlet(np.ones(50), 3).T
    weights = language_model.fit_em_weights(
        component_probs, 1e6 * component_probs @ [0.6, 0.3, 0.1], np.ones(3, bool)
    )
    np.testing.assert_allclose(weights, [0.6, 0.3, 0.1], atol=2e-3)


def test_empty_training_set_and_empty_table(spark):
    scores_df = language_model.score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    )
    assert rows(scores_df) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert language_model.score_documents(
        make_documents_df(spark, []), order=1
    ).isEmpty()


def test_sample_corpus(spark):
    texts = texts_by_id(load_sample_rows())
    scored_rows = queries.language_model_scores(
        spark, get_sample_data_dir("sf0.01")
    ).collect()
    _assert_matches_baseline(
        scored_rows,
        texts,
        {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0},
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
