"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. The weights are bucketed by the token's context counts and fitted by leave-one-out
expectation-maximisation (EM): each training document in turn is removed from the counts and predicted
from the rest.

The count tables are never broadcast or joined per token. Each block of documents requests the counts
of its distinct n-grams, and a context's count is that of the (n-1)-gram ending at the previous token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, zeroifnull

from basketlens.llm.arrays import (
    Batches,
    iter_rows,
    lengths_to_offsets,
    pack,
    rebatch,
    run_start_mask,
    splitmix64,
    sort_hashes,
    unpack,
    restore_order,
)
from basketlens.llm.corpus import ID, TEXT, select_unique_texts, reliable_checkpoint
from basketlens.llm.counting import (
    compute_corpus_counts,
    assign_block_ids,
    unpack_totals,
    tally_of,
)

MAX_ORDER = 4
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_BLOCK_BYTES = 4 * 2**20
# Reserved keys for the end-of-text token and the start-of-text padding.
_END, _START = np.uint64(1), np.uint64(2)
# A bucket id packs one level per context length: 0 for an unseen context, otherwise its count on a log2 scale.
_LEVEL_BITS = 5
# Held-out tokens are aggregated into histogram cells, with their log2 probabilities quantized to half a bit.
_GRADE_BITS, _GRADES_PER_DOUBLING = 8, 2
_EM_TOLERANCE = 1e-6

_BLOCK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, tokens binary, "
    "n_tokens long, train_tokens long, train_docs long"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _TrainingStats(NamedTuple):
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    docs: int
    vocabulary: int


def _tokenize_to_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Tokenise once into dictionary-encoded blocks: hashes of the distinct words, and tokens as indices into them."""
    for batch in rebatch(batches, _BLOCK_BYTES, TEXT):
        raw_tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch[TEXT]))
        is_word = pc.not_equal(raw_tokens.flatten(), "")
        words = raw_tokens.flatten().filter(is_word).dictionary_encode()
        n_words = np.bincount(
            raw_tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(batch),
        )
        keys = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        tokens = np.insert(words.indices.to_numpy() + 1, np.cumsum(n_words), 0)
        lengths = n_words + 1
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        block = {
            "doc_ids": batch[ID].to_numpy(),
            "trains": is_train,
            "lengths": lengths,
            "words": np.append(_END, keys).tobytes(),
            "tokens": pack(tokens),
            "n_tokens": lengths.sum(),
            "train_tokens": lengths[is_train].sum(),
            "train_docs": is_train.sum(),
        }
        yield pa.RecordBatch.from_pylist([block])


def _lag_tokens(values: np.ndarray, block: dict, fill_value: int) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a document."""
    lagged = np.roll(values, 1)
    lagged[lengths_to_offsets(block["lengths"])[:-1]] = fill_value
    return lagged


def _ngram_keys(block: dict, order: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n from 1 to ``order``."""
    keys = word_keys = np.frombuffer(block["words"], np.uint64)[unpack(block["tokens"])]
    yield keys
    for _ in range(1, order):
        keys = splitmix64(_lag_tokens(keys, block, _START)) + word_keys
        yield keys


def _count_training_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    *_, keys = _ngram_keys(block, order)
    return tally_of(keys, np.repeat(block["trains"], block["lengths"]))


def _get_ngram_counts(
    block: dict, order: int, totals: _TrainingStats, deleted: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's n-gram and context counts per order, excluding its own document if ``deleted``."""
    lengths = np.array(block["lengths"])
    context_counts = np.repeat(totals.tokens - deleted * lengths, lengths)
    for n, keys in enumerate(_ngram_keys(block, order), 1):
        sorted_keys, sort_indices = sort_hashes(keys)
        is_first = run_start_mask(sorted_keys)
        counts = unpack_totals(block[f"totals_{n}"])[np.cumsum(is_first) - 1]
        if deleted:
            doc_ngram_ids = np.cumsum(
                is_first
                | run_start_mask(
                    np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
                        sort_indices
                    ]
                )
            )
            counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        counts = restore_order(counts, sort_indices)
        yield counts, context_counts
        context_counts = _lag_tokens(counts, block, totals.docs - deleted)


def _estimate_probabilities(
    counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return counts / np.maximum(context_counts, 1)


def _context_count_level(context_counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context_counts)[1], 2**_LEVEL_BITS - 1)


def _usable_order_mask(buckets: np.ndarray, order: int) -> np.ndarray:
    """Return a per-bucket mask of usable components: uniform, unigram and each higher order whose context was seen."""
    levels = (
        buckets[:, None] >> _LEVEL_BITS * np.arange(order - 1)[::-1]
        & 2**_LEVEL_BITS - 1
    )
    return np.hstack([np.ones((len(buckets), 2), bool), levels > 0])


def _count_held_out_tokens(
    batches: Batches, order: int, totals: _TrainingStats
) -> Iterator[pa.RecordBatch]:
    """Count training tokens by bucket and by their quantized leave-one-out probability estimates."""
    for block in iter_rows(batches):
        is_train = np.repeat(block["trains"], block["lengths"])
        buckets, quantized = np.zeros((2, is_train.sum()), np.int64)
        for order_idx, (counts, context_counts) in enumerate(
            _get_ngram_counts(block, order, totals, deleted=True)
        ):
            probs = _estimate_probabilities(counts, context_counts)[is_train]
            neg_log_probs = -np.log2(np.where(probs > 0, probs, 1))
            quantized = quantized << _GRADE_BITS | (probs > 0) + np.rint(
                neg_log_probs * _GRADES_PER_DOUBLING
            ).astype(np.int64)
            if order_idx:
                buckets = buckets << _LEVEL_BITS | _context_count_level(
                    context_counts[is_train]
                )
        cells, n_tokens = np.unique(
            buckets << order * _GRADE_BITS | quantized, return_counts=True
        )
        yield pa.record_batch({"cell": cells, "n_tokens": n_tokens})


def fit_em_weights(
    estimates: np.ndarray, n_tokens: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, weighting each row by ``n_tokens``.

    Every usable column gets a pseudocount of one, so its weight never reaches zero in a sparse bucket.
    """
    weights = usable_mask / usable_mask.sum()
    while True:
        expected_counts = (
            weights * (estimates.T @ (n_tokens / (estimates @ weights))) + usable_mask
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            return weights


def _fit_bucket_weights(
    cells: pa.Table, order: int, totals: _TrainingStats
) -> pa.Table:
    cells = cells.sort_by("cell")
    quantized = (
        cells["cell"].to_numpy()[:, None] >> _GRADE_BITS * np.arange(order)[::-1]
        & 2**_GRADE_BITS - 1
    )
    estimates = np.where(
        quantized > 0, 2.0 ** ((1 - quantized) / _GRADES_PER_DOUBLING), 0
    )
    estimates = np.insert(estimates, 0, 1 / (totals.vocabulary + 1), axis=1)
    bucket = cells["bucket"].to_numpy()[:1]
    weights = fit_em_weights(
        estimates, cells["n_tokens"].to_numpy(), _usable_order_mask(bucket, order)[0]
    )
    return pa.table({"bucket": bucket, "weights": [weights]})


def _fit_mixture_weights(
    blocks: DataFrame, order: int, totals: _TrainingStats
) -> np.ndarray:
    """Return one row of weights per possible bucket. Without held-out tokens, usable components are weighted equally."""
    usable_mask = _usable_order_mask(np.arange(2 ** (_LEVEL_BITS * (order - 1))), order)
    usable_mask[:, 1] = totals.tokens > 0
    weights = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    fitted = (
        blocks.mapInArrow(
            partial(_count_held_out_tokens, order=order, totals=totals),
            "cell long, n_tokens long",
        )
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("bucket", shiftright("cell", order * _GRADE_BITS))
        .groupBy("bucket")
        .applyInArrow(
            lambda cells: _fit_bucket_weights(cells, order, totals),
            "bucket long, weights array<double>",
        )
    )
    for bucket, bucket_weights in reliable_checkpoint(fitted).collect():
        weights[bucket] = bucket_weights
    return weights


def _score_blocks(
    batches: Batches, order: int, totals: _TrainingStats, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        doc_starts = lengths_to_offsets(block["lengths"])[:-1]
        counts_by_order = list(_get_ngram_counts(block, order, totals, deleted=False))
        word_counts = counts_by_order[0][0]
        buckets = np.zeros(len(word_counts), np.int64)
        for _, context_counts in counts_by_order[1:]:
            buckets = buckets << _LEVEL_BITS | _context_count_level(context_counts)
        interpolated_probs = weights[buckets, 0] / (totals.vocabulary + 1)
        for n, (counts, context_counts) in enumerate(counts_by_order, 1):
            interpolated_probs += weights[buckets, n] * _estimate_probabilities(
                counts, context_counts
            )
        baseline_probs = (word_counts + BASE_SMOOTHING) / (
            totals.tokens + BASE_SMOOTHING * (totals.vocabulary + 1)
        )
        yield pa.record_batch(
            {
                ID: block["doc_ids"],
                "held_out": np.logical_not(block["trains"]),
                "n_tokens": block["lengths"],
                "n_known": np.add.reduceat(word_counts > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(doc_starts), totals.tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
            }
        )


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train a model on the documents for which ``held_out`` is not true, then score every document.

    Tokens are the words, ASCII-lowercased, plus one end-of-text token. Returns per document: ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability),
    ``base_score`` (under an additively smoothed unigram model) and ``perplexity``. The model has seen the
    training documents, so only compare scores within the held-out set or within the training set.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Rows with a null
    id are dropped and the rest are deduplicated by id; identical texts with different ids all count. With no
    training documents every score is 0, and an empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    is_train = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    blocks = assign_block_ids(
        select_unique_texts(docs)
        .withColumn("trains", is_train)
        .mapInArrow(_tokenize_to_blocks, _BLOCK_SCHEMA)
    )
    sum_exprs = (
        zeroifnull(F.sum(name)) for name in ("n_tokens", "train_tokens", "train_docs")
    )
    n_tokens, train_tokens, train_docs = blocks.agg(*sum_exprs).first()

    counts = [
        compute_corpus_counts(
            blocks, partial(_count_training_ngrams, order=n), n_tokens
        )
        for n in range(1, order + 1)
    ]
    for n, (responses, _) in enumerate(counts, 1):
        blocks = blocks.join(
            responses.withColumnRenamed("totals", f"totals_{n}").hint("merge"), "block"
        )

    totals = _TrainingStats(train_tokens, train_docs, counts[0].n_distinct.first()[0])
    weights = _fit_mixture_weights(blocks, order, totals)
    scores = blocks.mapInArrow(
        partial(_score_blocks, order=order, totals=totals, weights=weights),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
