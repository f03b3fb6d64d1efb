"""NBSVM text classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012).

The binary features of a text are its hashed unigrams, bigrams and repeated n-grams. Each is scaled by its
log-count ratio between the two classes, computed in Spark over all labelled texts. A linear hinge-loss model
is then fitted on a bounded sample by dual coordinate descent (Hsieh et al., 2008) and calibrated by Platt
scaling (Platt, 1999) on its cross-validated margins. The model has a fixed size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from basketlens.functions.numbers import hash_bucket
from basketlens.llm.arrays import (
    CACHE_BATCH_BYTES,
    Batches,
    to_flat_bytes,
    pack,
    rebatch,
    run_start_mask,
    splitmix64,
    unpack,
)
from basketlens.llm.corpus import ID, TEXT, join_by_id, texts, sanitize_text

_log = logging.getLogger(__name__)

# Limits on the row count and total text size of the SVM training sample.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 * 2**20

FEATURE_BITS = 20
_FEATURES = 2**FEATURE_BITS
_MAX_REPEAT_LENGTH = 32
_NUM_FOLDS = 3
_COUNT_PARTITIONS = 96
_TOLERANCE, _MAX_EPOCHS = 0.1, 1000

# A token is a run of bytes of one class: alphanumeric (including all non-ASCII bytes) or other visible characters.
_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)


def _hash_tokens(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index and a hash of its length and its first and last eight bytes."""
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = windows[starts] << excess_bits
    suffixes = windows[starts + np.maximum(lengths - 8, 0)] << excess_bits
    row_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return row_indices, splitmix64(
        splitmix64(prefixes + lengths.astype(np.uint64)) + suffixes
    )


def _hash_repeated_ngrams(
    row_indices: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams that only repeat one or two tokens by length alone, so the feature generalises to unseen words."""
    repeats = np.flatnonzero(
        (tokens[2:] == tokens[:-2]) & (row_indices[2:] == row_indices[:-2])
    )
    starts = np.maximum.accumulate(
        repeats * run_start_mask(repeats - np.arange(len(repeats)))
    )
    return row_indices[repeats], splitmix64(
        np.minimum(repeats - starts + 3, _MAX_REPEAT_LENGTH).astype(np.uint64)
    )


def extract_features(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs of the strings, sorted, as two parallel arrays."""
    row_indices, tokens = _hash_tokens(*to_flat_bytes(strings))
    same_row, (repeat_rows, repeat_hashes) = row_indices[:-1] == row_indices[
        1:
    ], _hash_repeated_ngrams(row_indices, tokens)
    hashes = np.concatenate(
        [
            tokens,
            splitmix64(tokens[:-1] * np.uint64(3) + tokens[1:])[same_row],
            repeat_hashes,
        ]
    )
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    packed_keys = (
        np.concatenate([row_indices, row_indices[1:][same_row], repeat_rows])
        << FEATURE_BITS
        | features
    )
    packed_keys.sort()
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return packed_keys >> FEATURE_BITS, packed_keys & _FEATURES - 1


@dataclass(frozen=True)
class Classifier:
    """A trained NBSVM model. Scaled feature vectors are L2-normalised so that long texts do not dominate."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(
        self, row_indices: np.ndarray, features: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return each text's signed margin from the decision boundary, given the output of ``extract_features``."""
        values = self.ratios.take(features)
        dot_products = np.bincount(
            row_indices, values * self.weights.take(features), n_texts
        )
        return (
            dot_products
            / np.maximum(
                np.sqrt(np.bincount(row_indices, values * values, n_texts)), 1e-12
            )
            + self.bias
        )

    def probability(self, text: Column) -> Column:
        """Return the probability that a non-null text has label 1."""

        def score_batch(strings: pa.Array) -> pa.Array:
            batches = rebatch(
                [pa.record_batch({TEXT: strings})], CACHE_BATCH_BYTES, TEXT
            )
            margins = np.concatenate(
                [
                    self.margins(*extract_features(batch[TEXT]), len(batch))
                    for batch in batches
                ]
            )
            return pa.array(_sigmoid(self.slope * margins + self.intercept))

        return arrow_udf(score_batch, "double")(text)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Count texts by fold, label and feature, pre-aggregating in each partition and then merging by slice."""
    shape = (_NUM_FOLDS, 2, _FEATURES)
    schema = "slice long, counts binary"

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(np.prod(shape), np.int32)
        for batch in rebatch(batches, CACHE_BATCH_BYTES, TEXT):
            row_indices, features = extract_features(batch[TEXT])
            classes = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            np.add.at(counts, classes[row_indices] * _FEATURES + features, np.int32(1))
        if counts.any():
            slices = [pack(part) for part in np.split(counts, _COUNT_PARTITIONS)]
            yield pa.record_batch(
                {"slice": np.arange(_COUNT_PARTITIONS), "counts": slices}
            )

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counts in zip(*batch.to_pydict().values()):
                sums[slice_id] = sums.get(slice_id, 0) + unpack(counts)
        if sums:
            yield pa.record_batch(
                {"slice": list(sums), "counts": list(map(pack, sums.values()))}
            )

    totals = np.zeros(shape, np.int64)
    for slice_id, counts in (
        examples.mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals.reshape(_COUNT_PARTITIONS, -1)[slice_id] = unpack(counts)
    return totals


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of 0.
    """
    sizes = (counts.sum(axis=1) + 1).tolist()
    negative, positive = (
        class_counts.astype(np.float32) / size + 2 / sum(sizes)
        for class_counts, size in zip(counts, sizes)
    )
    return np.log(positive / negative)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each row is a sparse vector, given as distinct feature indices and their values.
    """
    weights = np.zeros(_FEATURES)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    signs = signs.tolist()
    rng = np.random.default_rng(42)
    all_indices = list(range(len(rows)))
    active = all_indices
    for _ in range(_MAX_EPOCHS):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            row_weights = weights.take(features)
            gradient = signs[i] * (float(row_weights @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * signs[i]:
                weights.put(features, row_weights + step * values)
                duals[i], bias, max_violation = (
                    dual,
                    bias + step,
                    max(max_violation, abs(gradient)),
                )
                updated.append(i)
        if max_violation < tolerance and len(active) == len(rows):
            return weights, bias
        # Shrinking: skip rows whose dual variable stays at a bound until the active set converges.
        active = updated if max_violation >= tolerance else all_indices
    _log.warning(
        "coordinate descent has not converged in %d epochs; a lower cost would help",
        _MAX_EPOCHS,
    )
    return weights, bias


def _compute_fold_ratios(examples: DataFrame) -> list[np.ndarray]:
    """Return the log-count ratios with each fold held out in turn, followed by the ratios over all examples."""
    fold_counts = _count_features_by_class(examples)
    counts = fold_counts.sum(axis=0)
    return [log_count_ratios(counts - held_out) for held_out in (*fold_counts, 0)]


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios.take(features)
    return values / max(np.linalg.norm(values), 1e-12)


def _fit_svm(
    rows: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> Classifier:
    weights, bias = dual_coordinate_descent(
        [(row, _scale_features(row, ratios)) for row in rows], 2 * labels - 1, cost
    )
    return Classifier(ratios, weights.astype(np.float32), bias)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps, regularised towards slope 1 and intercept 0 for small samples."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([1.0, 0.0])
    params = prior
    for _ in range(200):
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + 0.1 * (params - prior)
        )
        params = params - step / max(np.linalg.norm(step), 1)
    return float(params[0]), float(params[1])


def _sample_examples(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> list[np.ndarray]:
    """Collect the features, labels and folds of distinct examples in hash order, up to the row and byte limits."""
    examples = examples.withColumn("ticket", xxhash64("label", TEXT)).filter(
        octet_length(TEXT) <= max_bytes
    )
    sizes = (
        examples.select("ticket", octet_length(TEXT).alias("size"))
        .distinct()
        .orderBy("ticket")
        .limit(max_rows)
    )
    hashes, sizes = (column.to_numpy() for column in sizes.toArrow().columns)
    max_hash = hashes[np.cumsum(sizes, dtype=np.int64) <= max_bytes].max(
        initial=np.iinfo(np.int64).min
    )

    def featurize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, CACHE_BATCH_BYTES, TEXT):
            row_indices, features = extract_features(batch[TEXT])
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield batch.select(["ticket", "label", "fold"]).append_column(
                "features", feature_lists
            )

    sampled_df = examples.filter(col("ticket") <= int(max_hash)).distinct()
    sample = sampled_df.mapInArrow(
        featurize_partition, "ticket long, label int, fold int, features array<int>"
    ).toArrow()
    # Each row is a zero-copy view of the collected Arrow data.
    rows = np.fromiter(
        (row.values.to_numpy() for row in sample["features"]), object, len(sample)
    )
    order = np.argsort(sample["ticket"].to_numpy())
    return [
        column[order]
        for column in (rows, sample["label"].to_numpy(), sample["fold"].to_numpy())
    ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Classifier:
    """Train a classifier to predict the 0/1 column ``label_col`` of ``labels`` from document text, joined by id.

    Log-count ratios are computed over all labelled texts. The SVM is fitted on a random sample of distinct
    examples. ``sample_rows`` and ``sample_bytes`` limit this sample, which is collected to the driver.

    Null ids and labels other than 0 or 1 are ignored, and an id with both labels counts as 0. Null text is
    treated as empty. With only one class, every text is predicted as that class; with no examples, every
    text scores 0.5. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy(ID)
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    # Assign folds by text hash so that duplicates cannot leak between training and validation folds.
    examples = join_by_id(texts(docs), valid_labels).select(
        TEXT, "label", hash_bucket(_NUM_FOLDS, TEXT).alias("fold")
    )
    *fold_ratios, ratios = _compute_fold_ratios(examples)
    rows, targets, folds = _sample_examples(examples, sample_rows, sample_bytes)

    margins = np.zeros(len(rows))
    for fold, train_ratios in enumerate(fold_ratios):
        held_out = folds == fold
        model = _fit_svm(rows[~held_out], targets[~held_out], train_ratios, cost)
        margins[held_out] = [
            model.weights.take(row) @ _scale_features(row, train_ratios) + model.bias
            for row in rows[held_out]
        ]
    slope, intercept = _fit_sigmoid(margins, targets)
    model = _fit_svm(rows, targets, ratios, cost)
    # With very few examples the folds can disagree. Skip calibration if it would invert the ranking.
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, regardless of id: the probability that its full text has label 1.

    Null or empty text is scored as having no features, and identical texts get the same score. Empty input
    returns no rows. Other columns are ignored.
    """
    return texts(docs).select(ID, model.probability(col(TEXT)).alias("score"))


def drop_low_quality(docs: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.probability(sanitize_text()) >= threshold)
