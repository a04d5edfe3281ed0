"""Text quality classifier: a support vector machine over naive Bayes log-count ratios (Wang and Manning, 2012).

Features are binary indicators of hashed token and token-shape n-grams. Shapes capture all-caps text, symbol runs
and repeated tokens, even for unseen words. Spark counts the n-grams per class over all labelled texts. Each
indicator is scaled by its log-count ratio, and a hinge-loss model is fitted to a bounded sample by dual
coordinate descent (Hsieh et al., 2008). Platt scaling, fitted on out-of-fold margins, converts margins to scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length, xxhash64

from civicdesk.llm.frames import text_or_empty
from civicdesk.llm.tokens import (
    byte_table,
    distinct,
    map_texts,
    combine_hashes,
    text_slices,
    tokenize,
)
from civicdesk.sources.scratch import materialize

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
ACCEPT_THRESHOLD = 0.3

_BYTE_CLASSES = byte_table(
    {rb"[A-Za-z0-9\x80-\xff]": 1, rb"[!-/:-@\[-`{-~]": 2, rb"\n": 3}
)
_LETTER_SHAPES = byte_table(
    {rb"[a-z]": 1, rb"[A-Z]": 2, rb"[0-9]": 4, rb"[A-Za-z0-9\x80-\xff]": 8}
)
_LONGEST_TOKEN_GRAM, _LONGEST_SHAPE_GRAM = 2, 4
_FOLDS = 4


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights, with scores calibrated as ``sigmoid(slope * margin + intercept)``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    tokens = tokenize(texts, _BYTE_CLASSES)
    token_hashes = tokens.hashes()
    char_flags = tokens.fold(np.bitwise_or, _LETTER_SHAPES.take(tokens.data))
    is_repeat = (token_hashes == tokens.neighbours(token_hashes, -1)) | (
        token_hashes == tokens.neighbours(token_hashes, -2)
    )
    shapes = np.where(
        char_flags > 0, combine_hashes(char_flags, is_repeat), token_hashes
    )
    key_prefixes = tokens.owners() << FEATURE_BITS
    keys = []
    for unigrams, max_n in (
        (token_hashes, _LONGEST_TOKEN_GRAM),
        (combine_hashes(shapes, 0), _LONGEST_SHAPE_GRAM),
    ):
        ngrams = unigrams
        for n in range(max_n):
            ngrams = (
                combine_hashes(ngrams, tokens.neighbours(unigrams, n)) if n else ngrams
            )
            keys.append(key_prefixes | (ngrams >> 64 - FEATURE_BITS).astype(np.int64))
    keys = distinct(np.concatenate(keys))
    return keys >> FEATURE_BITS, keys & (N_FEATURES - 1)


def class_counts(labelled_df: DataFrame) -> np.ndarray:
    """Return each feature's document frequency for labels 0 and 1, given ``text, label`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_FEATURES), np.int64)
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                text_indices, features = ngram_indicators(batch["text"][text_slice])
                np.add.at(
                    counts.reshape(-1),
                    batch["label"][text_slice].to_numpy()[text_indices] * N_FEATURES
                    + features,
                    1,
                )
        seen_features = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "feature": seen_features,
                "bad": counts[0, seen_features],
                "good": counts[1, seen_features],
            }
        )

    partition_counts_df = labelled_df.mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    totals = (
        partition_counts_df.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, N_FEATURES), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    return counts


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return good-to-bad log-count ratios. Pseudo-counts scale with class size, so unseen features are neutral."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + smoothing / totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse ``features, values`` rows and return its weights and bias.

    Minimizes ``(|w|^2 + b^2) / 2 + cost * sum(hinge)``. Each step solves exactly for one row's dual variable.
    Stops when no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    signs = signs.tolist()
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := signs[i] * (new_dual - duals[i]):
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
    return weights, bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Steps use a Hessian bound, so the logistic loss never increases."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    inv_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    coefficients = np.zeros(2)
    for _ in range(300):
        coefficients -= inv_hessian_bound @ (
            inputs.T @ (_sigmoid(inputs @ coefficients) - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _normalize_features(
    features: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale a text's indicators by ``ratios`` and L2-normalize them so long texts do not outweigh short ones."""
    values = ratios.take(features)
    return features, (values / (np.linalg.norm(values) or 1)).astype(np.float32)


def _sample_training_rows(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``draw, label, features`` for the distinct rows with the smallest hashes, up to the row and byte limits."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "label"))
    # Cap the size estimate, because a text of any length has at most N_FEATURES features.
    sizes_df = hashed_df.select(
        "draw", least(octet_length("text"), lit(N_FEATURES)).alias("size")
    )
    candidates = sizes_df.distinct().orderBy("draw").limit(max_rows).toArrow()
    sample_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]

    def extract_features(texts: pa.Array) -> pa.Array:
        text_indices, features = ngram_indicators(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            features.astype(np.int32),
        )

    sample_df = hashed_df.filter(
        col("draw") <= max(sample_hashes.tolist(), default=None)
    ).distinct()
    return sample_df.select(
        "draw",
        "label",
        map_texts(extract_features, "array<int>", col("text")).alias("features"),
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray, cost: float, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Fit and calibrate the classifier on the sample, yielding one row with the ``QualityModel`` fields."""
    sample = [row for batch in batches for row in zip(*batch.columns, strict=True)]
    sample.sort(key=lambda row: row[0].as_py())
    labels = np.array([label.as_py() for _, label, _ in sample], np.int64)
    text_features = [features.values.to_numpy() for _, _, features in sample]

    def fit_excluding(
        holdout_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        train_counts = counts.copy()
        for i in holdout_indices:
            train_counts[labels[i], text_features[i]] -= 1
        ratios = log_count_ratios(train_counts, smoothing)
        train_indices = np.setdiff1d(np.arange(len(text_features)), holdout_indices)
        rows = [_normalize_features(text_features[i], ratios) for i in train_indices]
        return ratios, *dual_coordinate_descent(
            rows, 2 * labels[train_indices] - 1, cost
        )

    margins = np.zeros(len(text_features))
    indices_by_label = np.argsort(labels, kind="stable")
    for fold in range(_FOLDS):
        ratios, weights, bias = fit_excluding(indices_by_label[fold::_FOLDS])
        for i in indices_by_label[fold::_FOLDS]:
            margins[i] = (
                weights.take(text_features[i])
                @ _normalize_features(text_features[i], ratios)[1]
                + bias
            )
    fields = *fit_excluding(indices_by_label[:0]), *_calibrate(margins, labels)
    yield pa.record_batch([[field] for field in fields], list(QualityModel._fields))


def fit_quality_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    max_sample_rows: int = 8_000,
    max_sample_bytes: int = 32 << 20,
    cost: float = 1.0,
    smoothing: float = 20.0,
) -> QualityModel:
    """Fit a binary classifier on texts labelled 1 (good) or 0 (bad). Only the text and label columns are read.

    Ratios are computed from all rows. Weights are fitted on a deterministic, deduplicated sample of full texts,
    limited by ``max_sample_rows`` and ``max_sample_bytes``. Null texts are treated as empty, and rows
    with any other label, including null, are ignored. With one class, every text scores near that class;
    with no rows, every text scores 0.5.
    """
    labelled_df = labelled_df.select(
        text_or_empty(text_column).alias("text"),
        col(label_column).cast("long").alias("label"),
    )
    # Materialize because these rows are read three times and usually come from a join with the whole corpus.
    labelled_df = materialize(labelled_df.filter(col("label").isin(0, 1)))
    fit = partial(
        _fit_sample, counts=class_counts(labelled_df), cost=cost, smoothing=smoothing
    )
    schema = "ratios array<double>, weights array<double>, bias double, slope double, intercept double"
    # Coordinate descent is sequential, so a single task runs it on the bounded sample and returns only the model.
    model_table = (
        _sample_training_rows(labelled_df, max_sample_rows, max_sample_bytes)
        .repartition(1)
        .mapInArrow(fit, schema)
        .toArrow()
    )
    if not model_table.num_rows:
        # Spark launches no task for an empty sample, so fit on the driver.
        model_table = pa.Table.from_batches(fit(iter(())))
    return QualityModel(*(column.to_numpy()[0] for column in model_table.columns))


def quality_score(model: QualityModel, text_column: str = "text") -> Column:
    """Return the probability that the full text is good. Null and empty texts are scored from the bias alone."""

    def score_texts(texts: pa.Array) -> pa.Array:
        text_indices, features = ngram_indicators(texts)
        values = model.ratios.take(features)
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        dot_products = np.bincount(
            text_indices, values * model.weights.take(features), len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + model.bias
        return pa.array(_sigmoid(model.slope * margins + model.intercept))

    return map_texts(score_texts, "double", text_or_empty(text_column))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, with all columns. Duplicate rows get the same decision."""
    return docs.filter(quality_score(model, text_column) >= min_score)
