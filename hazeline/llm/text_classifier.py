"""Document classification using logistic regression on language-independent text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    to_matrix,
    find_runs,
    iter_text_slices,
    hash_words,
)

_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_BYTE_CLASSES = np.array(
    [
        [
            chr(byte) in chars
            for chars in (
                string.ascii_uppercase,
                string.digits,
                _PUNCTUATION,
                _SYMBOLS,
                "\n",
            )
        ]
        for byte in range(256)
    ],
    float,
)
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.5, 0.9, 0.97, 0.99, 1)
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


def _count_repetitions(
    rows: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's hash repeats, in total and for its most frequent hash. First occurrences are excluded."""
    sorted_keys = np.sort(rows.view(np.uint64) << 48 | hashes >> 16)
    starts, counts = find_runs(sorted_keys)
    text_indices = (sorted_keys[starts] >> 48).view(np.int64)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    return np.bincount(text_indices, counts - 1, num_texts), max_repeats


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, boundaries = flatten_bytes(texts)
    sizes = np.diff(boundaries)
    class_counts = (
        np.array(
            [
                np.bincount(text, minlength=256)
                for text in np.split(data, boundaries[1:-1])
            ]
        )
        @ _BYTE_CLASSES
    )
    rows, hashes = hash_words(texts)
    word_counts = np.bincount(rows, minlength=len(texts))
    bigram_ends = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    adjacent_repeats = np.bincount(
        rows[bigram_ends], hashes[bigram_ends] == hashes[bigram_ends - 1], len(texts)
    )
    repeats = [
        adjacent_repeats,
        *_count_repetitions(rows, hashes, len(texts)),
        *_count_repetitions(
            rows[bigram_ends],
            hashes[bigram_ends - 1] * GOLDEN_RATIO_64 + hashes[bigram_ends],
            len(texts),
        ),
    ]
    per_word = np.column_stack([sizes, *repeats]) / np.maximum(word_counts, 1)[:, None]
    return np.column_stack(
        [np.log1p(word_counts), per_word, class_counts / np.maximum(sizes, 1)[:, None]]
    )


def text_statistics(text: Column) -> Column:
    """Compute features for text length, word length, word and bigram repetition, and character class ratios.

    Null text is treated as empty, and all its features are zero.
    """

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_compute_statistics(chunk) for _, chunk in iter_text_slices(texts)],
            dtype=np.float32,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )

    return statistics(text.cast("binary"))


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into one ramp per knot interval, so that its slope can change at each knot."""
    widths = np.diff(knots, axis=0)
    ramps = (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return np.column_stack(
        [np.ones(len(features)), ramps.clip(0, 1).reshape(len(features), -1) - 0.5]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on a piecewise linear basis of :func:`text_statistics`. Untrained if it has no weights."""

    knots: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit labels from 0 (bad) to 1 (good) by Newton's method. Return an untrained model unless they vary."""
        if len(np.unique(labels)) < 2:
            return cls()
        knots = np.quantile(features.astype(float), _KNOT_QUANTILES, axis=0)
        inputs = _piecewise_linear_basis(features, knots)

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + _RIDGE_PENALTY / 2 * weights @ weights
            )

        weights = np.zeros(inputs.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
            hessian = (
                inputs.T * (probs * (1 - probs))
            ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, inputs.T @ (labels - probs) - _RIDGE_PENALTY * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        # Subtract the training set's log-odds to get a log-likelihood ratio that works with any prior.
        weights[0] -= np.log(labels.sum() / (1 - labels).sum())
        return cls(knots, weights)

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of good to bad text, or zero if the model is untrained."""
        if self.weights is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def log_ratio(rows: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(to_matrix(rows), self.knots) @ self.weights
            )

        return log_ratio(features)
