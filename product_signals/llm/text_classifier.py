"""Score document quality from the text alone, using logistic regression on language-agnostic surface signals."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, starmap
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.llm.documents import select_texts, sample_training_rows
from product_signals.llm.workers import to_code_points, map_texts

MAX_TRAINING_ROWS = 20_000
RIDGE_PENALTY = 1.0

SIGNAL_NAMES = (
    "capitals among letters",
    "digits among characters",
    "symbols among characters",
    "marks that follow a mark",
    "words that start with a mark or symbol",
    "punctuation per word",
    "words that repeat the word before",
    "repeated word pairs",
    "most frequent word",
    "repeated lines",
    "log word length",
    "log word count",
)

_SPACE, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_KIND_BY_CATEGORY = {
    "Lu": _CAPITAL,
    "Nd": _DIGIT,
    **dict.fromkeys(("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _SMALL),
}
# Punctuation found in ordinary prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = """.,;:!?¡¿'"()-–—‘’“”„«»…。、，"""
# Smoothing term added to each ratio's denominator so that very short texts do not produce extreme values.
_PADDING = 3


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """Weights for the signals and their squares, plus the prior log-odds of high quality in the training set."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log-odds that each text is high quality, or null for a text without words."""
        return pa.array(
            _build_feature_matrix(texts) @ self.weights + self.intercept,
            from_pandas=True,
        )


def train_text_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Train on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    ``max_rows`` also caps the labels broadcast and the feature rows collected. Other labels and texts without words
    are skipped. Unless both classes are present, the classifier predicts a constant (even odds if there are no labels).
    """
    sampled_labels = sample_training_rows(
        labels.where("quality IN (0, 1)").select("doc_id", "quality"), max_rows
    )
    labelled_df = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    features_df = map_texts(
        labelled_df,
        lambda texts: [list(_build_feature_matrix(texts))],
        "features array<double>",
    )
    valid_df = features_df.where("NOT isnan(features[0])")
    training_rows = (
        valid_df.orderBy(F.xxhash64("doc_id"), "features", "quality")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        training_rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * len(SIGNAL_NAMES))
    )
    return _fit_logistic_regression(
        features, training_rows["quality"].to_numpy().astype(float)
    )


def extract_signals(text: str) -> list[float]:
    """Return the signal values in ``SIGNAL_NAMES`` order. All are NaN for a text without words."""
    words = text.split()
    if not words:
        return [math.nan] * len(SIGNAL_NAMES)
    kinds = _build_character_kind_table()[to_code_points(text)]
    n_spaces, n_lower, n_upper, n_digits, n_punctuation, n_symbols = np.bincount(
        kinds, minlength=6
    ).tolist()
    is_punct_or_symbol = kinds >= _PUNCTUATION
    n_non_space = len(text) - n_spaces
    lines = [line for line in text.splitlines() if line]
    ratios = (
        (n_upper, n_lower + n_upper),
        (n_digits, n_non_space),
        (n_symbols, n_non_space),
        (
            np.count_nonzero(is_punct_or_symbol[1:] & is_punct_or_symbol[:-1]),
            n_non_space,
        ),
        (np.count_nonzero(is_punct_or_symbol[1:] & (kinds[:-1] == _SPACE)), len(words)),
        (min(n_punctuation, len(words)), len(words)),
        (sum(starmap(eq, pairwise(words))), len(words)),
        (len(words) - 1 - len(set(pairwise(words))), len(words)),
        (max(Counter(words).values()) - 1, len(words)),
        (len(lines) - len(set(lines)), len(lines)),
    )
    length_stats = n_non_space / len(words), len(words)
    return [
        *(count / (total + _PADDING) for count, total in ratios),
        *map(math.log, length_stats),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    signals = np.array([extract_signals(text.as_py()) for text in texts]).reshape(
        -1, len(SIGNAL_NAMES)
    )
    # Quadratic terms let the model tolerate small values of a low-quality signal while penalizing large ones.
    return np.hstack([signals, signals**2])


@cache
def _build_character_kind_table() -> np.ndarray:
    def classify_character(character: str) -> int:
        return (
            _SPACE
            if character.isspace()
            else _KIND_BY_CATEGORY.get(unicodedata.category(character), _SYMBOL)
        )

    kinds = np.fromiter(
        map(classify_character, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    kinds[to_code_points(_PROSE_PUNCTUATION)] = _PUNCTUATION
    return kinds


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> TextClassifier:
    """Fit ridge logistic regression on standardized features using Newton's method with step halving."""
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if labels.all() or not labels.any():
        return TextClassifier(np.zeros(features.shape[1]), prior, prior)
    # Floor the scale so a feature that is nearly constant in training cannot dominate on rows where it does vary.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (inputs @ candidate)).sum()
            + RIDGE_PENALTY * candidate @ candidate / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    return TextClassifier(coefficients, float(weights[-1] - coefficients @ mean), prior)
