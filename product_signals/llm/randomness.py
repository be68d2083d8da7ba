"""Distinguish random strings from ordinary identifiers using a character-level Markov model of each.

Both models predict a character from the previous two. That trigram prediction is interpolated with a bigram and a
character-class prediction, so identifiers in an unseen language still score as ordinary based on their pattern of
vowels, capitals and separators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from product_signals.llm.documents import select_texts, sample_training_rows

MAX_TRAINING_DOCUMENTS = 500

# Characters used in keys and identifiers, by class. The space represents start padding and any unknown character.
CHARACTER_CLASSES = (
    " ",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    "0123456789",
    "_-/",
    "+",
)

# SQL expressions that format a phrase using common naming conventions.
_IDENTIFIER_STYLES = (
    "replace(phrase, ' ', '_')",
    "replace(phrase, ' ', '-')",
    "replace(phrase, ' ', '/')",
    "replace(phrase, ' ', '')",
    "upper(replace(phrase, ' ', '_'))",
    "upper(replace(phrase, ' ', ''))",
    "replace(initcap(phrase), ' ', '')",
    "concat(left(phrase, 1), substring(replace(initcap(phrase), ' ', ''), 2))",
    "concat(replace(initcap(phrase), ' ', ''), pmod(hash(phrase), 100))",
    "concat(replace(phrase, ' ', '_'), '_', pmod(hash(phrase), 3000))",
)
# SQL expressions that encode random bytes in common key formats.
_KEY_STYLES = (
    "lower(hex(left(noise, 16)))",
    "hex(left(noise, 16))",
    "base64(noise)",
    "translate(base64(noise), '+/', '-_')",
    "translate(base64(noise), '+/', '')",
    "upper(translate(base64(noise), '+/', '27'))",
    "lower(translate(base64(noise), '+/', '27'))",
)

_ALPHABET = "".join(CHARACTER_CLASSES).encode()
_BYTE_TO_SYMBOL = np.array([max(_ALPHABET.find(byte), 0) for byte in range(256)])
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHARACTER_CLASSES)), [len(members) for members in CHARACTER_CLASSES]
)
# Pseudocount, in characters, for the lower-order prediction that rare contexts back off to.
_SMOOTHING_WEIGHT = 50


@dataclass(frozen=True, eq=False)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) of each character, given the previous two."""

    log_ratios: np.ndarray

    def log_ratio(self, value: str) -> float:
        """Return the log-likelihood ratio of the whole value, in nats. It is positive if the value looks random."""
        symbols = _BYTE_TO_SYMBOL[np.frombuffer(b"  " + value.encode(), np.uint8)]
        return float(
            self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum(
                dtype=np.float64
            )
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on all rows of ``value`` and ``is_random``. Rows with a null or an empty value are skipped.

    Only character trigram counts are collected to the driver, so the alphabet size bounds the result. Unless both
    labels are present, every value gets a log ratio of 0.
    """
    padded_expr = (
        "binary(concat('  ', regexp_replace(value, '[^A-Za-z0-9+/_-]', ' '))) AS padded"
    )
    trigram_expr = "explode(transform(sequence(1, length(padded) - 2), at -> substring(padded, at, 3))) AS triple"
    trigram_counts = (
        samples.filter("is_random IS NOT NULL AND value != ''")
        .selectExpr("int(boolean(is_random)) AS kind", padded_expr)
        .selectExpr("kind", trigram_expr)
        .groupBy("kind", "triple")
        .count()
        .toArrow()
    )
    trigrams = _BYTE_TO_SYMBOL[
        np.frombuffer(b"".join(trigram_counts["triple"].to_pylist()), np.uint8)
    ].reshape(-1, 3)
    identifier_counts, random_counts = counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    counts[trigram_counts["kind"].to_numpy(), *trigrams.T] = trigram_counts[
        "count"
    ].to_numpy()
    if not identifier_counts.any() or not random_counts.any():
        return RandomnessModel(np.zeros(random_counts.shape, np.float32))
    return RandomnessModel(
        np.log(
            _estimate_transition_probs(random_counts)
            / _estimate_transition_probs(identifier_counts)
        ).astype(np.float32)
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples from at most ``max_documents`` documents, for use without manual labels.

    Each short phrase yields an ordinary identifier in a common naming style, and a random string derived from the
    phrase's SHA-256 in a common key format.
    """

    def pick_style_expr(styles: tuple[str, ...]) -> str:
        return (
            f"elt(1 + int(pmod(xxhash64(phrase), {len(styles)})), {', '.join(styles)})"
        )

    phrases = sample_training_rows(select_texts(docs), max_documents).selectExpr(
        "explode(regexp_extract_all(text, '(?<![A-Za-z])[A-Za-z]++(?: [A-Za-z]++){1,3}', 0)) AS phrase"
    )
    return phrases.selectExpr(
        "lower(phrase) AS phrase", "left(unhex(sha2(phrase, 256)), 24) AS noise"
    ).selectExpr(
        f"stack(2, {pick_style_expr(_IDENTIFIER_STYLES)}, false, {pick_style_expr(_KEY_STYLES)}, true) AS (value, is_random)"
    )


def _estimate_transition_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each character given the previous two."""
    bigram_counts = trigram_counts.sum(axis=0)
    membership = np.eye(len(CHARACTER_CLASSES))[_SYMBOL_TO_CLASS]
    class_transitions = _smooth_counts(
        membership.T @ bigram_counts @ membership, 1 / len(CHARACTER_CLASSES)
    )
    class_based_probs = (class_transitions / membership.sum(axis=0))[
        np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)
    ]
    bigram_probs = _smooth_counts(bigram_counts, class_based_probs)
    return (
        class_based_probs + bigram_probs + _smooth_counts(trigram_counts, bigram_probs)
    ) / 3


def _smooth_counts(counts: np.ndarray, backoff_probs: np.ndarray | float) -> np.ndarray:
    return (counts + _SMOOTHING_WEIGHT * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + _SMOOTHING_WEIGHT
    )
