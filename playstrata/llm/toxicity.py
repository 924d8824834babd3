"""A toxicity classifier using FTRL-Proximal logistic regression (McMahan et al., 2013).

Features are hashed word unigrams, bigrams and skip-grams. Per-feature learning rates let the model
learn a rare insult from few examples, and L1 regularization keeps nearly all weights at exactly
zero, so the model is small enough to send to every task.

Word stems are also used as features. In languages with inflection or compounding, each form of an
insult is too rare to learn on its own, and many never appear in the training data.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from playstrata.llm.arrays import concat_bytes, mix64, iter_chunks, sigmoid
from playstrata.llm.columns import map_texts
from playstrata.llm.training import TrainingExamples, sample_labelled_examples
from playstrata.llm.words import (
    ALPHANUMERIC,
    ValueCounts,
    grams,
    split_words,
    hash_word_prefixes,
    count_hashes,
)

# Word offsets within an n-gram: unigrams, bigrams, and bigrams that skip one or two words.
GRAM_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))

# Stems are word prefixes of several byte lengths, which keeps stemming language-agnostic.
STEM_BYTES = (4, 5, 6, 7, 8)

_HASH_BITS = 32


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. Each weight's learning rate is ``alpha / (beta + gradient norm)``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 4


class ToxicityModel(NamedTuple):
    """A sparse linear model: n-gram hashes, their nonzero weights, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1. No shuffle is required.

        N-gram features are binary, so text length does not dilute an insult. A stem that repeats
        in the text has an additional weight. Case and punctuation are ignored. Null and empty
        texts are scored on the bias alone, and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, feature_indices = _lookup_vocabulary_indices(
                self.grams, _extract_ngrams(texts)
            )
            margins = np.bincount(
                text_indices, self.weights[feature_indices], len(texts)
            )
            return pa.array(sigmoid(margins + self.bias))

        return map_texts(text, score_batch, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 24 * 2**20,
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and their ``labels`` (doc_id, ``label`` 0 or 1).

    Training uses a sample of at most ``max_rows`` full texts and ``max_bytes``, which also bounds
    the model size; see :func:`sample_labelled_examples` for null and duplicate handling. Other
    columns are ignored. Training is deterministic. Without labelled rows, every text scores 0.5.
    """
    return _fit(
        sample_labelled_examples(docs, labels, label, max_rows, max_bytes), settings
    )


def _extract_ngrams(texts: pa.Array) -> ValueCounts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    data, offsets = concat_bytes(normalized)
    words = split_words(data, offsets, ALPHANUMERIC)
    features = [grams(words, shape) for shape in GRAM_SHAPES]
    for length in STEM_BYTES:
        stems = hash_word_prefixes(data, words, length)
        features += [stems, _hash_repeated_features(*stems)]
    return count_hashes(*map(np.concatenate, zip(*features)), _HASH_BITS)


def _hash_repeated_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive new hashes for features repeated in a text, as one stem match may be coincidental."""
    hash_counts = count_hashes(text_indices, hashes, _HASH_BITS)
    is_repeated = hash_counts.counts > 1
    return hash_counts.owners[is_repeated], mix64(hash_counts.values[is_repeated])


def _lookup_vocabulary_indices(
    vocabulary: np.ndarray, ngrams: ValueCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and vocabulary indices of each n-gram found in the sorted ``vocabulary``."""
    bucket_count = 1 << min((32 * len(vocabulary)).bit_length(), 24)
    is_occupied = np.zeros(bucket_count, bool)
    is_occupied[vocabulary & (bucket_count - 1)] = True
    candidates = np.flatnonzero(
        is_occupied[(ngrams.values & (bucket_count - 1)).view(np.int64)]
    )
    hashes = ngrams.values[candidates].astype(np.uint32)
    positions = np.searchsorted(vocabulary, hashes, "right") - 1
    in_vocabulary = vocabulary[positions] == hashes
    return ngrams.owners[candidates[in_vocabulary]], positions[in_vocabulary]


def _fit(examples: TrainingExamples, settings: FtrlConfig) -> ToxicityModel:
    vocabulary = _build_vocabulary(examples.texts)
    feature_rows: list[np.ndarray] = []
    for texts in iter_chunks(examples.texts):
        text_indices, feature_indices = _lookup_vocabulary_indices(
            vocabulary, _extract_ngrams(texts)
        )
        feature_rows += np.split(
            feature_indices.astype(np.int32),
            np.searchsorted(text_indices, range(len(texts))),
        )[1:]
    feature_values = _log_count_ratios(feature_rows, examples.labels, len(vocabulary))
    weights, bias = _train_ftrl(feature_rows, feature_values, examples.labels, settings)
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        vocabulary[nonzero_indices], (weights * feature_values)[nonzero_indices], bias
    )


def _build_vocabulary(texts: pa.Array) -> np.ndarray:
    """Return hashes of n-grams found in at least two texts. Rarer ones would only overfit."""
    hashes = np.concatenate(
        [
            _extract_ngrams(chunk).values.astype(np.uint32)
            for chunk in iter_chunks(texts)
        ]
    )
    hashes.sort()
    return np.unique(hashes[1:][hashes[1:] == hashes[:-1]])


def _log_count_ratios(
    feature_rows: list[np.ndarray], labels: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Compute Naive Bayes log-count ratios to use as feature values (Wang and Manning, 2012).

    With unscaled binary features, hundreds of harmless n-grams would outweigh a few predictive ones.
    """
    counts = np.zeros((2, vocabulary_size))
    for feature_indices, label in zip(feature_rows, labels, strict=True):
        counts[int(label), feature_indices] += 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    return np.log1p(counts[1] / prior) - np.log1p(counts[0] / (1 - prior))


def _train_ftrl(
    feature_rows: list[np.ndarray],
    feature_values: np.ndarray,
    labels: np.ndarray,
    settings: FtrlConfig,
) -> tuple[np.ndarray, float]:
    alpha, beta, l1, l2, epochs = settings

    def compute_weights(
        linear_terms: np.ndarray, gradient_norms: np.ndarray
    ) -> np.ndarray:
        return (linear_terms.clip(-l1, l1) - linear_terms) / (
            (beta + gradient_norms) / alpha + l2
        )

    linear_terms = np.zeros(len(feature_values))
    gradient_norms = np.zeros(len(feature_values))
    bias = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    bias_norm = 0.0
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for example_index in rng.permutation(len(feature_rows)):
            indices = feature_rows[example_index].astype(np.intp)
            linear = linear_terms[indices]
            norm = gradient_norms[indices]
            values = feature_values[indices]
            weights = compute_weights(linear, norm)
            error = sigmoid(weights @ values + bias) - labels[example_index]
            gradient = error * values
            gradient_norms[indices] = new_norm = np.sqrt(norm**2 + gradient**2)
            linear_terms[indices] = (
                linear + gradient - (new_norm - norm) / alpha * weights
            )
            # The bias is not regularized, so its FTRL update reduces to an AdaGrad step.
            bias_norm = np.hypot(bias_norm, error)
            bias -= error / (beta + bias_norm)
    return compute_weights(linear_terms, gradient_norms), float(bias)
