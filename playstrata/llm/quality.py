"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated
attention network weights the passages, and their weighted mean is scored. A few low-quality
passages can therefore dominate a long text's score, whereas mean pooling would dilute them.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from playstrata.llm.arrays import (
    build_byte_class_table,
    classify_bytes,
    expand_group_indices,
    concat_bytes,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
    sigmoid,
)
from playstrata.llm.columns import map_texts
from playstrata.llm.training import TrainingExamples, sample_labelled_examples
from playstrata.llm.words import split_words, count_hashes

PASSAGE_WORDS = 64

# Byte classes whose bigrams capture a passage's writing style. Class 0 covers all other bytes.
_BYTE_CLASSES = build_byte_class_table(
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    bytes(range(128, 256)),
)
_NUM_BYTE_CLASSES = max(_BYTE_CLASSES) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_WORD_REPEATS = 8

_HIDDEN_UNITS = 32
_ATTENTION_UNITS = 16
_BATCH_DOCUMENTS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class PassageBags(NamedTuple):
    """One row of ``features`` per passage, and the number of passages in each text."""

    features: np.ndarray
    sizes: np.ndarray


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class QualityModel(NamedTuple):
    """Weights of the passage encoder, gated attention and output layer (about 60 KB)."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1. Requires no shuffle.

        Null and empty texts are scored as one empty passage. Identical texts get identical scores.
        """
        return map_texts(
            text, lambda texts: pa.array(self.run(bags_of(texts)).scores), "double"
        )

    def passage_weights(self, text: Column | str) -> Column:
        """Return the attention weights in passage order. They sum to 1 and explain the score."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            bags = bags_of(texts)
            return pa.ListArray.from_arrays(
                counts_to_offsets(bags.sizes), self.run(bags).attention
            )

        return map_texts(text, compute_attention, "array<double>")

    def run(self, bags: PassageBags) -> _Activations:
        """Run the forward pass and return the activations of every layer."""
        bag_starts = counts_to_offsets(bags.sizes)[:-1]
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        attention = np.exp(
            attn_logits
            - np.maximum.reduceat(attn_logits, bag_starts).repeat(bags.sizes)
        )
        attention /= np.add.reduceat(attention, bag_starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        # Round off floating-point noise, which depends on the other texts in the matrix product.
        scores = sigmoid(pooled @ self.output + self.output_bias).round(9)
        return _Activations(encoded, content, gate, attention, pooled, scores)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> "QualityModel":
        """Return the gradient of the mean log loss with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.run(bags)
        bag_idx, _ = expand_group_indices(bags.sizes)
        grad_logit = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, self.output)[bag_idx]
        grad_attn_logits = attention * ((encoded - pooled[bag_idx]) * grad_pooled).sum(
            axis=1
        )
        grad_gated = np.outer(grad_attn_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = attention[:, None] * grad_pooled
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return QualityModel(
            encoder=bags.features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_attn_logits,
            output=pooled.T @ grad_logit,
            output_bias=grad_logit.sum(keepdims=True),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 16 * 2**20,
    steps: int = 500,
) -> QualityModel:
    """Train a model on ``docs`` (doc_id, text) and their ``labels`` (doc_id, ``label`` 0 or 1).

    Training runs ``steps`` Adam steps on a sample of full texts capped at ``max_rows`` and
    ``max_bytes``. See :func:`sample_labelled_examples` for null and duplicate handling. Other
    columns are ignored. Training is deterministic. With no labelled rows, every text scores 0.5.
    """
    return _fit(
        sample_labelled_examples(docs, labels, label, max_rows, max_bytes), steps
    )


def bags_of(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and extract features.

    The features are the square roots of four distributions (byte class bigrams, word lengths,
    hashed words and word repeat counts within the passage) and of the passage's fill ratio.
    """
    data, offsets = concat_bytes(texts)
    words = split_words(data, offsets)
    sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    doc_idx, passage_idx = expand_group_indices(sizes)
    word_starts = (
        counts_to_offsets(words.counts)[doc_idx]
        + passage_idx * words.counts[doc_idx] // sizes[doc_idx]
    )
    byte_starts = offsets[doc_idx]
    byte_starts[passage_idx > 0] = words.starts[word_starts[passage_idx > 0]]
    passage_ids = np.arange(len(doc_idx))
    word_counts = np.diff(word_starts, append=len(words.starts))
    byte_counts = np.diff(byte_starts, append=len(data))

    byte_classes = classify_bytes(data, _BYTE_CLASSES)
    prev_classes = np.insert(byte_classes, 0, 0)
    prev_classes[offsets] = _BYTE_CLASSES[ord("\n")]
    term_freqs = count_hashes(passage_ids.repeat(word_counts), words.hashes, 32).counts
    repeat_bins = np.minimum(term_freqs, _WORD_REPEATS).repeat(term_freqs) - 1
    features = [
        _normalized_histograms(
            prev_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes,
            _NUM_BYTE_CLASSES**2,
            byte_counts,
        ),
        _normalized_histograms(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, word_counts
        ),
        _normalized_histograms(
            (words.hashes & (_WORD_BUCKETS - 1)).view(np.int64),
            _WORD_BUCKETS,
            word_counts,
        ),
        _normalized_histograms(repeat_bins, _WORD_REPEATS, word_counts),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return PassageBags(np.sqrt(np.hstack(features, dtype=np.float32)), sizes)


def _normalized_histograms(
    values: np.ndarray, num_bins: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return a normalized histogram per consecutive group of ``values``, given ``group_sizes``."""
    flat_bins = (
        np.arange(0, len(group_sizes) * num_bins, num_bins).repeat(group_sizes) + values
    )
    histograms = np.bincount(flat_bins, minlength=len(group_sizes) * num_bins).reshape(
        -1, num_bins
    )
    return histograms / np.maximum(group_sizes, 1)[:, None]


def _fit(examples: TrainingExamples, steps: int) -> QualityModel:
    rng = np.random.default_rng(0)
    features, sizes = map(
        np.concatenate, zip(*map(bags_of, iter_chunks(examples.texts)))
    )
    model = _init_model(features.shape[1], rng)
    bag_starts = counts_to_offsets(sizes)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(sizes) else 0):
        batch = rng.integers(len(sizes), size=_BATCH_DOCUMENTS)
        bags = PassageBags(
            features[concat_ranges(bag_starts[batch], sizes[batch])], sizes[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        learning_rate *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        grads = model.gradient(bags, examples.labels[batch])
        for weights, grad, m, v in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return model


def _init_model(num_features: int, rng: np.random.Generator) -> QualityModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return QualityModel(
        encoder=init_weights(num_features, _HIDDEN_UNITS),
        encoder_bias=np.zeros(_HIDDEN_UNITS),
        content=init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS),
        gate=init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS),
        attention=init_weights(_ATTENTION_UNITS),
        output=np.zeros(_HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
