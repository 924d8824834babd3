"""Vectorized word and n-gram hashing for batches of texts, without a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    build_byte_class_table,
    classify_bytes,
    sliding_uint64,
    expand_group_indices,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

WHITESPACE = b" \t\n\v\f\r"

# Lookup tables of the bytes allowed in a word. Both include all non-ASCII bytes.
NON_WHITESPACE = build_byte_class_table(
    bytes(byte for byte in range(256) if byte not in WHITESPACE)
)
ALPHANUMERIC = build_byte_class_table(
    bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes and byte spans for a batch of texts, in order, with each text's word count."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class ValueCounts(NamedTuple):
    """Distinct values and their counts per group, sorted by group id (``owners``), then value."""

    owners: np.ndarray
    values: np.ndarray
    counts: np.ndarray


def split_words(
    data: bytes, offsets: np.ndarray, word_bytes: bytes = NON_WHITESPACE
) -> Words:
    """Split the texts in ``data``, delimited by ``offsets``, into runs of ``word_bytes``."""
    in_word = classify_bytes(data, word_bytes).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(_hash_spans(data, starts, lengths), starts, lengths, counts)


def grams(
    words: Words, positions: Sequence[int], at_least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram of the words at relative ``positions``.

    ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives skip-bigrams. With ``at_least=1``, a text too
    short for a full n-gram yields one built from the available words.
    """
    width = positions[-1] + 1
    text_ids = np.arange(len(words.counts))
    offsets = counts_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    hashes = np.full(
        offsets[-1], sum(2**position for position in positions) % 2**64, np.uint64
    )
    for position in positions:
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(words.counts - width + 1, at_least)
    return np.repeat(text_ids, counts), mix64(
        hashes[concat_ranges(offsets[:-1], counts)]
    )


def hash_word_prefixes(
    data: bytes, words: Words, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word's first ``length`` bytes (at most 8).

    Words shorter than ``length`` are skipped.
    """
    long_enough = words.lengths >= length
    text_ids = np.arange(len(words.counts)).repeat(words.counts)[long_enough]
    return text_ids, mix64(
        sliding_uint64(data)[words.starts[long_enough]] & _LOW_BYTE_MASKS[length]
    )


def count_hashes(group_ids: np.ndarray, hashes: np.ndarray, bits: int) -> ValueCounts:
    """Count hashes per group by their top ``bits``. Group ids must fit in the remaining bits."""
    keys = group_ids.astype(np.uint64) << bits | hashes >> (64 - bits)
    keys.sort()
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    return ValueCounts((keys >> bits).view(np.int64), keys & (2**bits - 1), counts)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    lane_counts = (lengths + 7) >> 3
    span_ids, lane_ids = expand_group_indices(lane_counts)
    offsets = lane_ids << 3
    remaining = lengths[span_ids] - offsets
    values = (
        sliding_uint64(data)[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    values += remaining.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(values), counts_to_offsets(lane_counts)[:-1])
