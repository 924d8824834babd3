"""Executor-side weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds random points ("darts") in a weight-by-rank plane. A dart hits a weighted
set if it falls below that element's weight. Each dart is assigned to one signature position, which
keeps the hit with the lowest rank. The probability that two sets match at a position equals their
weighted Jaccard similarity. Only darts up to a rank limit are generated, so the cost scales with
the sum of the set size and signature size rather than their product.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    concat_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from playstrata.llm.words import grams, split_words, count_hashes

_SHINGLE_BITS = 48

# Maps 16 random bits to the Poisson-distributed number of darts in a unit-area cell.
_DART_COUNT_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(num_darts) for num_darts in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Non-empty weighted sets stored in flat arrays, each with its elements in ascending order."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray

    def similarities(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of the query set to each candidate."""
        query_slice = slice(self.offsets[query_id], self.offsets[query_id + 1])
        sizes = np.diff(self.offsets)[candidate_ids]
        indices = concat_ranges(self.offsets[candidate_ids], sizes)
        positions = (
            np.searchsorted(self.elements[query_slice], self.elements[indices], "right")
            - 1
        )
        min_weights = np.minimum(
            self.weights[query_slice][positions], self.weights[indices]
        )
        min_weights *= self.elements[query_slice][positions] == self.elements[indices]
        intersection = np.add.reduceat(min_weights, counts_to_offsets(sizes)[:-1])
        return intersection / (
            self.totals[query_id] + self.totals[candidate_ids] - intersection
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build weighted sets of lowercased word shingles for up to 65,536 texts.

    A text with fewer than ``shingle_words`` words forms a single shingle. A shingle that occurs n
    times has weight 1 + ln n, so repeats count without dominating the similarity.
    """
    words = split_words(*concat_bytes(pc.utf8_lower(texts)))
    shingles = grams(words, range(shingle_words), at_least=1)
    set_ids, elements, counts = count_hashes(*shingles, _SHINGLE_BITS)
    weights = 1 + np.log(counts)
    offsets = np.searchsorted(set_ids, np.arange(len(texts) + 1))
    return WeightedSets(
        elements, weights, offsets, np.add.reduceat(weights, offsets[:-1])
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature per set: a 64-bit hash of the minimum dart rank at each position."""
    min_ranks = np.full((len(sets.totals), num_hashes), np.inf)
    sizes = np.diff(sets.offsets)
    pending = np.arange(len(sets.totals))
    # Enough darts to fill every position for about 6 in 7 sets. Retry the rest with twice as many.
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        indices = concat_ranges(sets.offsets[pending], sizes[pending])
        set_ids = pending.repeat(sizes[pending])
        rank_limits = num_darts / sets.totals[set_ids]
        for hits, tags, ranks in _generate_darts(
            sets.elements[indices], sets.weights[indices], rank_limits
        ):
            np.minimum.at(
                min_ranks.reshape(-1),
                set_ids[hits] * num_hashes + (tags * num_hashes >> 16),
                ranks,
            )
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1))
        num_darts = 2 * num_darts
    return mix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield element indices, 16-bit tags and ranks of darts within ``weights`` and ``rank_limits``.

    Both axes are divided into regions that double in length. Each region is split into unit-area
    cells that narrow as rank increases, so few unnecessary cells are evaluated at any scale.
    """
    for weight_level in range(int(math.log2(1 + weights.max())) + 1):
        candidates = np.flatnonzero(weights > 2**weight_level - 1)
        for rank_level in range(
            int(math.log2(1 + rank_limits[candidates].max(initial=0))) + 1
        ):
            active = candidates[rank_limits[candidates] > 2**rank_level - 1]
            width = 2.0 ** (weight_level - rank_level)
            x_limits = (weights[active] - (2**weight_level - 1)) / width
            y_limits = (rank_limits[active] - (2**rank_level - 1)) * width
            num_columns = np.ceil(np.minimum(x_limits, 2**rank_level)).astype(np.int64)
            num_rows = np.ceil(np.minimum(y_limits, 2**weight_level)).astype(np.int64)
            active_index, column = expand_group_indices(num_columns * num_rows)
            row = np.zeros_like(column)
            if weight_level:
                row, column = np.divmod(column, num_columns[active_index])
            region_seeds = mix64(
                mix64(elements[active]) + (weight_level << 8 | rank_level)
            )
            seeds = mix64(
                region_seeds[active_index]
                + (row << 32 | column).view(np.uint64) * GOLDEN_GAMMA
            )
            cell, dart_index = expand_group_indices(
                _DART_COUNT_TABLE[(seeds >> 48).view(np.int64)]
            )
            bits = mix64(seeds[cell] + dart_index.view(np.uint64) * GOLDEN_GAMMA).view(
                np.int64
            )
            active_index = active_index[cell]
            x = column[cell] + ((bits & 0xFFFF) + 0.5) * 2.0**-16
            y = row[cell] + (bits >> 16 & 0xFFFFFFFF) * 2.0**-32
            hits = np.flatnonzero(
                (x <= x_limits[active_index]) & (y <= y_limits[active_index])
            )
            yield active[active_index[hits]], bits[
                hits
            ] >> 48 & 0xFFFF, 2**rank_level - 1 + y[hits] / width
