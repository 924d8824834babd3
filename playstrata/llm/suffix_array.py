"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form a contiguous interval in the array, and these intervals nest as a
tree. A single stack-based scan of the longest common prefix (LCP) array visits every interval. An
interval's prefix is right-maximal; it is also left-maximal if its suffixes are not all preceded by
the same byte. It is then a maximal repeat, and the interval lists all of its occurrences.
"""

from typing import NamedTuple

import numpy as np

from playstrata.llm.arrays import sliding_uint64, expand_group_indices

# Suffixes are compared seven bytes at a time. A sort key's eighth byte holds the valid byte count.
_RADIX_STEP_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(_RADIX_STEP_BYTES + 1)], np.uint64
)
_BYTE_BOUNDS = np.array([2 ** (8 * count) for count in range(8)], np.uint64)


class SuffixArray(NamedTuple):
    """Sorted suffixes of multiple texts, each running from a start offset to the end of its text.

    ``common`` is the LCP length with the previous suffix. ``left_differs`` is true if the two are
    preceded by different bytes, or if either is at the start of a text.
    """

    texts: np.ndarray
    starts: np.ndarray
    common: np.ndarray
    left_differs: np.ndarray


class Repeat(NamedTuple):
    """A suffix array interval ``[first, last)`` whose suffixes share a ``length``-byte prefix."""

    length: int
    first: int
    last: int


def build_suffix_array(
    data: bytes, offsets: np.ndarray, has_copies: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort all suffixes of at least ``min_length`` bytes from the texts delimited by ``offsets``.

    A text flagged in ``has_copies`` has its full-length suffix listed twice, which is enough to mark
    it as a repeat. The copies' shorter suffixes are omitted because they are not left-maximal.
    """
    suffix_counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    is_duplicated = has_copies & (suffix_counts > 0)
    text_indices, local_indices = expand_group_indices(suffix_counts + is_duplicated)
    starts = np.maximum(local_indices - is_duplicated[text_indices], 0)
    positions = offsets[text_indices] + starts
    order, lcp = _sort_suffixes(data, positions, offsets[text_indices + 1])
    text_indices = text_indices[order]
    starts = starts[order]
    preceding_bytes = np.frombuffer(data, np.uint8)[positions[order] - 1]
    left_differs = starts == 0
    left_differs[1:] |= (starts[:-1] == 0) | (
        preceding_bytes[1:] != preceding_bytes[:-1]
    )
    return SuffixArray(text_indices, starts, lcp, left_differs)


def find_maximal_repeats(suffixes: SuffixArray, min_length: int) -> list[Repeat]:
    """Return maximal repeats of at least ``min_length`` bytes, child intervals before parents."""
    depths = np.append(np.where(suffixes.common >= min_length, suffixes.common, 0), 0)
    left_changes = np.append(suffixes.left_differs, False) & (depths > 0)
    indices = _slots_to_scan(depths, left_changes)
    repeats = []
    stack = [(0, 0)]
    last_change_index = 0
    entries = zip(
        indices.tolist(),
        depths[indices].tolist(),
        left_changes[indices].tolist(),
        strict=True,
    )
    for index, depth, left_changed in entries:
        interval_start = index - 1
        while stack[-1][0] > depth:
            length, interval_start = stack.pop()
            if last_change_index > interval_start:
                repeats.append(Repeat(length, interval_start, index))
        if stack[-1][0] < depth:
            stack.append((depth, interval_start))
        if left_changed:
            last_change_index = index
    return repeats


def _slots_to_scan(depths: np.ndarray, left_changes: np.ndarray) -> np.ndarray:
    """Return the indices in and just after top-level intervals whose preceding bytes differ.

    The other subtrees are contained in longer repeats and have no maximal repeats of their own.
    """
    subtree_ids = np.cumsum(depths == 0)
    is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_left_diverse[subtree_ids[left_changes]] = True
    return np.flatnonzero(is_left_diverse[subtree_ids[:-1]]) + 1


def _sort_suffixes(
    data: bytes, positions: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and their LCP array.

    Uses an MSD radix sort. Each pass reads the next bytes of suffixes that are still tied, sorts
    those that now differ, and records the depth at which adjacent suffixes diverge.
    """
    packed_bytes = sliding_uint64(data).byteswap()
    suffix_count = len(positions)
    order = np.arange(suffix_count)
    lcp = np.zeros(suffix_count, np.int64)
    active_indices = np.arange(suffix_count)
    cursors = positions.copy()
    remaining = ends - positions
    is_tied, depth = active_indices > 0, 0
    while len(active_indices):
        key_lengths = np.minimum(remaining, _RADIX_STEP_BYTES)
        keys = packed_bytes[cursors] & _HIGH_BYTE_MASKS[key_lengths] | key_lengths.view(
            np.uint64
        )
        inversions = np.flatnonzero(is_tied[1:] & (keys[1:] < keys[:-1]))
        if len(inversions):
            targets, sources = _sort_runs(keys, np.cumsum(~is_tied), inversions)
            order[active_indices[targets]] = order[active_indices[sources]]
            for values in (keys, key_lengths, cursors, remaining):
                values[targets] = values[sources]
        split_indices = (
            np.flatnonzero(
                is_tied[1:]
                & ((keys[1:] != keys[:-1]) | (key_lengths[1:] < _RADIX_STEP_BYTES))
            )
            + 1
        )
        if len(split_indices):
            match_lengths = 8 - np.searchsorted(
                _BYTE_BOUNDS, keys[split_indices] ^ keys[split_indices - 1], "right"
            )
            min_key_lengths = np.minimum(
                key_lengths[split_indices], key_lengths[split_indices - 1]
            )
            lcp[active_indices[split_indices]] = depth + np.minimum(
                match_lengths, min_key_lengths
            )
            is_tied[split_indices] = False
            is_active = is_tied | np.append(is_tied[1:], False)
            active_indices = active_indices[is_active]
            is_tied = is_tied[is_active]
            cursors = cursors[is_active]
            remaining = remaining[is_active]
        elif not is_tied.any():
            break
        cursors += _RADIX_STEP_BYTES
        remaining -= _RADIX_STEP_BYTES
        depth += _RADIX_STEP_BYTES
    return order, lcp


def _sort_runs(
    keys: np.ndarray, run_ids: np.ndarray, inversions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (target, source) indices that sort each run containing an out-of-order key."""
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[inversions]] = True
    targets = np.flatnonzero(needs_sort[run_ids])
    by_key = targets[np.argsort(keys[targets])]
    by_run = np.sort(run_ids[by_key] << 32 | np.arange(len(targets)))
    return targets, by_key[by_run & 0xFFFFFFFF]
