"""Split texts into overlapping segments so identical byte windows can be routed to the same task.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the
smallest hash. Identical windows have identical anchors. Adjacent windows usually share an anchor
too, and each such run of windows forms a segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from playstrata.llm.arrays import GOLDEN_GAMMA, sliding_uint64, concat_bytes, run_starts

SEGMENTS_SCHEMA = (
    "text_id binary, copies bigint, start int, length int, "
    "anchor bigint, anchors int, digest binary"
)
_BATCH_ROWS = 2**16

# Number of windows processed per block, sized to fit in the CPU cache.
_BLOCK_WINDOWS = 2**15

# In periodic text like "ababab...", runs with equal anchors are merged within ranges of this size.
_JOINED_WINDOWS = 256


def split_into_segments(
    batches: Iterator[pa.RecordBatch], window_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (text_id, copies, data) rows into segment rows matching ``SEGMENTS_SCHEMA``.

    Each window belongs to exactly one segment. ``anchors`` is the number of anchor positions in the
    segment, and ``digest`` is the hash of its bytes, which are not included in the output.
    """
    for batch in batches:
        data, offsets = concat_bytes(batch["data"])
        block_segments = [
            _segment_block(data, offsets, *block, window_bytes, anchor_bytes)
            for block in _iter_blocks(offsets)
        ]
        if not block_segments:
            continue
        text_indices, starts, ends, anchor_hashes, anchor_counts = map(
            np.concatenate, zip(*block_segments)
        )
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]
        segments = {
            "text_id": batch["text_id"].take(text_indices),
            "copies": batch["copies"].take(text_indices),
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchor_hashes.view(np.int64),
            "anchors": anchor_counts.astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
        yield from pa.table(segments).to_batches(_BATCH_ROWS)


def _iter_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield byte ranges of whole texts or part of one long text, so duplicates split identically."""
    start = 0
    while start < offsets[-1]:
        end = offsets[np.searchsorted(offsets, start + _BLOCK_WINDOWS, "right") - 1]
        end = int(end) if end > start else start + _BLOCK_WINDOWS
        yield start, end
        start = end


def _segment_block(
    data: bytes,
    offsets: np.ndarray,
    block_start: int,
    block_end: int,
    window_bytes: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Compute the segments for windows starting in ``[block_start, block_end)``."""
    block = data[block_start : block_end + window_bytes - 1].ljust(
        block_end - block_start + window_bytes - 1
    )
    hashes = _substring_hashes(block, anchor_bytes)
    anchor_positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
    text_boundaries = (
        offsets[slice(*np.searchsorted(offsets, [block_start, block_end]))]
        - block_start
    )
    is_run_start = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_run_start[text_boundaries] = True
    starts = block_start + np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], block_end) + window_bytes - 1, offsets[text_indices + 1]
    )
    has_full_window = ends - starts >= window_bytes
    text_indices = text_indices[has_full_window]
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    anchor_hashes = hashes[anchor_positions[starts - block_start]]
    first_runs = run_starts(
        text_indices, anchor_hashes, (starts - offsets[text_indices]) // _JOINED_WINDOWS
    )
    anchor_counts = np.diff(first_runs, append=len(starts))
    return (
        text_indices[first_runs],
        starts[first_runs],
        ends[first_runs + anchor_counts - 1],
        anchor_hashes[first_runs],
        anchor_counts,
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly doubling the hashed width."""
    hashed_bytes = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - hashed_bytes + 1] & (
        2 ** (8 * hashed_bytes) - 1
    )
    while True:
        mixed = (hashes ^ hashes >> 29) * GOLDEN_GAMMA
        if hashed_bytes == length:
            return mixed
        step = min(hashed_bytes, length - hashed_bytes)
        hashes = mixed[:-step] + hashes[step:]
        hashed_bytes = hashed_bytes + step


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, using their upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)
