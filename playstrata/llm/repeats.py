"""Find and remove repeated substrings in a corpus using partitioned suffix arrays.

A single corpus-wide suffix array would require shuffling every suffix. Instead:

1. Split texts into segments by anchor (see ``segments``). Only hashes and positions are shuffled.
2. Drop segments whose anchor occurs once, as they cannot contain a repeat. Deduplicate the rest by
   digest, so a passage is sorted once regardless of how many copies it has.
3. Partition the distinct segments by anchor to co-locate all occurrences of a repeat. Each task
   builds an enhanced suffix array and reports its maximal repeats (see ``suffix_array``).
4. Split skewed anchors (those with too many distinct segments for one task, e.g. at the boundary of
   a very common passage) by recursing with longer anchors. Recursion stops at the latest when the
   anchor spans the whole window.

The result is exact, barring a 128-bit digest collision.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.llm.arrays import expand_group_indices, concat_bytes
from playstrata.llm.columns import content_hash, evaluate_once, text_or_empty
from playstrata.llm.segments import SEGMENTS_SCHEMA, split_into_segments
from playstrata.llm.suffix_array import find_maximal_repeats, build_suffix_array
from playstrata.operators.joins import lookup
from playstrata.operators.rows import union_by_name
from playstrata.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_aggregate,
)

# Each recursive split of skewed anchors shrinks the non-anchor part of a window by this factor.
_SPLIT_FACTOR = 12


class RepeatSearchConfig(NamedTuple):
    """``min_bytes`` is the minimum repeat length. Other settings affect only the execution plan."""

    min_bytes: int = 200
    anchor_bytes: int = 32
    segments_per_array: int = 4096


class _SegmentReport(NamedTuple):
    """A function that computes result rows for a task's distinct segments, and its ``schema``."""

    schema: str
    rows: Callable[[pa.Table, int], pa.Table]


def mark_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add a ``repeats`` column with the maximal repeated UTF-8 byte spans of each ``text``.

    Spans are sorted structs of ``start`` and exclusive ``end``. A byte is covered if it lies in a
    substring of ``min_bytes`` that also occurs elsewhere, including overlapping occurrences in the
    same text. Substrings never cross text boundaries. Null, empty and short texts have no spans.
    Duplicate rows count as copies of each other, regardless of their ids. Other columns are
    preserved; an existing ``repeats`` column is replaced.
    """

    def collect_spans() -> DataFrame:
        spans = _merge_spans(
            _search_repeats(
                _prepare_texts(docs, config), config, _COVERED_SPANS_REPORT
            ),
            ["text_id"],
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        return spans.groupBy("text_id").agg(sorted_spans.alias("repeats"))

    spans_by_text = materialize_steps(docs.sparkSession, collect_spans)
    text_id = content_hash("text").alias("text_id")
    keyed_docs = docs.drop("repeats").select(F.struct("*").alias("row"), text_id)
    repeats = F.coalesce("repeats", F.array()).alias("repeats")
    return lookup(keyed_docs, spans_by_text, "text_id", "left").select("row.*", repeats)


def non_repeated_bytes(text: Column | str, repeats: Column | str) -> Column:
    """Return the bytes of ``text`` outside ``repeats``. Multi-byte characters may be split."""
    return evaluate_once(
        text_or_empty(text).cast("binary"), lambda data: _remove_spans(data, repeats)
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by :func:`mark_repeats` from ``text`` and add them as ``repeats``.

    Partially covered characters are kept. No rows are dropped, and null texts stay null.
    """

    def remove_aligned_spans(data: Column) -> Column:
        def is_char_boundary(position: Column) -> Column:
            return ~F.substring(data, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def align_to_char_boundary(position: Column, direction: int) -> Column:
            candidates = F.array(*(position + direction * step for step in range(4)))
            return F.coalesce(
                F.get(F.filter(candidates, is_char_boundary), 0), position
            )

        def shrink_span(span: Column) -> Column:
            start = align_to_char_boundary(span["start"], 1)
            end = align_to_char_boundary(span["end"], -1)
            return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

        return _remove_spans(data, F.transform("repeats", shrink_span)).cast("string")

    cleaned_text = evaluate_once(F.col("text").cast("binary"), remove_aligned_spans)
    text = F.when(F.size("repeats") > 0, cleaned_text).otherwise(F.col("text"))
    return mark_repeats(docs, config).withColumn("text", text)


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per occurrence of each repeat in ``docs`` (doc_id, text).

    The columns are group_id, n_occurrences, doc_id, and ``start`` and ``length`` in bytes. A group
    holds all occurrences of one substring. Segment-level maximal repeats are merged as long as
    their occurrences match, so a passage shared between texts forms one group over its full length.
    If part of it has additional occurrences, that part forms its own group, and the passage may be
    reported as overlapping groups around it. Duplicate rows are listed once.
    """

    def build_groups() -> DataFrame:
        locations = _search_repeats(
            _prepare_texts(docs, config), config, _OCCURRENCES_REPORT
        )
        doc_ids_by_text = docs.select(
            content_hash("text").alias("text_id"), "doc_id"
        ).distinct()
        occurrences = (
            lookup(doc_ids_by_text, locations, "text_id").drop("text_id").distinct()
        )
        return _merge_overlapping_pieces(materialize(occurrences))

    return materialize_steps(docs.sparkSession, build_groups)


def _prepare_texts(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    if not 0 < config.anchor_bytes <= config.min_bytes:
        raise ValueError("anchor_bytes must lie between 1 and min_bytes")
    return docs.filter(F.octet_length("text") >= config.min_bytes).select(
        content_hash("text").alias("text_id"),
        F.lit(1).cast("bigint").alias("copies"),
        F.col("text").cast("binary").alias("data"),
    )


def _search_repeats(
    texts: DataFrame, config: RepeatSearchConfig, report: _SegmentReport
) -> DataFrame:
    """Return the report rows for ``texts`` (text_id, copies, data), with text-relative starts."""
    window_bytes, anchor_bytes, segments_per_array = config
    shared_segments = materialize_steps(
        texts.sparkSession, lambda: _find_shared_segments(texts, config)
    )
    distinct_segments, segment_count = materialize_with_aggregate(
        _deduplicate_segments(shared_segments, texts), F.count("*")
    )

    # Materialize the skewed anchors so their size is known and joins can avoid shuffling the bytes.
    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.filter(F.col("count") > segments_per_array).select("anchor")
    )
    results = []
    if anchor_bytes < window_bytes and not skewed_anchors.isEmpty():
        split_config = config._replace(
            anchor_bytes=window_bytes - (window_bytes - anchor_bytes) // _SPLIT_FACTOR
        )
        results.append(
            _search_repeats(
                materialize(lookup(distinct_segments, skewed_anchors, "anchor")),
                split_config,
                report,
            )
        )
        distinct_segments = lookup(
            distinct_segments, skewed_anchors, "anchor", "left_anti"
        )
    bucket_id = F.pmod(
        F.xxhash64("anchor"), F.lit(segment_count // segments_per_array + 1)
    )
    buckets = distinct_segments.select(
        bucket_id.alias("array"), "text_id", "copies", "data"
    ).groupBy("array")
    results.append(
        buckets.applyInArrow(
            lambda segments: report.rows(segments, window_bytes), report.schema
        )
    )

    segment_repeats = union_by_name(results).withColumnsRenamed(
        {"text_id": "digest", "start": "offset"}
    )
    text_repeats = lookup(
        shared_segments.select("text_id", "start", "digest"), segment_repeats, "digest"
    )
    return text_repeats.withColumn("start", F.col("start") + F.col("offset")).drop(
        "digest", "offset"
    )


def _find_shared_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Locate segments whose anchor occurs more than once, summing copies of identical texts."""
    window_bytes, anchor_bytes, _ = config
    segments = materialize(
        texts.mapInArrow(
            lambda batches: split_into_segments(batches, window_bytes, anchor_bytes),
            SEGMENTS_SCHEMA,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") * F.col("anchors")).alias("uses")
    )
    return (
        lookup(segments, anchor_counts.filter(F.col("uses") > 1), "anchor", "left_semi")
        .groupBy("text_id", "start", "length", "anchor", "digest")
        .agg(F.sum("copies").alias("copies"))
    )


def _deduplicate_segments(shared_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per distinct segment, with bytes extracted from one occurrence."""
    first_location = F.min(F.struct("text_id", "start", "length", "anchor")).alias(
        "place"
    )
    distinct_segments = shared_segments.groupBy("digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    segments_by_text = distinct_segments.groupBy("place.text_id").agg(
        F.collect_list(F.struct("digest", "copies", "place")).alias("wanted")
    )

    def extract_segment(data: Column, segment: Column) -> Column:
        location = segment["place"]
        return F.struct(
            segment["digest"].alias("text_id"),
            segment["copies"].alias("copies"),
            F.substring(data, location["start"] + 1, location["length"]).alias("data"),
            location["anchor"].alias("anchor"),
        )

    extracted = evaluate_once(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda segment: extract_segment(data, segment)
        ),
    )
    distinct_texts = texts.select("text_id", "data").dropDuplicates(["text_id"])
    return distinct_texts.join(segments_by_text, "text_id").select(F.inline(extracted))


def _find_covered_spans(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of each segment that are covered by maximal repeats."""
    data, offsets = concat_bytes(segments["data"].combine_chunks())
    suffixes = build_suffix_array(
        data, offsets, segments["copies"].to_numpy() > 1, min_bytes
    )
    max_lengths = np.zeros(len(suffixes.starts), np.int64)
    for length, first, last in reversed(find_maximal_repeats(suffixes, min_bytes)):
        max_lengths[first:last] = length
    suffix_indices = np.flatnonzero(max_lengths)
    suffix_indices = suffix_indices[
        np.lexsort((suffixes.starts[suffix_indices], suffixes.texts[suffix_indices]))
    ]
    text_indices = suffixes.texts[suffix_indices]
    starts = offsets[text_indices] + suffixes.starts[suffix_indices]
    running_max_end = np.maximum.accumulate(
        np.append(0, starts + max_lengths[suffix_indices])
    )
    span_start_indices = np.flatnonzero(starts >= running_max_end[:-1])
    ends = running_max_end[np.append(span_start_indices, len(suffix_indices))[1:]]
    return pa.table(
        {
            "text_id": segments["text_id"].take(text_indices[span_start_indices]),
            "start": suffixes.starts[suffix_indices[span_start_indices]],
            "length": ends - starts[span_start_indices],
        }
    )


def _find_occurrences(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return every occurrence of each maximal repeat, with the repeat's digest as ``piece``."""
    data, offsets = concat_bytes(segments["data"].combine_chunks())
    suffixes = build_suffix_array(
        data, offsets, segments["copies"].to_numpy() > 1, min_bytes
    )
    lengths, interval_starts, interval_ends = (
        np.array(find_maximal_repeats(suffixes, min_bytes), np.int64).reshape(-1, 3).T
    )
    starts = offsets[suffixes.texts[interval_starts]] + suffixes.starts[interval_starts]
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts, starts + lengths)
    ]
    repeat_indices, occurrence_indices = expand_group_indices(
        interval_ends - interval_starts
    )
    suffix_indices = interval_starts[repeat_indices] + occurrence_indices
    return pa.table(
        {
            "text_id": segments["text_id"].take(suffixes.texts[suffix_indices]),
            "start": suffixes.starts[suffix_indices],
            "length": lengths[repeat_indices],
            "piece": pa.array(digests, pa.binary()).take(repeat_indices),
        }
    )


_COVERED_SPANS_REPORT = _SegmentReport(
    "text_id binary, start bigint, length bigint", _find_covered_spans
)
_OCCURRENCES_REPORT = _SegmentReport(
    f"{_COVERED_SPANS_REPORT.schema}, piece binary", _find_occurrences
)


def _merge_spans(spans: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Merge adjacent or overlapping spans per key. Each key's spans must belong to one text."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.col("start") + F.col("length")
    merged_start = F.when(
        F.col("start") > F.coalesce(F.max(end).over(preceding_window), F.lit(-1)),
        F.col("start"),
    )
    running_window = Window.partitionBy(*keys).orderBy("start")
    return (
        spans.withColumn("head", merged_start)
        .withColumn("head", F.max("head").over(running_window))
        .groupBy(*keys, "head")
        .agg(F.max(end).alias("end"), *aggregates)
        .withColumnRenamed("head", "start")
    )


def _merge_overlapping_pieces(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping pieces whose occurrences are identical up to a constant offset."""
    first_occurrences = occurrences.groupBy("piece").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    relative_occurrences = lookup(occurrences, first_occurrences, "piece").select(
        "piece",
        "length",
        "first",
        "doc_id",
        (F.col("start") - F.col("first.start")).alias("shift"),
    )
    pattern_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", "shift")) for seed in (1, 2)
    ]
    pieces = relative_occurrences.groupBy("piece", "length", "first.start").agg(
        F.array(*pattern_hashes).alias("pattern"), F.count("*").alias("n_occurrences")
    )
    first_piece = F.min(F.struct("start", "piece"))["piece"].alias("piece")
    groups = _merge_spans(pieces, ["pattern", "n_occurrences"], first_piece)
    return lookup(
        relative_occurrences.select("piece", "doc_id", "shift"), groups, "piece"
    ).select(
        F.lower(F.hex("piece")).alias("group_id"),
        "n_occurrences",
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        (F.col("end") - F.col("start")).alias("length"),
    )


def _remove_spans(data: Column, spans: Column | str) -> Column:
    """Remove sorted, disjoint spans. The remaining parts are joined as strings to copy only once."""
    starts = F.array_prepend(
        F.transform(spans, lambda span: span["end"].cast("int")), 0
    )
    ends = F.transform(spans, lambda span: span["start"].cast("int"))
    ends = F.array_append(ends, F.length(data))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
