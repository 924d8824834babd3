"""Detect and redact secrets using regex patterns and a characters-per-token heuristic.

A vocabulary trained on natural text encodes words and names as a few long tokens, while a random
key splits into tokens of one or two characters. This detects keys of unknown formats. Digests and
identifiers tokenize just as poorly but are not sensitive, so they are excluded first.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession

from playstrata.llm.columns import map_texts
from playstrata.llm.vocabularies import make_cached_worker_loader


class Detector(NamedTuple):
    """A regex rule that flags capture ``group`` if it has at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int
    least_length: int


class Span(NamedTuple):
    """A secret's kind and code point offsets, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", group=0, least_length=18),
    Detector("hex", r"[0-9a-f]{16,}", group=0, least_length=16),
)
RANDOM_SECRET_KIND = "random"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_ALPHANUMERIC_RUN_PATTERN = re.compile(r"[A-Za-z0-9]{20,}")
_NAME_PART_PATTERN = r"(?:[A-Z]?[a-z]+[0-9]*|[A-Z]+[0-9]*|[0-9]+)"

# Formats that look random but are not secret. They also match inside a path or name.
_IDENTIFIER_FORMATS = {
    "hexadecimal digest": r"(?:0x)?(?:[0-9a-fA-F]{8}){4,16}",
    "integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-.*",
    "UUID": r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "ULID": r"0[0-9A-HJKMNP-TV-Z]{25}",
}
_IDENTIFIER_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(_IDENTIFIER_FORMATS.values())})(?![A-Za-z0-9])"
)

# Formats that may tokenize poorly but are recognizable as human-written strings or timestamps.
_ALLOWLIST_FORMATS = {
    "number, date or ruler": r"[0-9TZ+/_=-]+",
    "path or separated name": rf"[+/_-]*{_NAME_PART_PATTERN}(?:[+/_-]+{_NAME_PART_PATTERN})+[+/_=-]*",
    "camel-case name": r"[a-z]*(?:[A-Z][a-z]{2,}){2,}[0-9]*=*",
}
_ALLOWLIST_PATTERN = re.compile("|".join(_ALLOWLIST_FORMATS.values()))

# Pre-tokenization pattern expected by byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging can be quadratic in word length, so long strings are tokenized in chunks.
_COUNTED_CHARACTERS = 1024

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    """Column functions that scan full texts using the tiktoken vocabulary at ``ranks_path``.

    A candidate of 20 or more key characters is considered random if it averages fewer than
    ``max_chars_per_token`` characters per token. Digests and identifiers are masked first. If the
    full candidate is not random, its separator-delimited parts are tested, so a key embedded in a
    readable path is still detected. Rows are processed independently, without a shuffle, so
    duplicate rows get identical results and other columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, max_chars_per_token: float = 1.8
    ) -> None:
        self._encoding = make_cached_worker_loader(spark, ranks_path, _build_encoding)
        self._max_chars_per_token = max_chars_per_token

    def find(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return each text's :class:`Span` structs, sorted by start, then by ``DETECTORS`` order.

        Spans from different detectors may overlap. A random string is included unless a detector
        span covers it. Null and empty texts have no spans. A span covers only the secret, or with
        ``whole_matches`` the full regex match, such as an assignment including its name.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = {
                i: self._spans(text, whole_matches)
                for i, text in _prefilter_texts(texts)
            }
            return pa.array(
                [spans_by_row.get(i, []) for i in range(len(texts))], _SPANS_TYPE
            )

        return map_texts(
            text, find_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
        )

    def redact(self, text: Column | str, mask: str = "<redacted>") -> Column:
        """Replace each contiguous range of secrets with ``mask``. Null texts stay null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = texts.to_pylist()
            for i, text in _prefilter_texts(texts):
                redacted[i] = mask.join(_between(text, self._spans(text)))
            return pa.array(redacted, pa.string())

        return map_texts(text, redact_batch, "string")

    def _spans(self, text: str, whole_matches: bool = False) -> list[Span]:
        spans = [
            Span(kind, *match.span(0 if whole_matches else group))
            for kind, pattern, group, min_length in DETECTORS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        spans += [
            Span(RANDOM_SECRET_KIND, *match.span())
            for match in self._random_strings(text)
        ]
        filtered_spans, max_end = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.kind != RANDOM_SECRET_KIND or span.end > max_end:
                filtered_spans.append(span)
            max_end = max(max_end, span.end)
        return filtered_spans

    def _random_strings(self, text: str) -> Iterator[re.Match]:
        masked_text = re.sub(
            _CANDIDATE_PATTERN, lambda match: _mask_identifiers(match[0]), text
        )
        for candidate in re.finditer(_CANDIDATE_PATTERN, masked_text):
            if self._is_random(candidate[0]):
                yield candidate
            else:
                parts = _ALPHANUMERIC_RUN_PATTERN.finditer(
                    masked_text, *candidate.span()
                )
                yield from (part for part in parts if self._is_random(part[0]))

    def _is_random(self, candidate: str) -> bool:
        if _ALLOWLIST_PATTERN.fullmatch(candidate):
            return False
        encode = self._encoding().encode_ordinary
        chunk_starts = range(0, len(candidate), _COUNTED_CHARACTERS)
        token_count = sum(
            len(encode(candidate[start : start + _COUNTED_CHARACTERS]))
            for start in chunk_starts
        )
        return len(candidate) < self._max_chars_per_token * token_count


def _mask_identifiers(candidate: str) -> str:
    """Replace digests and identifiers with spaces, preserving character offsets."""
    return _IDENTIFIER_PATTERN.sub(lambda match: " " * len(match[0]), candidate)


def _build_encoding(rank_file: str) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secret-scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) for texts matching any pattern, using a single finite-automaton pass."""
    combined_pattern = "|".join(
        [_CANDIDATE_PATTERN, *(detector.pattern for detector in DETECTORS)]
    )
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, combined_pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def _between(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after sorted spans, merging any that touch or overlap."""
    max_end = None
    for span in spans:
        if max_end is None or span.start > max_end:
            yield text[max_end : span.start]
        max_end = max(max_end or 0, span.end)
    yield text[max_end:]
