"""Tokenizer file loading and batch tokenization with a per-word encoding cache."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from playstrata.llm.arrays import (
    build_byte_class_table,
    classify_bytes,
    concat_bytes,
    split_bytes,
)
from playstrata.llm.words import WHITESPACE

Built = TypeVar("Built")

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# UTF-8 lead bytes of all non-ASCII whitespace, such as the no-break and ideographic spaces.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_OTHER, _LETTER, _WIDE, _MAYBE_SPACE, _BREAK, _SPACE = range(6)
_BYTE_CLASSES = build_byte_class_table(
    string.ascii_letters.encode(),
    bytes(range(128, 256)),
    _UNICODE_SPACE_LEAD_BYTES,
    WHITESPACE,
    b" ",
)

_CACHE_BYTES = 80 * 2**20
_BYTES_PER_ENTRY = 140


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def make_cached_worker_loader(
    spark: SparkSession, path: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a loader that calls ``build`` on the file's text and caches the result per worker.

    The file is a fixed-size vocabulary. It is read on the driver and broadcast, so executors do
    not need a local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def load() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["text"])
        return cache["built"]

    return load


class CachedWordEncoder:
    """A byte-level tokenizer that calls ``encode_words`` only on cache misses.

    Texts are split only at guaranteed byte-level pre-tokenizer boundaries and around special
    tokens, so the token ids match those from encoding each text whole. The cache size is bounded.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        special_tokens: Iterable[str],
    ) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        data, offsets = concat_bytes(texts)
        splits = self._cuts(data, offsets)
        words = split_bytes(data, splits).view(pa.string()).dictionary_encode()
        encoded = pa.array(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, word_offsets = concat_bytes(encoded.take(words.indices))
        return (
            np.frombuffer(ids, np.int32),
            word_offsets[np.searchsorted(splits, offsets)] // 4,
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if self._known_bytes > _CACHE_BYTES:
            self._forget_latest()
        encoded = list(map(self._known.get, words))
        misses = [i for i, packed in enumerate(encoded) if packed is None]
        for i, ids in zip(
            misses, self._encode_words([words[i] for i in misses]), strict=True
        ):
            encoded[i] = self._known[words[i]] = array("i", ids).tobytes()
            self._known_bytes += _BYTES_PER_ENTRY + len(words[i]) + len(encoded[i])
        return encoded

    def _forget_latest(self) -> None:
        """Evict the newest entries down to 75% capacity, as frequent words tend to appear early."""
        while self._known_bytes > _CACHE_BYTES * 3 // 4:
            word, packed = self._known.popitem()
            self._known_bytes -= _BYTES_PER_ENTRY + len(word) + len(packed)

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        byte_classes = classify_bytes(data, _BYTE_CLASSES)
        current = byte_classes[:-1]
        following = byte_classes[1:]
        last_space = (current >= _BREAK) & (following <= _WIDE)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = last_space
        is_split[1:-1] |= last_space & (current == _BREAK) | (current == _LETTER) & (
            following == _OTHER
        )
        special_spans = self._special_spans(data, offsets)
        for start, end in special_spans:
            is_split[start:end] = False
        # Keep trailing whitespace together, regardless of how the next text starts.
        boundaries = np.append(offsets, special_spans).astype(np.int64)
        is_split[boundaries - 1] = False
        is_split[boundaries] = True
        return np.flatnonzero(is_split)

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not self._specials.search(data):
            return []
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return [
            match.span()
            for span in spans
            for match in self._specials.finditer(data, *span)
        ]
