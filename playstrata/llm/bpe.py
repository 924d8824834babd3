"""Byte-level BPE encoding and decoding of a text column.

Each word starts as a doubly linked list of bytes. A priority queue holds the rank of every
mergeable adjacent pair, so the best merge is found in logarithmic time. Entries invalidated by an
earlier merge are skipped when popped. Encoding therefore takes near-linear time, even for a
million-byte word. Decoding concatenates the tokens' bytes from the vocabulary.
"""

import json
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from playstrata.llm.arrays import (
    concat_bytes,
    counts_to_offsets,
    iter_chunks,
    split_bytes,
)
from playstrata.llm.vocabularies import CachedWordEncoder, make_cached_worker_loader

# Larger chunks have a lower fraction of distinct words, so they need fewer lookups overall.
_CHUNK_BYTES = 4 * 2**20
_DECODE_BATCH_ROWS = 512
_MERGED_TOKEN_SENTINEL = -1


class BpeTokenizer:
    """Column functions for the byte-level BPE model in a ``tokenizer.json`` file.

    Results match the ``tokenizers`` library with special token insertion, truncation and padding
    disabled. Each row is processed independently and in full, without a shuffle, so duplicate rows
    get identical results regardless of other columns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._model = make_cached_worker_loader(spark, path, BpeModel)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs.

        Null or empty text gives an empty array. Special tokens in the text map to their IDs.
        """
        load_model = self._model

        def encode(texts: pa.Array) -> pa.Array:
            return load_model().encode(texts)

        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        A null array gives an empty string. Null and unknown IDs are skipped, and invalid UTF-8
        sequences are replaced with U+FFFD.
        """
        load_model = self._model

        def decode(id_lists: pa.Array) -> pa.Array:
            return load_model().decode(id_lists)

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` from :meth:`encode` and their ``decoded`` text.

        Uses a single UDF because selecting both separately would make Spark encode each text twice.
        """
        load_model = self._model

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = load_model().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, load_model().decode(ids)], ["ids", "decoded"]
            )

        return F.arrow_udf(round_trip, "struct<ids: array<int>, decoded: string>")(text)


class BpeModel:
    """Executor-side vocabulary and merge tables loaded from a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        self._ids: dict[str, int] = config["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merges = [
            (self._ids[a], self._ids[b], self._ids[a + b]) for a, b in merges
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._strings = self._vocabulary_strings()
        self.encoder = CachedWordEncoder(
            lambda words: map(self._encode, words), self._specials
        )

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to a word's symbols, lowest rank first, breaking ties from left to right."""
        merges = self._merges
        get_rank = self._ranks.get
        size = len(symbols)
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        queue = [(rank, index) for index, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        # One sentinel terminates both ends of the list, since index -1 wraps to the last element.
        symbols = [*symbols, _MERGED_TOKEN_SENTINEL]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        while queue:
            rank, left = heappop(queue)
            right = next_links[left]
            left_id, right_id, merged_id = merges[rank]
            if symbols[left] != left_id or symbols[right] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, _MERGED_TOKEN_SENTINEL
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _MERGED_TOKEN_SENTINEL]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        chunks = map(self.encoder.encode, iter_chunks(texts, _CHUNK_BYTES))
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids) for ids, offsets in chunks]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [self._decode(id_lists.slice(i, _DECODE_BATCH_ROWS)) for i in starts]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, offsets = concat_bytes(token_bytes)
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        row_bytes = split_bytes(data, offsets[counts_to_offsets(counts)]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in row_bytes], pa.string()
        )

    def _encode(self, text: str) -> list[int]:
        if text in self._specials:
            return [self._specials[text]]
        ids: list[int] = []
        for word, _ in self._split(text):
            ids += self.merge([self._ids[char] for char in word])
        return ids

    def _vocabulary_strings(self) -> pa.Array:
        """Return token bytes indexed by ID, with a trailing empty entry for unknown IDs."""
        unicode_to_byte = _byte_alphabet()
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        for token, token_id in self._ids.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        return pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points (256 and up) back to the space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")
