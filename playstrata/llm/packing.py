"""Pack documents into training sequences, preserving order and splitting at natural boundaries.

Documents are concatenated into one token stream ordered by doc_id. Dynamic programming picks the
window boundaries that minimise padding plus the penalties for splitting inside a document. A
monotonic queue tracks the best previous split within one window, so it runs in linear time.

The stream is divided into runs of whole documents, each solved exactly in its own task. This bounds
memory and costs at most one partially filled window out of the thousands in a run.
"""

import re
from collections import deque
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.llm.arrays import expand_group_indices, split_bytes
from playstrata.llm.columns import (
    range_partition_id,
    compute_range_bounds,
    text_or_empty,
)
from playstrata.llm.vocabularies import CachedWordEncoder, make_cached_worker_loader
from playstrata.session import parallelism

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ID_BYTES = 4
_DOCUMENTS_PER_RANGE = 2048
_RANGES_PER_TASK = 16
_RANGE_SHIFT = 44

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]”»]*\Z""")
_LINE_END_PATTERN = re.compile(r"[\n。！？]\Z")


class PackingConfig(NamedTuple):
    """Maximum sequence length, document separator token id and split penalties.

    Each penalty is the number of padding tokens worth adding to avoid that kind of split.
    """

    window: int = 1024
    separator: int = 0
    between_sentences_penalty: int = 8
    within_sentence_penalty: int = 40


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: PackingConfig = PackingConfig(),
    run_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Split ``docs`` (doc_id, text) into pieces and assign each piece to a sequence.

    Each document is encoded with the byte-level tokenizer and followed by the separator. Every
    token belongs to exactly one piece. A piece has its ``doc_id``, its ``start`` and ``length``
    within the document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and
    its ``ids`` as little-endian 32-bit integers. Sequence ids increase in document order, with gaps
    between runs.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Every
    row is packed: duplicate doc_ids are ordered by text, and null ids sort first. Other columns are
    ignored, and empty input gives empty output. The result depends only on the input rows. Texts
    are shuffled once and tokenized once, about ``run_bytes`` at a time.
    """
    if layout.window < 1:
        raise ValueError("A window must hold at least one token")
    get_packer = make_cached_worker_loader(
        docs.sparkSession, tokenizer_path, partial(_Packer, layout=layout)
    )
    range_bounds = compute_range_bounds(docs, "doc_id", _DOCUMENTS_PER_RANGE)
    num_tasks = max(
        parallelism(docs.sparkSession), len(range_bounds) // _RANGES_PER_TASK
    )
    # Assign ranges to partitions round-robin. Hash partitioning so few keys would cause skew.
    texts = docs.select(
        range_partition_id("doc_id", range_bounds).alias("range"),
        F.col("doc_id").cast("bigint"),
        text_or_empty("text").alias("text"),
    ).repartitionById(min(num_tasks, len(range_bounds) or 1), "range")
    preceding_rows = Window.partitionBy("range").orderBy("doc_id", "text")
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    position = F.coalesce(
        F.sum(F.octet_length("text") + 1).over(preceding_rows), F.lit(0)
    )
    return (
        texts.withColumn("position", position)
        .withColumn("run", F.floor(F.col("position") / run_bytes))
        .groupBy("range", "run")
        .applyInArrow(lambda run: get_packer().pack(run), _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig().window
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens`` and ``ids``, zero-padded to ``window``.

    Sequences whose length is a power of two can be batched separately, so they are not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    num_tokens = F.sum("length")
    padded_size = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(window) * _ID_BYTES
    )
    return pieces.groupBy("sequence_id").agg(
        num_tokens.alias("n_tokens"),
        F.rpad(token_ids, padded_size.cast("int"), F.lit(b"\0")).alias("ids"),
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split ``positions``, including both ends, that minimise padding plus penalties.

    Positions must be ascending and at most ``window`` apart. Total padding is total capacity minus
    the fixed token count, so each window simply costs its capacity plus the penalty at its end.
    """
    predecessors = [0] * len(positions)
    candidates = deque([(0, positions[0], 0)])
    for split_idx in range(1, len(positions)):
        position = positions[split_idx]
        while candidates[0][1] < position - window:
            candidates.popleft()
        cost, _, predecessors[split_idx] = candidates[0]
        cost += window + penalties[split_idx]
        while candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position, split_idx))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[split_idx] for split_idx in reversed(path)]


class _Packer:
    """Worker-side packer that holds the tokenizer and its lookup tables."""

    def __init__(self, tokenizer_json: str, layout: PackingConfig) -> None:
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        if tokenizer.normalizer or not is_byte_level or pre_tokenizer.add_prefix_space:
            raise ValueError("Only plain byte-level tokenizers are supported")
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode_words(words: list[str]) -> list[list[int]]:
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = encoded.ids
            offsets = np.searchsorted(encoded.word_ids, range(len(words) + 1))
            return [
                ids[start:end]
                for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            ]

        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocab = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]
        self._layout = layout
        self._encoder = CachedWordEncoder(encode_words, special_tokens)
        self._ends_line = np.array(
            [bool(_LINE_END_PATTERN.search(text)) for text in vocab]
        )
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in vocab]
        )
        self._starts_with_space = np.array([text[:1].isspace() for text in vocab])

    def pack(self, run: pa.Table) -> pa.Table:
        """Tokenize and pack one run of documents, returning one row per piece."""
        run = run.sort_by("position")
        ids, doc_bounds = self._encoder.encode(run["text"].combine_chunks())
        ids = np.insert(ids, doc_bounds[1:], self._layout.separator)
        doc_bounds += np.arange(len(doc_bounds))
        seq_bounds = np.array(
            find_optimal_splits(
                *self._possible_cuts(ids, doc_bounds), self._layout.window
            )
        )
        piece_bounds = np.union1d(doc_bounds, seq_bounds)
        doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        seq_idx = np.searchsorted(seq_bounds, piece_bounds[:-1], "right") - 1
        # A run has no more sequences than bytes, so offsetting by position prevents id collisions.
        base_seq_id = (run["range"][0].as_py() << _RANGE_SHIFT) + run["position"][
            0
        ].as_py()
        return pa.table(
            {
                "doc_id": run["doc_id"].take(doc_idx),
                "start": piece_bounds[:-1] - doc_bounds[doc_idx],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_idx],
                "sequence_id": base_seq_id + seq_idx,
                "offset": piece_bounds[:-1] - seq_bounds[seq_idx],
                "ids": split_bytes(ids.astype("<u4"), _ID_BYTES * piece_bounds),
            }
        )

    def _possible_cuts(
        self, ids: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return candidate split positions and their penalties.

        Candidates are document and sentence boundaries, plus regular steps in very long sentences.
        """
        window, _, between_sentences, within_sentence = self._layout
        is_sentence_end = (
            self._ends_sentence[ids[:-1]] & self._starts_with_space[ids[1:]]
        )
        penalties = np.full(len(ids) + 1, -1, np.int32)
        penalties[1:-1][is_sentence_end | self._ends_line[ids[:-1]]] = between_sentences
        penalties[doc_bounds] = 0
        sentence_bounds = np.flatnonzero(penalties >= 0)
        step = max(window // 64, 1)
        lengths = np.diff(sentence_bounds)
        sentence_idx, step_idx = expand_group_indices(
            np.where(lengths > window // 16, (lengths - 1) // step, 0)
        )
        penalties[sentence_bounds[sentence_idx] + (step_idx + 1) * step] = (
            within_sentence
        )
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
