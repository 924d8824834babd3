import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata.llm import packing
from playstrata.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from playstrata.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
)


def collect_packed_pieces(docs_df, **options) -> list:
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), **options
    ).collect()
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def decode_token_ids(rows) -> list[int]:
    return np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()


@pytest.mark.parametrize("seed", range(20))
def test_splits_minimize_total_cost(seed):
    rng, window = random.Random(seed), 20
    positions = [0, *accumulate(rng.randint(1, window) for _ in range(60))]
    penalties = {position: rng.choice([0, 3, 15]) for position in positions}
    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = penalties[end] + min(
            cost + window - (end - start)
            for start, cost in min_costs.items()
            if end - start <= window
        )
    splits = find_optimal_splits(positions, list(penalties.values()), window)
    assert all(0 < end - start <= window for start, end in pairwise(splits))
    cost = sum(
        window - (end - start) + penalties[end] for start, end in pairwise(splits)
    )
    assert cost == min_costs[positions[-1]]


def test_packs_every_token_once_and_in_order(spark, library_tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "_DOCUMENTS_PER_RANGE", 40)
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_text(0, 30_000)]
    texts += [generate_text(seed, 5 * seed) for seed in range(150)]
    pieces = collect_packed_pieces(
        documents(spark, texts).repartition(5), run_bytes=100_000
    )
    expected = [[*library_tokenizer.encode(text or "").ids, 0] for text in texts]
    assert decode_token_ids(pieces) == [
        token_id for ids in expected for token_id in ids
    ]
    for piece in pieces:
        assert (
            decode_token_ids([piece])
            == expected[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        end_offsets = list(accumulate(piece.length for piece in sequence))
        assert [piece.offset for piece in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 1024
    assert sum(map(len, expected)) > 0.97 * 1024 * len(sequences)
    assert (
        collect_packed_pieces(documents(spark, texts).coalesce(1), run_bytes=100_000)
        == pieces
    )


def test_splits_documents_only_at_sentence_boundaries(spark, library_tokenizer):
    sentence = "The cat sat on the mat."
    unsplit_pieces = collect_packed_pieces(
        documents(spark, [" ".join([sentence] * 17)] * 6),
        layout=PackingConfig(window=128),
    )
    assert [piece.start for piece in unsplit_pieces] == [0] * 6
    *split_pieces, _ = collect_packed_pieces(
        documents(spark, [" ".join([sentence] * 99)]), layout=PackingConfig(window=128)
    )
    assert split_pieces and all(
        library_tokenizer.decode(decode_token_ids([piece])).endswith("mat.")
        for piece in split_pieces
    )


def test_packs_rows_with_null_and_duplicate_doc_ids(spark):
    pieces = collect_packed_pieces(
        create_documents_df(
            spark, [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (-3, None)]
        )
    )
    assert [piece.doc_id for piece in pieces] == [None, -3, 1, 1, 1]
    assert decode_token_ids(pieces) == [66, 0, 0, 64, 0, 64, 0, 65, 0]


def test_empty_input_returns_no_pieces(spark):
    assert collect_packed_pieces(documents(spark, [])) == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = documents(spark, ["a a a a a", "b b b"])
    config = PackingConfig(window=8, separator=9)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), config), 8
    )
    assert [
        (row.n_tokens, decode_token_ids([row]))
        for row in sorted(sequences_df.collect())
    ] == [
        (6, [64, 257, 257, 257, 257, 9, 0, 0]),
        (4, [65, 275, 275, 9]),
    ]


def test_packing_balances_partitions_with_single_shuffle(spark):
    docs_df = spark.range(16 * 2048).select(
        F.col("id").alias("doc_id"), F.lit("Hi.").alias("text")
    )
    pieces_df = pack_documents(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE))
    assert (
        pieces_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    partition_sizes = [
        row["count"]
        for row in pieces_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 1.75 * sum(
        partition_sizes
    ) / len(partition_sizes)
