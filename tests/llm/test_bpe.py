from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playstrata.llm import vocabularies
from playstrata.llm.bpe import BpeModel, BpeTokenizer
from playstrata.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, values_by_id

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "aaa",
    "The",
    "é",
    "£",
    "я",
    "語",
    "'",
    "'s",
    "'ll",
    "7",
    "!",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\u0301",
)
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def model() -> BpeModel:
    return BpeModel(
        Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )


def encode(model: BpeModel, texts: list[str]) -> pa.Array:
    ids, offsets = model.encoder.encode(pa.array(texts, pa.string()))
    return pa.ListArray.from_arrays(offsets, ids)


@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
@settings(max_examples=400, deadline=None, database=None)
def test_encode_matches_reference_tokenizer_and_round_trips(
    model, library_tokenizer, texts
):
    ids = encode(model, texts)
    assert ids.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert model.decode(ids).to_pylist() == texts


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
@settings(deadline=None, database=None)
def test_decode_matches_reference_tokenizer(model, library_tokenizer, ids):
    decoded = model.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_cache_eviction_does_not_change_encoding(model, library_tokenizer, monkeypatch):
    monkeypatch.setattr(vocabularies, "_CACHE_BYTES", 1000)
    for text in (generate_text(1, 200), generate_text(2, 200)):
        assert encode(model, [text]).to_pylist() == [library_tokenizer.encode(text).ids]


def test_round_trips_edge_case_long_and_duplicate_texts(spark, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(2, 30),
        generate_text(2, 30),
    ]
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    encoded_df = documents(spark, texts).withColumn("ids", tokenizer.encode("text"))
    decoded_df = encoded_df.withColumn("text", tokenizer.decode("ids"))
    assert values_by_id(encoded_df, "ids") == [
        library_tokenizer.encode(t or "").ids for t in texts
    ]
    assert values_by_id(decoded_df, "text") == [text or "" for text in texts]
    assert (
        documents(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_round_trip_returns_ids_and_text_from_single_encoding_pass(
    spark, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 5) for seed in range(1100))]
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    docs_df = (
        documents(spark, texts)
        .coalesce(1)
        .withColumn("trip", tokenizer.round_trip("text"))
    )
    result_df = docs_df.select("doc_id", "trip.*")
    assert values_by_id(result_df, "ids") == [
        library_tokenizer.encode(t or "").ids for t in texts
    ]
    assert values_by_id(result_df, "decoded") == [text or "" for text in texts]
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("round_trip(")
        == 1
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**6, 65],)], "ids array<bigint>"
    )
    decoded_df = ids_df.select(
        BpeTokenizer(spark, resolve_tokenizer_path(BYTE_BPE_FILE)).decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "ab"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeModel(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
                encoding="utf-8"
            )
        )
