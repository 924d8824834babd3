import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata.llm.fingerprints import OnePermutationMinHash, as_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    values_by_id,
)


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        set(zip(*(text.split()[i:] for i in range(5)))) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, minhash, pairs) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array([row[0] for row in pairs_df.select(similarity).collect()])


@pytest.mark.parametrize(("words", "bits"), [(16, 4), (60, 1), (1500, 4), (1500, 16)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, words, bits):
    texts = [generate_text(seed, words) for seed in range(120)]
    pairs = [
        (text, replace_words(text, n, 1 + n * words // 1000))
        for n, text in enumerate(texts)
    ]
    estimates = estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs)
    errors = estimates - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    pairs = [
        (f"{generate_text(n, n)} one", f"{generate_text(n + 500, n)} other")
        for n in range(100)
    ]
    estimates = estimate_similarities(spark, OnePermutationMinHash(), pairs)
    assert estimates.min() == 0 and estimates.max() < 0.08


def test_similarity_ignores_case_and_whitespace(spark):
    pairs = [("A b\n c  D e f", " a B c d\te F "), (None, ""), ("", " \n")]
    assert estimate_similarities(spark, OnePermutationMinHash(), pairs).tolist() == [
        1,
        1,
        1,
    ]


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = generate_text(1, 50_000)
    pair = (
        f"{prefix} {generate_text(2, 50_000)}",
        f"{prefix} {generate_text(3, 50_000)}",
    )
    assert estimate_similarities(spark, OnePermutationMinHash(), [pair])[
        0
    ] == pytest.approx(1 / 3, abs=0.1)


def test_fingerprints_edge_case_and_duplicate_texts_without_python_udf_or_shuffle(
    spark,
):
    fingerprint = as_hex(OnePermutationMinHash().fingerprint("text"))
    signatures_df = documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]).withColumn(
        "signature", fingerprint
    )
    signatures = values_by_id(signatures_df, "signature")
    assert signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) :]
    assert {len(signature) for signature in signatures} == {256} and len(
        set(signatures)
    ) == len(EDGE_CASE_TEXTS) - 3
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange" not in plan
    assert documents(spark, []).select(fingerprint).collect() == []


def test_similarity_is_null_for_null_fingerprint(spark):
    minhash = OnePermutationMinHash()
    null_fingerprint = F.lit(None).cast("array<bigint>")
    similarity = minhash.likeness(minhash.fingerprint("text"), null_fingerprint)
    assert documents(spark, ["a"]).select(similarity).first()[0] is None


def test_bins_must_be_a_power_of_two():
    with pytest.raises(ValueError, match="powers of two"):
        OnePermutationMinHash(bins=100)
