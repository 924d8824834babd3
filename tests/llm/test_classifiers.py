"""Tests for the quality and toxicity classifiers. Low-quality and toxic examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playstrata.llm import quality
from playstrata.llm.quality import fit_quality_model
from playstrata.llm.toxicity import fit_toxicity_model
from playstrata.llm.training import sample_labelled_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    values_by_id,
)

LOW_QUALITY_TEXT = " ".join(
    f"{word.upper()}$$$" for word in generate_text(0, 70).split()
)
INSULTS = ("blockhead", "nitwit", "numbskull")
MODEL_FITTERS = [fit_quality_model, fit_toxicity_model]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def insert_at_random_position(text: str, fragment: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randint(0, len(words)), fragment)
    return " ".join(words)


def fit_on_examples(spark, fit, examples):
    texts, labels = zip(*examples)
    return fit(
        documents(spark, texts), create_labels_df(spark, enumerate(labels)), "label"
    )


def scores(spark, model, texts) -> list[float]:
    return values_by_id(
        documents(spark, texts).withColumn("score", model.score("text")), "score"
    )


def spoilt_or_clean(seed: int) -> tuple[str, int]:
    text = generate_text(seed, 100 + 7 * (seed % 100))
    return (
        (text, 1)
        if seed % 3
        else (insert_at_random_position(text, LOW_QUALITY_TEXT, seed), 0)
    )


def rude_or_polite(seed: int) -> tuple[str, int]:
    """Generate a labelled example. Toxic texts contain an insult or the skip-gram "get _ lost"."""
    text = generate_text(seed, 120)
    filler_word = generate_text(-seed, 1)
    fragment, label = [
        (f"{INSULTS[seed % 3].upper()}!", 1),
        (f"get {filler_word} lost", 1),
        *[(f"lost {filler_word} get", 0)] * 2,
        (filler_word, 0),
    ][seed % 5]
    return insert_at_random_position(text, fragment, seed), label


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_on_examples(spark, fit_quality_model, map(spoilt_or_clean, range(300)))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_on_examples(spark, fit_toxicity_model, map(rude_or_polite, range(600)))


@pytest.mark.parametrize(
    ("name", "example"),
    [("quality_model", spoilt_or_clean), ("toxicity_model", rude_or_polite)],
)
def test_classifies_held_out_texts(spark, request, name, example):
    texts, labels = zip(*map(example, range(1000, 1200)))
    predicted = np.array(scores(spark, request.getfixturevalue(name), texts)) >= 0.3
    assert (predicted == labels).mean() >= 0.97


def test_attention_detects_low_quality_passage_at_end_of_long_text(
    spark, quality_model
):
    clean_text = generate_text(1, 3000)
    clean_score, noisy_score = scores(
        spark, quality_model, [clean_text, f"{clean_text} {LOW_QUALITY_TEXT}"]
    )
    assert clean_score > 0.7 > 0.3 > noisy_score
    weights_df = documents(spark, [f"{clean_text} {LOW_QUALITY_TEXT}"]).select(
        quality_model.passage_weights("text")
    )
    weights = weights_df.first()[0]
    assert sum(weights) == pytest.approx(1) and sum(weights[-2:]) > 0.5


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = quality.bags_of(pa.array([generate_text(1, 200), LOW_QUALITY_TEXT, None]))
    initial_model = quality._init_model(bags.features.shape[1], rng)
    model = initial_model._replace(output=rng.normal(size=32))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        logits = model.run(bags).pooled @ model.output + model.output_bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(model, model.gradient(bags, labels), strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )
        weights -= step


def test_detects_insult_at_end_of_long_text(spark, toxicity_model):
    clean_text = " ".join(f"word{i}" for i in range(50_000))
    clean_score, toxic_score = scores(
        spark, toxicity_model, [clean_text, f"{clean_text} “{INSULTS[0]}”"]
    )
    assert clean_score < 0.3 < toxic_score


def test_toxicity_model_generalizes_to_unseen_word_forms(spark):
    def make_example(seed: int) -> tuple[str, int]:
        is_toxic = seed % 4 == 0
        stem = "dummkopf" if is_toxic else "nachbar"
        return insert_at_random_position(
            generate_text(seed, 80), f"{stem}{seed}en {stem}{seed}s", seed
        ), int(is_toxic)

    model = fit_on_examples(spark, fit_toxicity_model, map(make_example, range(100)))
    texts, labels = zip(*map(make_example, range(1000, 1040)))
    assert [int(score >= 0.3) for score in scores(spark, model, texts)] == list(labels)


def test_toxicity_weights_are_sparse(toxicity_model):
    assert 4 <= len(toxicity_model.weights) < 300


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_scores_edge_case_long_and_duplicate_texts(spark, request, name):
    model = request.getfixturevalue(name)
    actual = scores(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 100_000),
            LOW_QUALITY_TEXT,
            LOW_QUALITY_TEXT,
        ],
    )
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1] and actual[-1] == actual[-2]
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("fit", MODEL_FITTERS)
def test_score_defaults_to_one_half_without_training_data(spark, fit):
    model = fit(documents(spark, []), create_labels_df(spark, [(1, 1)]), "label")
    assert scores(spark, model, EDGE_CASE_TEXTS) == [0.5] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("fit", MODEL_FITTERS)
def test_fits_on_single_class_edge_case_texts(spark, fit):
    model = fit_on_examples(spark, fit, [(text, 0) for text in EDGE_CASE_TEXTS])
    assert max(scores(spark, model, EDGE_CASE_TEXTS)) < 0.3


def test_sampling_handles_null_and_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    )
    sample = sample_labelled_examples(docs_df, labels_df, "label", 10, 100)
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["a", ""], [1, 0])


def test_sampling_is_bounded_and_deterministic_without_truncating_texts(spark):
    texts = [generate_text(seed, 20) for seed in range(300)]
    docs_df = documents(spark, texts)
    labels_df = create_labels_df(spark, ((n, n % 2) for n in range(300)))
    row_limited = sample_labelled_examples(docs_df, labels_df, "label", 40, 10**6).texts
    byte_limited = sample_labelled_examples(
        docs_df, labels_df, "label", 40, 1000
    ).texts.to_pylist()
    assert len(row_limited) == 40
    assert (
        row_limited
        == sample_labelled_examples(
            docs_df.repartition(3), labels_df, "label", 40, 10**6
        ).texts
    )
    assert 800 < len("".join(byte_limited).encode()) <= 1000 and set(
        byte_limited
    ) < set(texts)
