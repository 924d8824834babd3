import math
import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playstrata.llm.dart_minhash import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
)
from playstrata.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    create_documents_df,
    values_by_id,
    with_conflicting_columns,
)


def weights_of(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts) -> list[int]:
    weighted_sets, cluster_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and jaccard_similarity(weighted_sets[i], weighted_sets[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def build_edge_case_corpus() -> list[str | None]:
    """Build a corpus of deduplication edge cases.

    Includes a heavily duplicated text, star and chain clusters, pairs near the similarity
    threshold, and texts with a shared passage.
    """
    chain = [generate_text(1, 150)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 2))
    star_center = generate_text(2, 100)
    shared_passage = generate_text(3, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *[generate_text(4, 40)] * 60,
        star_center,
        *(replace_words(star_center, seed, 2) for seed in range(50)),
        *(
            replace_words(generate_text(10 + n // 2, 200), n, n % 2 * (3 + n // 10))
            for n in range(40)
        ),
        *(f"{shared_passage} {generate_text(100 + n, 5 + n)}" for n in range(60)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("scale", [0.001, 1, 300])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    rng, errors = np.random.default_rng(0), []
    for size in range(1, 120, 2):
        elements = np.sort(rng.integers(2**48, size=size, dtype=np.uint64))
        weights = scale * rng.exponential(size=(2, size))
        offsets = np.array([0, size, 2 * size])
        weighted_sets = WeightedSets(
            np.tile(elements, 2), weights.ravel(), offsets, weights.sum(axis=1)
        )
        left_signature, right_signature = compute_signatures(weighted_sets, 256)
        exact_similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
        errors.append((left_signature == right_signature).mean() - exact_similarity)
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.04


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(1, 3), None, generate_text(2, 5000), generate_text(3, 80)]
    batch_signatures = compute_signatures(build_shingle_sets(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_sets(pa.array([text], pa.string()), 5), 64)
            == signature
        ).all()


def test_similarities_match_exact_weighted_jaccard():
    base_text = generate_text(1, 50)
    texts = [
        f"{base_text} {base_text}",
        base_text,
        replace_words(base_text, 1, 3),
        base_text.upper(),
        *EDGE_CASE_TEXTS,
    ]
    actual = build_shingle_sets(pa.array(texts), 5).similarities(
        0, np.arange(len(texts))
    )
    assert actual == pytest.approx(
        [jaccard_similarity(weights_of(texts[0]), weights_of(t)) for t in texts]
    )


@pytest.mark.parametrize(
    "matching",
    [NearDuplicateConfig(), NearDuplicateConfig(block_documents=4, crowded_blocks=2)],
    ids=["whole", "split"],
)
def test_clusters_match_brute_force(spark, matching):
    texts = build_edge_case_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts), matching)
    assert values_by_id(clusters_df, "class_id") == brute_force_clusters(texts)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    long_text = generate_text(1, 80_000)
    prefix = generate_text(2, 40_000)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, 1, 500)),
        (7, f"{prefix} {generate_text(3, 20_000)}"),
        (8, f"{prefix} {generate_text(4, 20_000)}"),
        *[(9, "twice")] * 2,
        (None, "without an id"),
        (11, None),
        (12, ""),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values_by_id(deduplicated_df, "text") == [
        dict(rows)[doc_id] for doc_id in (3, 7, 8, 9, 11)
    ]


def test_duplicate_doc_id_uses_same_text_for_matching_and_output(spark):
    texts = [generate_text(seed, 60) for seed in range(200)]
    selected_text, ignored_text, *_ = sorted(
        texts, key=lambda text: sha256(text.encode()).digest()
    )
    rows = [(1, text, "b") for text in texts]
    rows += [
        (1, selected_text, "a"),
        (2, f"{selected_text} more", "c"),
        (3, ignored_text, "d"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, _position string"
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        (1, selected_text, "a"),
        (3, ignored_text, "d"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
