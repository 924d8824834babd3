import math

import numpy as np
import pytest

from playstrata.llm.metric_tree import BestFirstSearch, build_tree
from playstrata.llm.vector_search import build_index
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidates = (item for item in vectors.items() if item[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def table(spark, rows, element_type: str = "bigint"):
    schema = f"vec_id bigint, embedding array<{element_type}>"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def generate_clustered_vectors(seed: int, size: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (25, 6))
    return centres[rng.integers(25, size=size)] + rng.integers(
        -spread, spread + 1, (size, 6)
    )


@pytest.mark.parametrize("spread", [0, 1, 10])
def test_tree_search_is_exact_and_prunes_most_dot_products(spread):
    points = generate_clustered_vectors(spread, 3000, spread)
    ids = np.random.default_rng(0).permutation(len(points))
    search = BestFirstSearch(*build_tree(ids, points, 16), ids[:60], points[:60], 7)
    vectors = dict(zip(ids.tolist(), points.tolist()))
    expected = brute_force_top_k(
        {vec_id: vectors[vec_id] for vec_id in ids[:60].tolist()}, vectors, 7
    )
    assert sorted(zip(*search.run(True))) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    assert search.products < 0.35 * 60 * len(points)


def test_search_is_exact_across_trees_and_blocks_with_duplicates_and_ties(spark):
    points = np.random.default_rng(0).integers(-3, 4, (600, 5)).tolist()
    vectors = dict(enumerate([*points, *[[3, 3, 0, 0, 1]] * 300, [0] * 5], -150))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    index = build_index(table(spark, vectors.items()), tree_size=200, page_size=8)
    result_df = index.search(table(spark, queries.items()), 20, block_queries=40)
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 20)


def test_search_handles_invalid_rows_duplicate_ids_and_mixed_dimensions(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [0.5, -1.0, 4.0],
        3: [],
        4: [0.0, 0.0],
        5: [-2.0],
    }
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    vectors_df = table(
        spark,
        [*valid_vectors.items(), (1, [1.0, 2.0]), (1, [9.0]), *invalid_rows],
        "float",
    )
    result_df = build_index(vectors_df, tree_size=2).search(vectors_df, 20)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_vectors, valid_vectors, 20
    )


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = {vec_id: [2**30 + 1, 2**30 - 1, vec_id] for vec_id in range(1, 30)}
    vectors_df = table(spark, vectors.items())
    result_df = build_index(vectors_df, page_size=4).search(vectors_df, 3)
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, vectors, 3)


def test_search_returns_self_matches_only_when_requested(spark):
    single_row_df = table(spark, [(1, [2])])
    empty_df = table(spark, [])
    index = build_index(single_row_df)
    assert collect_sorted_rows(index.search(single_row_df, 3, skip_own_id=False)) == [
        (1, 1, 1, 4)
    ]
    assert (
        collect_sorted_rows(index.search(single_row_df, 3))
        == collect_sorted_rows(index.search(empty_df, 3))
        == []
    )
    assert collect_sorted_rows(build_index(empty_df).search(single_row_df, 3)) == []
