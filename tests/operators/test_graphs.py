import random

import numpy as np
import pytest

from playstrata.operators.graphs import connected_components, page_rank
from tests.brute_force import solve_page_rank
from tests.comparison import collect_rows
from tests.records import create_df


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, 299) for spoke in range(200, 299)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
        *[(600, 600), (601, 602), (602, 601)],
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_rows(connected_components(create_df(spark, "a int, b int", edges)))
        == expected
    )


def test_page_rank_handles_split_hub_dangling_nodes_rank_sink_and_isolated_node(spark):
    rng = random.Random(4)
    weights = {
        (rng.randrange(20), rng.randrange(30)): rng.randint(1, 9) for _ in range(60)
    }
    weights |= {(0, spoke): 1 for spoke in range(1, 31)} | {(30, 31): 1, (31, 30): 1}
    nodes = range(33)
    ranks_df = page_rank(
        create_df(spark, "node int", [(node,) for node in nodes]),
        create_df(
            spark,
            "source int, target int, weight int",
            [(*edge, weights[edge]) for edge in weights],
        ),
        edges_per_slice=8,
    )
    actual = dict(collect_rows(ranks_df))
    assert actual == pytest.approx(solve_page_rank(nodes, weights), rel=0.001)
    assert np.sum(list(actual.values())) == pytest.approx(1)


def test_page_rank_requires_damping_below_one(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(spark.range(1), spark.range(1), damping=1)
