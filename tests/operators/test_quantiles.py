import random

import numpy as np

from playstrata.operators.quantiles import exact_quantiles
from tests.comparison import assert_same_rows, collect_rows
from tests.records import create_df


def test_quantile_interpolation_matches_numpy(spark, key):
    rng = random.Random(5)
    values_by_key = {
        "a": [rng.randrange(-10, 30) / 4 for _ in range(201)],
        "b": [1.0, 2.0],
        "c": [7.0],
        "d": [0.1] * 5,
    }
    rows = [
        (group_key, value)
        for group_key, values in values_by_key.items()
        for value in [*values, None]
    ]
    rows += [(None, 1.0), ("e", None)]
    probabilities = {"least": 0, "q1": 0.25, "p99": 0.99, "most": 1}
    result_df = exact_quantiles(
        create_df(spark, "key string, x double", rows), key, "x", probabilities
    )
    expected = [
        (group_key, len(values), *np.quantile(values, list(probabilities.values())))
        for group_key, values in values_by_key.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)
