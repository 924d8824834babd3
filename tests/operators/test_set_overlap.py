import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playstrata.operators.set_overlap import overlapping_sets
from tests.comparison import collect_rows
from tests.records import create_df


@pytest.mark.parametrize("tile_size", [3, 512])
def test_overlapping_sets_match_brute_force(spark, tile_size):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(25), rng.randrange(6))} for _ in range(40)] + [
        {1, 2},
        {3},
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    memberships_df = create_df(spark, "set int, member int", memberships)
    assert collect_rows(overlapping_sets(memberships_df, tile_size)) == expected


def test_member_shared_by_all_sets_does_not_produce_all_pairs(spark):
    member_column = F.explode(F.array(F.lit(-1), F.floor(F.col("id") / 2))).alias(
        "member"
    )
    memberships_df = spark.range(100_000).select(
        F.col("id").alias("set"), member_column
    )
    assert overlapping_sets(memberships_df).count() == 50_000
