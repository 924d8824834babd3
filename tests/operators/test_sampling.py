from collections import Counter

from pyspark.sql import functions as F

from playstrata.operators import sampling
from playstrata.operators.joins import lookup
from playstrata.operators.sampling import stratified_sample
from tests.comparison import collect_rows
from tests.records import create_df

ROWS = (
    [("a", n) for n in range(1000)]
    + [("a", -1)] * 1000
    + [(None, None)] * 7
    + [("b", 1)]
)


def collect_stratified_sample(spark, rows, seed, **options):
    df = create_df(spark, "stratum string, value int", rows)
    return collect_rows(
        stratified_sample(df, "stratum", lambda n: F.ceil(n / 5), seed, **options)
    )


def test_sample_sizes_are_exact_and_duplicates_are_sampled_individually(spark):
    sample = collect_stratified_sample(spark, ROWS, seed=0)
    weight_counts = Counter((stratum, weight) for stratum, _, weight in sample)
    assert weight_counts == {("a", 5.0): 400, (None, 3.5): 2, ("b", 1.0): 1}
    sampled_counts = Counter(row[:2] for row in sample)
    assert sampled_counts <= Counter(ROWS)
    assert 160 < sampled_counts["a", -1] < 240


def test_sample_depends_on_seed_but_not_row_order(spark):
    assert (
        collect_stratified_sample(spark, ROWS, seed=1)
        == collect_stratified_sample(spark, ROWS[::-1], seed=1)
        != collect_stratified_sample(spark, ROWS, 2)
    )


def test_underestimated_threshold_does_not_change_sample(spark):
    assert collect_stratified_sample(
        spark, ROWS, seed=1, margin=-0.4
    ) == collect_stratified_sample(spark, ROWS, seed=1)


def test_prefilter_keeps_join_input_close_to_sample_size(spark, monkeypatch):
    join_input_counts = []

    def lookup_spy(df, *args):
        if "wide" in df.columns:
            join_input_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(sampling, "lookup", lookup_spy)
    input_df = spark.range(50_000).selectExpr("id % 2 AS stratum", "id % 45000 AS wide")
    assert (
        stratified_sample(input_df, "stratum", lambda n: F.ceil(n / 100), 0).count()
        == 500
    )
    assert len(join_input_counts) == 1 and join_input_counts[0] < 700
