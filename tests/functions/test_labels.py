import pytest
from pyspark.sql import functions as F

from playstrata.functions.labels import Band, bucketize, recode
from tests.comparison import collect_values
from tests.records import create_df


def test_bucketize_uses_first_matching_band(spark):
    bands = [Band("low", 1, 5), Band("wide", high=9, inclusive=False)]
    df = create_df(spark, "n int", [(0,), (1,), (5,), (8,), (9,), (None,)])
    labels = collect_values(df.select(bucketize(F.col("n"), bands, "none")))
    assert labels == ["wide", "low", "low", "wide", "none", "none"]


def test_recode_returns_default_for_empty_mapping(spark):
    df = create_df(spark, "code string", [("E",), (None,)])
    assert collect_values(df.select(recode(F.col("code"), {}, "other"))) == [
        "other",
        "other",
    ]


def test_band_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="starts above"):
        Band("backwards", 5, 1)
