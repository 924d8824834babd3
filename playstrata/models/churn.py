"""Churn prediction for recently active players."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import utc_date
from playstrata.operators.rows import filter_not_null
from playstrata.operators.timing import filter_valid_start_time
from playstrata.sources.scratch import materialize_with_aggregate

# A player is active if they had a session in the last 28 days, and churned if none in the next 14.
RECENT_DAYS = 28
HORIZON_DAYS = 14


def build_snapshots(activity: DataFrame, cut_offs: list[date]) -> DataFrame:
    """Build point-in-time features and ``churned`` labels for active players per ``cut_off``."""
    active_days = (
        filter_valid_start_time(filter_not_null(activity, "PlayerID"))
        .select("PlayerID", utc_date("StartTime").alias("day"))
        .distinct()
    )
    days_ago = F.datediff("cut_off", "day")
    lookback_days = F.when(days_ago >= 1, days_ago)

    def count_active_days(window_days: int) -> Column:
        return F.count_if(lookback_days <= window_days)

    recency = F.min(lookback_days)
    tenure = F.max(lookback_days)
    smoothed_gap = (tenure - recency + 7) / F.count(lookback_days)
    features = {
        "idle": recency,
        "tenure": tenure,
        "overdue": recency / smoothed_gap,
        "days_in_week": count_active_days(7),
        "days_recently": count_active_days(RECENT_DAYS),
        "days_ever": F.count(lookback_days),
    }
    return (
        active_days.withColumn("cut_off", F.explode(F.lit(cut_offs)))
        .groupBy("PlayerID", "cut_off")
        .agg(
            (~F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
            *(F.log1p(value).alias(name) for name, value in features.items()),
        )
        .filter(F.col("days_recently") > 0)
    )


def predict_churn(activity: DataFrame, cut_off: date) -> DataFrame:
    """Return each active player's ``churn_probability`` at ``cut_off`` and ``churned`` label.

    A logistic regression is trained on the snapshot one horizon earlier, whose labels are all known
    by the cut-off. If that snapshot lacks either class, all players get its smoothed churn rate.
    """
    is_training = F.col("cut_off") < F.lit(cut_off)
    snapshots, (num_examples, num_churned) = materialize_with_aggregate(
        build_snapshots(activity, [cut_off - timedelta(days=HORIZON_DAYS), cut_off]),
        F.struct(F.count_if(is_training), F.count_if(is_training & F.col("churned"))),
    )
    if num_churned in (0, num_examples):
        scored = snapshots.withColumn(
            "churn_probability", F.lit((num_churned + 1) / (num_examples + 2))
        )
    else:
        features = snapshots.drop("PlayerID", "cut_off", "churned").columns
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
            snapshots
        )
        training = vectors.filter(is_training).withColumn(
            "label", F.col("churned").cast("double")
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=0.01,
            tol=0.001,
            predictionCol="churn_probability",
        )
        scored = regression.fit(training).transform(vectors)
    return scored.filter(~is_training).select(
        "PlayerID", "churned", "churn_probability"
    )
