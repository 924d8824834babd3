"""Session duration prediction from features available at session start."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import minutes_between, utc_date
from playstrata.operators.joins import lookup
from playstrata.operators.rows import evaluate_once
from playstrata.operators.timing import filter_valid_start_time
from playstrata.plans.silver import build_game_dimension
from playstrata.schemas import SESSION_MINUTES_RANGE
from playstrata.sources.scratch import materialize, materialize_with_aggregate

# Pseudo-counts per factor, in fitting order. Each effect is shrunk as if its group had this many
# extra zero-residual sessions, which keeps rare games and players close to the genre estimate.
_SHRINKAGE = {"PlayMode": 10, "Genre": 10, "GameID": 20, "PlayerID": 20}


def predict_durations(
    activity: DataFrame, games: DataFrame, cut_off: date
) -> DataFrame:
    """Return ``predicted_minutes`` for records started on or after ``cut_off``, even if still open.

    Log duration is modelled as a baseline plus one effect each for play mode, genre, game and
    player, fitted on earlier sessions within ``SESSION_MINUTES_RANGE``. Effects are stored as
    tables rather than a coefficient vector, so game and player cardinality is not limited.
    """
    min_minutes, max_minutes = SESSION_MINUTES_RANGE
    genres = build_game_dimension(games, "Genre")
    sessions = filter_valid_start_time(activity).withColumn(
        "actual_minutes", evaluate_once(minutes_between("StartTime", "EndTime"))
    )
    is_training = utc_date("StartTime") < F.lit(cut_off)

    training = (
        sessions.filter(
            is_training & F.col("actual_minutes").between(min_minutes, max_minutes)
        )
        .groupBy("PlayMode", "GameID", "PlayerID")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(F.log("actual_minutes")).alias("log_total"),
        )
    )
    training, baseline = materialize_with_aggregate(
        lookup(training, genres, "GameID", "left"),
        F.sum("log_total") / F.sum("sessions"),
    )
    intercept = F.lit(baseline or math.log(min_minutes * max_minutes) / 2)
    training = training.withColumn("estimate", intercept)
    holdout = lookup(sessions.filter(~is_training), genres, "GameID", "left")
    holdout = holdout.withColumn("estimate", intercept)
    for factor, shrinkage in _SHRINKAGE.items():
        effects = materialize(
            training.groupBy(factor).agg(_mean_residual(shrinkage).alias("effect"))
        )
        training = _apply_effects(training, effects, factor)
        holdout = _apply_effects(holdout, effects, factor)

    predicted = F.least(
        F.greatest(F.exp("estimate"), F.lit(min_minutes)), F.lit(max_minutes)
    )
    return holdout.select(
        "SessionID", "StartTime", "actual_minutes", predicted.alias("predicted_minutes")
    )


def _mean_residual(shrinkage: int) -> Column:
    residual = F.col("log_total") - F.col("sessions") * F.col("estimate")
    return F.sum(residual) / (F.sum("sessions") + shrinkage)


def _apply_effects(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0))
    return (
        lookup(df, effects, factor, "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )
