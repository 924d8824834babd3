"""Heuristic bot detection for player accounts.

No labels are available, so the score is a fixed weighted sum of three signals. Each signal ranges
from 0 to 1 and is returned with the score to support manual review.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import DAY
from playstrata.operators.joins import lookup
from playstrata.operators.rows import filter_not_null
from playstrata.operators.timing import filter_valid_start_time
from playstrata.sources.scratch import materialize

_SIGNAL_WEIGHTS = {"clock_spread": 0.4, "silent_share": 0.4, "earnings_anomaly": 0.2}

# Signals get half weight at this session count and approach full weight as the count grows.
_SHRINKAGE_SESSIONS = 10

# The earnings anomaly saturates at this many standard deviations from a game's mean.
_ANOMALY_Z_SCORE = 3


def score_accounts(activity: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute each player's bot signals and ``bot_score``, flagging scores that meet ``threshold``.

    - ``clock_spread`` is the circular variance of session start times over 24 hours: 0 for a
      constant start time, regardless of time zone, and 1 for uniformly distributed starts.
    - ``silent_share`` is the fraction of sessions without a chat message.
    - ``earnings_anomaly`` measures how far currency earned deviates from the per-game mean.

    Records with the same player, game and start time are deduplicated into a single session.
    """
    per_game = materialize(_aggregate_by_player_game(activity))
    mean = F.try_divide(F.sum("earned"), F.sum("earning_sessions"))
    variance = (
        F.try_divide(F.sum("earned_squared"), F.sum("earning_sessions")) - mean * mean
    )
    game_stats = per_game.groupBy("GameID").agg(
        mean.alias("mean"), F.when(variance > 1e-9, F.sqrt(variance)).alias("deviation")
    )

    sessions = F.sum("sessions")
    z_score_sum = (F.col("earned") - F.col("earning_sessions") * F.col("mean")) / F.col(
        "deviation"
    )
    mean_z_score = _safe_divide(F.sum(z_score_sum), F.sum("earning_sessions"))
    signals = (
        lookup(per_game, game_stats, "GameID", "left")
        .groupBy("PlayerID")
        .agg(
            sessions.alias("sessions"),
            _clamp_to_unit_interval(
                1 - F.hypot(F.sum("east"), F.sum("north")) / sessions
            ).alias("clock_spread"),
            _safe_divide(F.sum("silent_sessions"), F.sum("chat_sessions")).alias(
                "silent_share"
            ),
            _clamp_to_unit_interval(F.abs(mean_z_score) / _ANOMALY_Z_SCORE).alias(
                "earnings_anomaly"
            ),
        )
    )
    shrinkage = F.col("sessions") / (F.col("sessions") + _SHRINKAGE_SESSIONS)
    score = shrinkage * sum(
        weight * F.col(signal) for signal, weight in _SIGNAL_WEIGHTS.items()
    )
    return signals.withColumns({"bot_score": score, "is_suspect": score >= threshold})


def _aggregate_by_player_game(activity: DataFrame) -> DataFrame:
    sessions = (
        filter_valid_start_time(filter_not_null(activity, "PlayerID"))
        .groupBy("PlayerID", "GameID", "StartTime")
        .agg(
            F.max("ChatMessagesSent").alias("messages"),
            F.max("CurrencyEarned").alias("currency"),
        )
    )
    angle = F.unix_seconds("StartTime") % DAY * (2 * math.pi / DAY)
    log_earned = F.when(F.col("currency") >= 0, F.log1p("currency"))
    return sessions.groupBy("PlayerID", "GameID").agg(
        F.count("*").alias("sessions"),
        F.sum(F.sin(angle)).alias("east"),
        F.sum(F.cos(angle)).alias("north"),
        F.count("messages").alias("chat_sessions"),
        F.count_if(F.col("messages") == 0).alias("silent_sessions"),
        F.count(log_earned).alias("earning_sessions"),
        F.sum(log_earned).alias("earned"),
        F.sum(log_earned * log_earned).alias("earned_squared"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0))


def _clamp_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0)), F.lit(1))
