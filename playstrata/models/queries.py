"""Entry points that train and apply each model on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playstrata.models import bots, churn, durations, recommendations, segments
from playstrata.sources.tables import PLAYERS_ACTIVITY, read_activity_and_games

# By default, the predictive models train on sessions started before this UTC date.
CUT_OFF = date(2024, 4, 1)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's play style and one of five segments, a finer grouping than levels."""
    return segments.segment_players(PLAYERS_ACTIVITY.read(spark, data_dir))


def bot_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's bot signals and combined score."""
    return bots.score_accounts(PLAYERS_ACTIVITY.read(spark, data_dir))


def churn_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return each recently active player's two-week churn probability and actual outcome."""
    return churn.predict_churn(PLAYERS_ACTIVITY.read(spark, data_dir), cut_off)


def session_duration_model(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict session durations from ``cut_off`` onward, as of each session's start.

    Sessions that are still open also get an estimate.
    """
    return durations.predict_durations(
        *read_activity_and_games(spark, data_dir), cut_off
    )


def game_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend ten unplayed games per player, based on other players' game transitions."""
    return recommendations.recommend_games(
        *read_activity_and_games(spark, data_dir), cut_off
    )
