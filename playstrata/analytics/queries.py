"""Entry points that run the analytics reports on the input tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playstrata.analytics import (
    catalogue,
    engagement,
    games,
    levels,
    load,
    networks,
    players,
)
from playstrata.functions.labels import Band
from playstrata.sources.tables import PLAYERS_ACTIVITY, read_activity_and_games
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse


def custom_level_bands(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[Band] = levels.GAPLESS_LEVEL_BANDS,
) -> DataFrame:
    """Return the level report for custom bands, showing which records move in or out of Unknown."""
    return levels.compare_level_bands(PLAYERS_ACTIVITY.read(spark, data_dir), bands)


def publisher_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each publisher's catalogue size, player count, play time and spend."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    report = catalogue.publisher_metrics(*read_activity_and_games(spark, data_dir))
    warehouse.replace(catalogue.PUBLISHER_TABLE, report)
    return warehouse.read(catalogue.PUBLISHER_TABLE)


def player_profiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the gold table with one lifetime summary per player."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    profiles = players.build_player_profiles(PLAYERS_ACTIVITY.read(spark, data_dir))
    warehouse.replace(players.PROFILES_TABLE, profiles)
    return warehouse.read(players.PROFILES_TABLE)


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's playing, AFK and queue time, and enemies defeated per death."""
    return catalogue.game_scorecard(*read_activity_and_games(spark, data_dir))


def genre_rating_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold measures by genre, rating and level band, with all subtotals."""
    return catalogue.genre_rating_level_cube(*read_activity_and_games(spark, data_dir))


def top_games_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by play time for each genre and week."""
    return catalogue.rank_weekly_games_by_genre(
        *read_activity_and_games(spark, data_dir)
    )


def release_age_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player count and session duration by genre and years since release."""
    return catalogue.release_age_engagement(*read_activity_and_games(spark, data_dir))


def session_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail session durations per game to complement the gold averages."""
    return games.duration_percentiles(PLAYERS_ACTIVITY.read(spark, data_dir))


def experience_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with unusually high experience for their game, to flag possible cheating."""
    return games.experience_outliers(PLAYERS_ACTIVITY.read(spark, data_dir))


def game_economy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currency earned, spent and in circulation per game and day, to detect inflation."""
    return games.daily_economy(PLAYERS_ACTIVITY.read(spark, data_dir))


def game_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by experience for each game."""
    return games.leaderboards(PLAYERS_ACTIVITY.read(spark, data_dir))


def game_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of games that share two or more players, for cross-promotion and bundles."""
    return games.audience_overlap(PLAYERS_ACTIVITY.read(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's peak session concurrency and when it occurred, for capacity planning."""
    return load.peak_concurrent_sessions(PLAYERS_ACTIVITY.read(spark, data_dir))


def hourly_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load per genre, splitting each session across the hours it overlaps."""
    return load.hourly_play_time(*read_activity_and_games(spark, data_dir))


def player_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by in-game spend, showing how much the top spenders account for."""
    return players.rank_players_by_spend(PLAYERS_ACTIVITY.read(spark, data_dir))


def player_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each player's overlapping and closely spaced sessions into sittings."""
    return players.merge_sessions_by_gap(PLAYERS_ACTIVITY.read(spark, data_dir))


def active_players_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active player counts for each active date."""
    return engagement.rolling_active_players(PLAYERS_ACTIVITY.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly cohort's retention rate in subsequent weeks."""
    return engagement.cohort_retention(PLAYERS_ACTIVITY.read(spark, data_dir))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest daily streak and inactivity gap, as engagement metrics."""
    return engagement.play_streaks(PLAYERS_ACTIVITY.read(spark, data_dir))


def level_progression_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many beginners reach the mid-level and advanced bands per genre, and how fast."""
    return levels.progression_funnel(*read_activity_and_games(spark, data_dir))


def genre_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre-to-genre transition counts for players switching games."""
    return networks.genre_switches(*read_activity_and_games(spark, data_dir))


def game_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's PageRank in the graph of player switches between games."""
    return networks.game_flow_rank(PLAYERS_ACTIVITY.read(spark, data_dir))


def coop_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of players who started co-op sessions together."""
    return networks.coop_player_groups(PLAYERS_ACTIVITY.read(spark, data_dir))
