"""Gold layer: session, genre and player level reports.

Each report is built in two steps: silver activity is partially aggregated into sums and counts
(*totals*), and the totals are merged into rounded means. Totals from separate batches can be
unioned, which lets the incremental and streaming jobs produce the same results as a full run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.measures import partial_mean, rounded_mean
from playstrata.functions.times import MINUTE
from playstrata.operators.rows import union_by_name
from playstrata.plans import silver
from playstrata.sources.warehouse import Table, Warehouse

SESSION_TABLE = Table("gold", "session_metrics")
GENRE_TABLE = Table("gold", "games_genre_metrics")
LEVEL_TABLE = Table("gold", "player_level_metrics")
TABLES = (SESSION_TABLE, GENRE_TABLE, LEVEL_TABLE)

# Totals per game and level label. Genre is omitted so they stay valid for late-arriving games.
GAME_TOTALS_TABLE = Table("ops", "game_totals")

# The activity columns averaged in the session and level reports.
SESSION_MEASURES = (
    "ExperiencePoints",
    "AchievementsUnlocked",
    "CurrencyEarned",
    "CurrencySpent",
    "QuestsCompleted",
)
LEVEL_MEASURES = ("EnemiesDefeated", "QuestsCompleted")
MEASURES = tuple(dict.fromkeys(SESSION_MEASURES + LEVEL_MEASURES))


def aggregate_activity(
    activities: DataFrame, *keys: Column | str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate silver activity by ``keys`` into totals for duration, quests and ``measures``.

    Durations are summed in whole seconds so that row order cannot affect how a mean on an exact
    half is rounded. The other sums used for means are doubles to avoid overflow.
    """
    seconds = F.rint(F.col("SessionDuration") * MINUTE).cast("bigint")
    return activities.groupBy(*keys).agg(
        F.count("*").alias("activities"),
        F.sum("QuestsCompleted").alias("quests"),
        *partial_mean(seconds, "seconds"),
        *(
            expr
            for name in measures
            for expr in partial_mean(F.col(name).cast("double"), name)
        ),
    )


def with_length_totals(totals: DataFrame) -> DataFrame:
    """Replace ``Game_Length`` in per-game totals with an activity-weighted sum and count."""
    length = F.col("Game_Length").cast("double")
    activity_count = F.col("activities")
    weighted_cols = {
        "length_sum": length * activity_count,
        "length_count": F.when(length.isNotNull(), activity_count),
    }
    return totals.withColumns(weighted_cols).drop("Game_Length")


def session_report(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute the six session means from totals by ``keys``, or as one row if there are no keys."""
    return totals.groupBy(*keys).agg(_mean_duration(), *_means(SESSION_MEASURES))


def build_genre_report(totals: DataFrame, *keys: str) -> DataFrame:
    """Build the genre report from totals with ``Genre`` and :func:`with_length_totals` columns.

    The mean game length is in hours, as in the source, despite its established column name.
    """
    return totals.groupBy(*keys, "Genre").agg(
        _mean_duration(),
        F.sum("quests").alias("Total_QuestsCompleted"),
        rounded_mean("length").alias("Avg_Game_Length_minutes"),
    )


def level_report(totals: DataFrame) -> DataFrame:
    """Build the level report from totals grouped by ``Level``."""
    return totals.groupBy("Level").agg(*level_aggregates())


def level_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the level report from totals."""
    return _means(LEVEL_MEASURES)


def session_metrics(activities: DataFrame) -> DataFrame:
    """Average duration, experience, achievements, currency and quests over all silver activity."""
    return session_report(aggregate_activity(activities, measures=SESSION_MEASURES))


def game_genre_metrics(activities: DataFrame, games: DataFrame) -> DataFrame:
    """Compute mean duration, total quests and mean game length per genre from silver data.

    Aggregating to one row per game before the join avoids skew from popular games.
    """
    return _build_genre_report_from_games(
        aggregate_activity(activities, "GameID", measures=()), games
    )


def player_level_metrics(activities: DataFrame) -> DataFrame:
    """Compute mean enemies defeated and quests completed per level label from silver activity."""
    return level_report(
        aggregate_activity(activities, "Level", measures=LEVEL_MEASURES)
    )


def game_totals(activities: DataFrame) -> DataFrame:
    """Aggregate silver activity by game and level into the totals used by all three reports."""
    return aggregate_activity(activities, "GameID", "Level")


def run(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the three gold tables from the silver tables and return their row counts.

    The activity is scanned once. Its totals are persisted for later incremental runs.
    """
    lineage = warehouse.derived_from(silver.ACTIVITY_TABLE)
    warehouse.replace(
        GAME_TOTALS_TABLE, game_totals(warehouse.read(silver.ACTIVITY_TABLE)), lineage
    )
    return _write_reports(warehouse)


def catch_up(warehouse: Warehouse) -> dict[str, int]:
    """Produce the same tables as :func:`run` incrementally, reading only new silver activity."""
    warehouse.follow(silver.ACTIVITY_TABLE, GAME_TOTALS_TABLE, game_totals)
    return _write_reports(warehouse)


def read_combined_reports(warehouse: Warehouse) -> DataFrame:
    """Union the three report tables, identifying each row's source in ``table_name``."""
    combined_df = union_by_name(
        warehouse.read(t).withColumn("table_name", F.lit(t.name)) for t in TABLES
    )
    keys = ["table_name", "Genre", "Level"]
    return combined_df.select(
        *keys, *(name for name in combined_df.columns if name not in keys)
    )


def _build_genre_report_from_games(totals: DataFrame, games: DataFrame) -> DataFrame:
    joined_df = totals.join(games.select("GameID", "Genre", "Game_Length"), "GameID")
    return build_genre_report(with_length_totals(joined_df))


def _write_reports(warehouse: Warehouse) -> dict[str, int]:
    totals = warehouse.read(GAME_TOTALS_TABLE)
    games = warehouse.read(silver.GAMES_TABLE)
    reports = {
        SESSION_TABLE: session_report(totals),
        GENRE_TABLE: _build_genre_report_from_games(totals, games),
        LEVEL_TABLE: level_report(totals),
    }
    return warehouse.replace_all(reports)


def _mean_duration() -> Column:
    return rounded_mean("seconds", MINUTE).alias("Avg_SessionDuration_minutes")


def _means(names: tuple[str, ...]) -> list[Column]:
    return [rounded_mean(name).alias(f"Avg_{name}") for name in names]
