"""Activity metrics by game catalogue dimension: publisher, genre, rating and release date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.measures import merged_mean, partial_mean, sum_or_zero
from playstrata.functions.times import (
    MINUTE,
    parse_date,
    seconds_between,
    utc_date,
    utc_week,
)
from playstrata.operators.joins import lookup
from playstrata.operators.rows import union_by_name, top_n_per_group
from playstrata.operators.timing import (
    finished,
    filter_valid_start_time,
    with_timestamps,
)
from playstrata.plans.silver import (
    build_game_dimension,
    level_label,
    rating_label,
    join_games,
)
from playstrata.sources.warehouse import Table

PUBLISHER_TABLE = Table("gold", "publisher_metrics")

# Maps each documented activity type to its scorecard column.
_ACTIVITY_SECONDS_COLUMNS = {
    "Playing": "playing_seconds",
    "AFK": "afk_seconds",
    "In-Queue": "queue_seconds",
}


def publisher_metrics(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate catalogue size, player count, play time and in-game spend per publisher.

    Publishers with no activity are included.
    """
    publishers = build_game_dimension(games, "Publisher")
    player_totals = (
        with_timestamps(activity)
        .groupBy("GameID", "PlayerID")
        .agg(
            F.count("*").alias("activities"),
            F.sum("CurrencySpent").alias("spent"),
            *partial_mean(_duration_seconds(), "seconds"),
        )
    )
    # The union adds one row with null ``activities`` per catalogued game; ``games`` counts these.
    return (
        union_by_name(
            [
                lookup(player_totals, publishers, "GameID"),
                publishers.select("Publisher"),
            ]
        )
        .groupBy("Publisher")
        .agg(
            F.count_if(F.isnull("activities")).alias("games"),
            F.count_distinct("GameID").alias("games_played"),
            sum_or_zero("activities").alias("activities"),
            F.count_distinct("PlayerID").alias("players"),
            (F.sum("seconds_sum") / MINUTE).alias("total_minutes"),
            merged_mean("seconds", MINUTE).alias("avg_minutes"),
            F.sum("spent").alias("currency_spent"),
        )
    )


def game_scorecard(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Compute seconds by activity type and enemies defeated per death for each catalogued game.

    Only positive durations are summed. The combat ratio uses only records where both
    EnemiesDefeated and Deaths are non-negative.
    """
    seconds = F.greatest(_duration_seconds(), F.lit(0))
    seconds_by_type = {
        name: F.sum(
            F.when(F.col("ActivityType") == activity_type, F.col("seconds")).otherwise(
                0
            )
        )
        for activity_type, name in _ACTIVITY_SECONDS_COLUMNS.items()
    }
    seconds_by_type["other_seconds"] = F.sum("seconds") - sum(seconds_by_type.values())
    has_valid_combat_stats = (F.col("EnemiesDefeated") >= 0) & (F.col("Deaths") >= 0)
    enemies, deaths = (
        F.sum(F.when(has_valid_combat_stats, F.col(name).cast("double")))
        for name in ("EnemiesDefeated", "Deaths")
    )
    game_metrics = (
        with_timestamps(activity)
        .withColumn("seconds", seconds)
        .groupBy("GameID")
        .agg(
            F.count("*").alias("activities"),
            *(total.alias(name) for name, total in seconds_by_type.items()),
            F.try_divide(seconds_by_type["playing_seconds"], F.sum("seconds")).alias(
                "playing_share"
            ),
            F.try_divide(enemies, deaths).alias("enemies_per_death"),
        )
    )
    scorecard = build_game_dimension(games, "Genre").join(
        game_metrics, "GameID", "left"
    )
    return scorecard.fillna(0, ["activities", *seconds_by_type])


def genre_rating_level_cube(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Build a cube of activities, players, mean duration and quests by genre, rating and level.

    ``rolled_up`` is the grouping ID bitmask (genre = 4, rating = 2, level = 1). Records are
    pre-aggregated to one row per cell and player before the cube expands each row into eight.
    """
    facts = with_timestamps(activity).select(
        "GameID",
        "PlayerID",
        "Level",
        "QuestsCompleted",
        _duration_seconds().alias("seconds"),
    )
    labels = {
        "Rating": rating_label(F.col("Rating")),
        "Level": level_label(F.col("Level")),
    }
    dimensions = ["Genre", "Rating", "Level"]
    cube = (
        join_games(facts, games, "Genre", "Rating")
        .withColumns(labels)
        .groupBy(*dimensions, "PlayerID")
        .agg(
            F.count("*").alias("activities"),
            F.sum("QuestsCompleted").alias("quests"),
            *partial_mean(F.col("seconds"), "seconds"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("activities").alias("activities"),
            F.count_distinct("PlayerID").alias("players"),
            merged_mean("seconds", MINUTE).alias("avg_minutes"),
            F.sum("quests").alias("total_quests"),
        )
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def rank_weekly_games_by_genre(
    activity: DataFrame, games: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` games by play time per genre and session start week.

    Ties are broken by lowest GameID.
    """
    weekly_totals = (
        finished(activity)
        .groupBy(utc_week(F.timestamp_seconds("start")).alias("week_start"), "GameID")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("play_seconds"),
            F.count_distinct("PlayerID").alias("players"),
        )
    )
    group_keys = ["week_start", "Genre"]
    order_by = [F.desc("play_seconds"), "GameID"]
    totals_with_genre = join_games(weekly_totals, games, "Genre")
    ranked = top_n_per_group(
        totals_with_genre, group_keys, order_by, top_n, "chart_position"
    )
    return ranked.select(
        *group_keys, "chart_position", "GameID", "play_seconds", "players"
    )


def release_age_engagement(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate player count and session duration by genre and whole years since release.

    ``age_years`` is -1 for pre-release activity and null if the release date cannot be parsed.
    """
    plays = filter_valid_start_time(activity).select(
        "GameID",
        "PlayerID",
        utc_date("StartTime").alias("play_date"),
        _duration_seconds().alias("seconds"),
    )
    games_with_release_date = games.withColumn(
        "released", parse_date(F.col("ReleaseDate"))
    )
    age_days = F.datediff("play_date", "released")
    age_years = F.when(age_days < 0, -1).otherwise(F.floor(age_days / 365)).cast("int")
    return (
        join_games(plays, games_with_release_date, "Genre", "released")
        .groupBy("Genre", age_years.alias("age_years"), "GameID", "PlayerID")
        .agg(
            F.count("*").alias("activities"), *partial_mean(F.col("seconds"), "seconds")
        )
        .groupBy("Genre", "age_years")
        .agg(
            F.count_distinct("GameID").alias("games"),
            F.sum("activities").alias("activities"),
            F.count_distinct("PlayerID").alias("players"),
            merged_mean("seconds", MINUTE).alias("avg_minutes"),
        )
    )


def _duration_seconds() -> Column:
    return seconds_between("StartTime", "EndTime")
