"""Join the activity stream with game records, which may arrive after a game's first sessions.

A stream-stream join is unsuitable: it emits a row for every duplicate game record and cannot update
a match when an earlier record arrives out of order. Instead, activity and each game's earliest
record are stored, partitioned by landing date. Each micro-batch recomputes only the partitions that
have new activity or contain activity for a game whose earliest record has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstrata.functions.times import DAY, add_seconds, utc_date
from playstrata.operators.joins import lookup
from playstrata.operators.rows import (
    filter_not_null,
    date_partition_filter,
    deduplicate_by_key,
    rebalance,
    union_by_name,
)
from playstrata.sources.scratch import materialize, working_folder
from playstrata.sources.warehouse import Table, Warehouse
from playstrata.streaming.runner import for_each_batch

ARRIVALS_TABLE = Table("bronze", "feed_arrivals", ("feed", "landing_date", "batch"))
MATCHES_TABLE = Table("silver", "activity_game_matches", ("landing_date",))


def match_games(
    activity_df: DataFrame, games_df: DataFrame, wait_seconds: int = DAY
) -> DataFrame:
    """Left join each activity to its game's earliest record.

    The game record matches only if it landed no later than ``wait_seconds`` after the activity.
    """
    earliest_games_df = games_df.groupBy("GameID").agg(
        F.min(F.struct("landed_at", "Genre")).alias("game")
    )
    is_on_time = F.col("game.landed_at") <= add_seconds("landed_at", wait_seconds)
    return lookup(activity_df, earliest_games_df, "GameID", "left").select(
        "SessionID",
        "GameID",
        "landed_at",
        is_on_time.eqNullSafe(True).alias("is_matched"),
        F.when(is_on_time, F.col("game.Genre")).alias("Genre"),
        F.when(is_on_time, F.col("game.landed_at")).alias("game_landed_at"),
    )


def start_matching(
    warehouse: Warehouse,
    activity_df: DataFrame,
    games_df: DataFrame,
    wait_seconds: int = DAY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the :func:`match_games` result for two streams, including unmatched activity."""
    arrivals_df = union_by_name(
        [
            activity_df.select(
                F.lit("activity").alias("feed"), "GameID", "landed_at", "SessionID"
            ),
            games_df.select(
                F.lit("games").alias("feed"), "GameID", "landed_at", "Genre"
            ),
        ]
    ).withColumn("landing_date", utc_date("landed_at"))
    is_game = F.col("feed") == "games"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(warehouse.spark):
            incoming_df = materialize(batch_df.withColumn("batch", F.lit(batch_id)))
            existing_df = warehouse.read_or_empty(ARRIVALS_TABLE, incoming_df.schema)
            existing_games_df = existing_df.filter(
                is_game & (F.col("batch") < batch_id)
            )
            new_earliest_df = materialize(
                _find_new_earliest_records(
                    incoming_df.filter(is_game), existing_games_df, batch_id
                )
            )
            new_arrivals_df = rebalance(
                union_by_name([incoming_df.filter(~is_game), new_earliest_df]),
                "feed",
                "landing_date",
            )
            warehouse.replace_partitions(ARRIVALS_TABLE, new_arrivals_df)

            history_df = warehouse.read(ARRIVALS_TABLE)
            rematch_df = _filter_within_wait_window(
                history_df.filter(~is_game), new_earliest_df, wait_seconds
            )
            changes_df = union_by_name([incoming_df.filter(~is_game), rematch_df])
            affected_activity_df = history_df.filter(
                ~is_game & date_partition_filter(changes_df, "landing_date")
            )
            game_ids_df = affected_activity_df.select("GameID").distinct()
            affected_games_df = lookup(
                history_df.filter(is_game), game_ids_df, "GameID", "left_semi"
            )
            matches_df = match_games(
                affected_activity_df, affected_games_df, wait_seconds
            )
            output_df = matches_df.withColumn("landing_date", utc_date("landed_at"))
            warehouse.replace_partitions(
                MATCHES_TABLE, rebalance(output_df, "landing_date")
            )

    return [for_each_batch(warehouse, MATCHES_TABLE, arrivals_df, process_batch, every)]


def _find_new_earliest_records(
    games_df: DataFrame, existing_games_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return each game's earliest record in the batch if it precedes all its existing records."""
    candidates_df = lookup(
        existing_games_df, games_df.select("GameID"), "GameID", "left_semi"
    )
    order_by = [F.col("landed_at"), F.col("Genre"), F.col("batch")]
    earliest_games_df = deduplicate_by_key(
        union_by_name([filter_not_null(games_df, "GameID"), candidates_df]),
        ["GameID"],
        order_by,
    )
    return earliest_games_df.filter(F.col("batch") == batch_id)


def _filter_within_wait_window(
    activity_df: DataFrame, games_df: DataFrame, wait_seconds: int
) -> DataFrame:
    """Return activity whose game record landed no later than ``wait_seconds`` after it.

    Expects one record per game in ``games_df``.
    """
    lower_bounds_df = games_df.select(
        "GameID", add_seconds("landed_at", -wait_seconds).alias("reach")
    )
    min_epoch_day = lower_bounds_df.agg(F.unix_date(utc_date(F.min("reach")))).first()[
        0
    ]
    recent_df = activity_df.filter(F.unix_date("landing_date") >= F.lit(min_epoch_day))
    return lookup(recent_df, lower_bounds_df, "GameID").filter(
        F.col("landed_at") >= F.col("reach")
    )
