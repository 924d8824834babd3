"""Check that a player's level in a game never decreases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.rows import filter_not_null
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import filter_valid_start_time
from playstrata.schemas import LEVEL_RANGE


def count_level_regressions(activity: DataFrame) -> DataFrame:
    """Count repeat sessions (``returns``) and level regressions (``drops``) per game.

    Each level is compared with the level at the player's previous start time in that game.
    Records with the same start time count once, at their highest level, so duplicates do not
    inflate ``returns``. Levels outside the documented range are a separate issue and are excluded.
    """
    level, game_id = F.col("Level"), F.col("GameID")

    def compute_level_changes(df: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        session_levels = df.groupBy("PlayerID", game_id, "StartTime").agg(
            F.max(level).alias("Level")
        )
        return (
            scan_cls(session_levels, ["PlayerID", "GameID"], ["StartTime"])
            .latest("previous", level)
            .rows()
            .filter(F.isnotnull("previous"))
            .select("PlayerID", game_id, (F.col("previous") - level).alias("lost"))
        )

    valid_df = filter_valid_start_time(
        filter_not_null(activity, "GameID").filter(level.between(*LEVEL_RANGE))
    )
    level_changes = SkewedKey.sampled(activity, "PlayerID").apply(
        valid_df, compute_level_changes
    )
    level_drop = F.when(F.col("lost") > 0, F.col("lost"))
    return (
        level_changes.groupBy("PlayerID", game_id)
        .agg(
            F.count("*").alias("returns"),
            F.count(level_drop).alias("drops"),
            F.max(level_drop).alias("most"),
        )
        .groupBy(game_id)
        .agg(
            F.sum("returns").alias("returns"),
            F.sum("drops").alias("drops"),
            F.count("most").alias("players_affected"),
            F.max("most").alias("deepest_drop"),
        )
    )
