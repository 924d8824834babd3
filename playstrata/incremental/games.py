"""Game catalogue upserts, snapshot diffs and SCD Type 2 history.

All operations give precedence to the latest delivery. Ties within a delivery are broken by the
greatest raw values in column order. The initial catalogue is treated as older than all deliveries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup_as_of
from playstrata.operators.rows import filter_not_null, union_by_name
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import filter_valid_start_time
from playstrata.plans import gold, silver
from playstrata.schemas import GAME_ATTRIBUTES, GAME_FIELDS
from playstrata.sources.warehouse import Table, Warehouse

HISTORY_TABLE = Table("silver", "games_history")


def upsert_games(warehouse: Warehouse, updates: DataFrame) -> int:
    """Upsert a batch into the silver catalogue and return the resulting game count.

    Rows also store ``updated_at`` and their raw ``rating_code``. This lets existing rows be ranked
    against incoming ones, so batches may be replayed or arrive in any order.
    """
    incoming = filter_not_null(updates, "GameID").select(
        *GAME_FIELDS,
        F.col("landed_at").alias("updated_at"),
        F.col("Rating").alias("rating_code")
    )
    labelled = incoming.withColumn("Rating", silver.rating_label(F.col("Rating")))
    tie_breakers = [
        "rating_code" if name == "Rating" else name for name in GAME_ATTRIBUTES
    ]
    merged = (
        union_by_name(
            [warehouse.read_or_empty(silver.GAMES_TABLE, incoming.schema), labelled]
        )
        .groupBy("GameID")
        .agg(F.max(F.struct("updated_at", *tie_breakers, "Rating")).alias("winner"))
        .select("GameID", "winner.*")
    )
    return warehouse.replace(silver.GAMES_TABLE, merged.select(*incoming.columns))


def deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records by GameID and ``landed_at``, which is null for the initial catalogue."""
    return (
        filter_not_null(records, "GameID")
        .groupBy("GameID", "landed_at")
        .agg(F.max(F.struct(*GAME_ATTRIBUTES)).alias("record"))
        .select("GameID", "landed_at", "record.*")
    )


def snapshot_diff(games: DataFrame, updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a field-level diff of the current catalogue and its state just before ``cutoff``."""
    record = F.struct("landed_at", *GAME_ATTRIBUTES)
    before_cutoff = F.isnull("landed_at") | (F.col("landed_at") < F.lit(cutoff))
    snapshots = (
        filter_not_null(union_by_name([games, updates]), "GameID")
        .groupBy("GameID")
        .agg(
            F.max(F.when(before_cutoff, record)).alias("old"),
            F.max(record).alias("new"),
        )
    )

    def compare_field(field: str) -> Column:
        old = F.col("old")[field]
        new = F.col("new")[field]
        change_type = F.when(F.isnull("old"), "added").when(
            ~old.eqNullSafe(new), "changed"
        )
        return F.struct(
            F.lit(field).alias("field"),
            change_type.alias("change_type"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )

    diffs = snapshots.select(
        "GameID", F.inline(F.array(*map(compare_field, GAME_ATTRIBUTES)))
    )
    return filter_not_null(diffs, "change_type")


def change_history(games: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each game and its validity period."""
    record = F.struct(*GAME_ATTRIBUTES)
    landed_at = F.col("landed_at")
    newest_first = [landed_at.isNull(), -F.unix_micros(landed_at)]
    version = (F.col("versions_total") - F.col("versions_so_far") + 1).cast("int")

    def build_versions(records: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        changes = (
            scan_cls(deliveries(records), ["GameID"], ["landed_at"])
            .latest("previous", record)
            .rows()
            .filter(~F.col("previous").eqNullSafe(record))
            .select(*GAME_FIELDS, landed_at, F.lit(1).alias("versions"))
        )
        return (
            scan_cls(changes, ["GameID"], newest_first)
            .latest("valid_to", landed_at)
            .sums("versions")
            .rows()
            .select(
                *GAME_FIELDS,
                version.alias("version"),
                landed_at.alias("valid_from"),
                "valid_to"
            )
        )

    history = SkewedKey.sampled(updates, "GameID").apply(
        union_by_name([games, updates]), build_versions
    )
    return history.withColumn("is_current", F.isnull("valid_to"))


def genre_metrics_as_of_play(
    activity: DataFrame, games: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the genre report using an as-of join to the game version known at session start."""
    sessions = silver.with_duration(filter_valid_start_time(activity)).select(
        "GameID", "StartTime", "SessionDuration", "QuestsCompleted"
    )
    records = deliveries(union_by_name([games, updates]))
    versions = records.select("GameID", "landed_at", "Genre", "Game_Length")
    join_key = SkewedKey.sampled(activity, "GameID")
    joined = lookup_as_of(
        sessions, versions, join_key, at="StartTime", valid_from="landed_at"
    )
    totals = gold.aggregate_activity(joined, "Genre", "Game_Length", measures=())
    return gold.build_genre_report(gold.with_length_totals(totals))
