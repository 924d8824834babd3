"""Integrity checks for key constraints that the source documents but does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from playstrata.operators.intervals import overlapping_pairs
from playstrata.operators.joins import lookup
from playstrata.operators.rows import filter_not_null
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import finished
from playstrata.plans.silver import build_game_dimension
from playstrata.schemas import ACTIVITY_FIELDS, GAME_ATTRIBUTES, GAME_FIELDS
from playstrata.sources.scratch import materialize


def resolve_game_conflicts(updates: DataFrame) -> DataFrame:
    """Return the latest intact record per GameID, including null, with record and version counts."""
    versions = updates.groupBy(*GAME_FIELDS).agg(
        F.count("*").alias("records"), F.max("landed_at").alias("landed_at")
    )
    return (
        versions.groupBy("GameID")
        .agg(
            F.max(F.struct("landed_at", *GAME_ATTRIBUTES)).alias("latest"),
            F.sum("records").alias("records"),
            F.count("*").alias("versions"),
        )
        .select(
            "GameID",
            *(f"latest.{name}" for name in GAME_ATTRIBUTES),
            "records",
            "versions",
        )
    )


def find_orphan_activity(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize the activity dropped by joins with games, per unmatched GameID, including null."""
    return (
        lookup(activity, build_game_dimension(games), "GameID", "left_anti")
        .groupBy("GameID")
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("PlayerID").alias("players"),
            F.sum("QuestsCompleted").alias("quests"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def misspelt_game_ids(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Find unmatched GameIDs that match a catalog ID after trimming spaces and lowercasing.

    If there are multiple ``candidates``, ``catalogued_id`` is the smallest matching ID.
    """
    catalog_ids = build_game_dimension(games)
    normalized_id = F.lower(F.trim("GameID"))
    candidates_df = catalog_ids.groupBy(normalized_id.alias("plain")).agg(
        F.min("GameID").alias("catalogued_id"), F.count("*").alias("candidates")
    )
    activity_counts = activity.groupBy("GameID").agg(F.count("*").alias("activities"))
    unmatched_df = activity_counts.join(catalog_ids, "GameID", "left_anti").withColumn(
        "plain", normalized_id
    )
    return lookup(unmatched_df, candidates_df, "plain").drop("plain")


def find_duplicate_sessions(activity: DataFrame) -> DataFrame:
    """Find SessionIDs delivered more than once. Exact duplicates count as a single version.

    Versions are compared by fingerprint to avoid shuffling full records.
    """
    versions = (
        filter_not_null(activity, "SessionID")
        .withColumns(fingerprint(ACTIVITY_FIELDS))
        .groupBy("SessionID", *FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("EndTime")).alias("open_records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return (
        versions.groupBy("SessionID")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("versions"),
            F.sum("open_records").alias("open_records"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
        .filter(F.col("records") > 1)
    )


def count_session_corrections(activity: DataFrame) -> DataFrame:
    """Count the ``sessions`` with conflicting records for each field that has a conflict.

    Of those, ``changed`` have different non-null values and ``filled`` have both null and non-null
    values; a session can count toward both. Fingerprints identify the few conflicting sessions
    first, so only their records are compared field by field.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    def build_field_diff(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            has_multiple_values(field).alias("changed"),
            F.count(field).between(1, F.count("*") - 1).alias("filled"),
        )

    conflicting_sessions = materialize(
        filter_not_null(activity, "SessionID")
        .withColumns(fingerprint(ACTIVITY_FIELDS))
        .groupBy("SessionID")
        .agg(
            F.greatest(*map(has_multiple_values, FINGERPRINT_COLUMNS)).alias(
                "is_disputed"
            )
        )
        .filter("is_disputed")
        .select("SessionID")
    )
    field_diffs = F.array(
        *(build_field_diff(name) for name in ACTIVITY_FIELDS if name != "SessionID")
    )
    return (
        lookup(activity, conflicting_sessions, "SessionID", "left_semi")
        .groupBy("SessionID")
        .agg(field_diffs.alias("findings"))
        .select(F.inline("findings"))
        .filter(F.col("changed") | F.col("filled"))
        .groupBy("field")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("changed").alias("changed"),
            F.count_if("filled").alias("filled"),
        )
    )


def find_overlapping_sessions(activity: DataFrame) -> DataFrame:
    """Find pairs of sessions for the same player that overlap by at least one second.

    A session's records are merged into one interval, from the earliest start to the latest end.
    """
    sessions = finished(filter_not_null(activity, "SessionID"))
    player_key = SkewedKey.sampled(activity, "PlayerID")
    return overlapping_pairs(sessions, player_key, "SessionID").select(
        "PlayerID",
        F.least("earlier", "later").alias("session_a"),
        F.greatest("earlier", "later").alias("session_b"),
        F.col("overlap").alias("overlap_seconds"),
    )
