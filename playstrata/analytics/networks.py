"""Graph analytics on game-to-game transitions and co-op player networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.measures import sum_or_zero
from playstrata.operators.graphs import connected_components, page_rank
from playstrata.operators.joins import lookup
from playstrata.operators.rows import filter_not_null, union_by_name
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import filter_valid_start_time
from playstrata.plans.silver import join_games
from playstrata.sources.scratch import materialize


def get_play_starts(activity: DataFrame) -> DataFrame:
    """Select PlayerID, GameID and StartTime from records that have all three."""
    columns = ["PlayerID", "GameID"]
    return filter_valid_start_time(filter_not_null(activity, *columns)).select(
        *columns, "StartTime"
    )


def with_previous_play(
    starts: DataFrame, player_key: SkewedKey, *columns: str
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the player's preceding record.

    Records are ordered by StartTime, then GameID.
    """

    def add_previous(df: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        ordered_scan = scan_cls(df, [player_key.name], ["StartTime", "GameID"])
        return ordered_scan.latest("previous", F.struct(*columns)).rows()

    return player_key.apply(starts, add_previous)


def genre_switches(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Compute counts and shares of switches between catalogued games by source and target genre."""
    player_key = SkewedKey.sampled(activity, "PlayerID")
    transitions = with_previous_play(
        join_games(get_play_starts(activity), games, "Genre"),
        player_key,
        "GameID",
        "Genre",
    )
    source_genre_total = F.sum("switches").over(Window.partitionBy("from_genre"))
    return (
        transitions.filter(F.col("previous.GameID") != F.col("GameID"))
        .groupBy(
            F.col("previous.Genre").alias("from_genre"),
            F.col("Genre").alias("to_genre"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("PlayerID").alias("players"),
        )
        .withColumn("switch_share", F.col("switches") / source_genre_total)
    )


def game_flow_rank(activity: DataFrame) -> DataFrame:
    """Compute each game's weighted in-degree, out-degree and PageRank in the game-switch graph."""
    # Keep non-switch plays (null source) so that every game appears as a node.
    switched_from = F.nullif(F.col("previous.GameID"), F.col("GameID"))
    transitions = materialize(
        with_previous_play(
            get_play_starts(activity), SkewedKey.sampled(activity, "PlayerID"), "GameID"
        )
        .groupBy(switched_from.alias("source"), F.col("GameID").alias("target"))
        .agg(F.count(switched_from).alias("weight"))
    )
    edges = filter_not_null(transitions, "source")
    endpoints = [
        transitions.select(
            F.col("target").alias("node"), F.col("weight").alias("switches_in")
        ),
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("switches_out")
        ),
    ]
    degrees = (
        union_by_name(endpoints)
        .groupBy("node")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("switches_in", "switches_out"))
        )
    )
    return page_rank(degrees, edges).withColumnsRenamed(
        {"node": "GameID", "rank": "flow_rank"}
    )


def coop_player_groups(activity: DataFrame) -> DataFrame:
    """Group co-op players into connected components.

    Players who start the same game in the same second form a party. Each is linked to the party's
    lowest PlayerID rather than to every other member, so the edge count is linear in party size.
    """
    party_keys = ["GameID", "second"]
    coop_starts = materialize(
        filter_valid_start_time(
            filter_not_null(activity, "PlayerID", "GameID").filter(
                F.col("PlayMode") == "Co-op"
            )
        )
        .select("PlayerID", "GameID", F.unix_seconds("StartTime").alias("second"))
        .distinct()
    )
    parties = (
        coop_starts.groupBy(*party_keys)
        .agg(F.min("PlayerID").alias("b"), F.count("*").alias("players"))
        .filter(F.col("players") > 1)
    )
    edges = lookup(coop_starts, parties, party_keys).select(
        F.col("PlayerID").alias("a"), "b"
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    groups = lookup(components, component_sizes, "component").withColumnRenamed(
        "node", "PlayerID"
    )
    return (
        coop_starts.select("PlayerID")
        .distinct()
        .join(groups, "PlayerID", "left")
        .select(
            "PlayerID",
            F.coalesce("component", "PlayerID").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
