"""Game recommendations based on player transitions between games."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.analytics.networks import get_play_starts, with_previous_play
from playstrata.functions.times import utc_date
from playstrata.operators.joins import lookup
from playstrata.operators.rows import (
    explode_range,
    filter_not_null,
    union_by_name,
    top_n_per_group,
)
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey
from playstrata.plans.silver import join_games
from playstrata.session import parallelism, scoped_settings
from playstrata.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_aggregate,
)

# Added to a ranking's total count to shrink scores based on few observations.
_SHRINKAGE = 5

# Rankings are stored and fetched in pages of this many games.
_PAGE_SIZE = 16

_OVERALL_RANKING = "overall"

# Approximate cap on candidates ranked per task, so the task count scales with the player count.
_CANDIDATES_PER_TASK = 250_000

# Players are hash-partitioned into shards. Using several shards per task balances the load.
_SHARDS_PER_TASK = 8

# A page request is much smaller than the page it fetches, so use smaller partitions than usual.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def recommend_games(
    activity: DataFrame, games: DataFrame, cut_off: date, count: int = 10
) -> DataFrame:
    """Recommend the top ``count`` games unplayed as of ``cut_off`` to each player active before it.

    Each game has a ranking of the games its players switch to and from, and there is one overall
    ranking by player count. A game's ``score`` is its highest share in the overall ranking or in
    the ranking of any game the player has played.

    Results are exact without cross joining players and games. The first page of each of a player's
    rankings is always read, and later pages only if they could still change that player's results.
    """
    return materialize_steps(
        activity.sparkSession,
        lambda: _build_recommendations(activity, games, cut_off, count),
    )


def _build_recommendations(
    activity: DataFrame, games: DataFrame, cut_off: date, count: int
) -> DataFrame:
    history = join_games(
        get_play_starts(activity).filter(utc_date("StartTime") < F.lit(cut_off)), games
    )
    transitions = materialize(
        with_previous_play(history, SkewedKey.sampled(activity, "PlayerID"), "GameID")
        .select(
            "PlayerID", "GameID", F.nullif("previous.GameID", "GameID").alias("other")
        )
        .distinct()
    )
    played, num_played = materialize_with_aggregate(
        transitions.select("PlayerID", "GameID").distinct(), F.count("*")
    )
    pages = materialize(
        _pages(materialize(_build_ranking_entries(transitions, played)))
    )

    overall_lookups = played.select(
        "PlayerID", F.lit(_OVERALL_RANKING).alias("chart")
    ).distinct()
    lookups = union_by_name(
        [played.select("PlayerID", _game_ranking_key("GameID")), overall_lookups]
    )
    spark = activity.sparkSession
    num_pending = lookups.count()
    results, num_results, first_page = [], 0, 0
    while num_pending or not results:
        next_page = 4 * first_page + 1
        max_rows = (
            num_pending * (next_page - first_page) * _PAGE_SIZE
            + num_played
            + num_results
        )
        tasks = max(parallelism(spark), math.ceil(max_rows / _CANDIDATES_PER_TASK))
        with scoped_settings(
            spark, {"spark.sql.shuffle.partitions": str(tasks), **_SMALL_TASK_SETTINGS}
        ):
            candidates = _candidates(lookups, pages, first_page, next_page - 1, tasks)
            top_games = _rank_unplayed_games(
                candidates, union_by_name([played, *results]), count, tasks
            )
            top_games, num_results = materialize_with_aggregate(top_games, F.count("*"))
        results = [top_games]
        pending = _prune_ranking_lookups(lookups, pages, next_page, top_games, count)
        lookups, num_pending = materialize_with_aggregate(pending, F.count("*"))
        first_page = next_page
    return results[0]


def _rank_unplayed_games(
    candidates: DataFrame, existing: DataFrame, count: int, tasks: int
) -> DataFrame:
    """Merge ``candidates`` with ``existing`` games within each shard and rank them per player.

    A null score marks a game as already played, which excludes it.
    """
    unplayed = (
        union_by_name(
            [candidates, _with_shard(existing, tasks).repartition(tasks, "shard")]
        )
        .groupBy("shard", "PlayerID", "GameID")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    order_by = [F.desc("score"), "GameID"]
    top_games = top_n_per_group(
        unplayed, ["shard", "PlayerID"], order_by, count, "list_position"
    )
    return top_games.select("PlayerID", "list_position", "GameID", "score")


def _with_shard(df: DataFrame, tasks: int) -> DataFrame:
    return df.withColumn(
        "shard", F.pmod(F.xxhash64("PlayerID"), F.lit(tasks * _SHARDS_PER_TASK))
    )


def _game_ranking_key(game_col: str) -> Column:
    return F.concat(F.lit("near "), game_col).alias("chart")


def _build_ranking_entries(transitions: DataFrame, played: DataFrame) -> DataFrame:
    """Compute the ``count`` of contributing players for each ranking (``chart``) and game."""
    both_directions = F.array(
        F.struct(_game_ranking_key("other"), "GameID"),
        F.struct(_game_ranking_key("GameID"), F.col("other").alias("GameID")),
    )
    transition_entries = filter_not_null(transitions, "other").select(
        F.inline(both_directions)
    )
    overall_entries = played.select(F.lit(_OVERALL_RANKING).alias("chart"), "GameID")
    return (
        union_by_name([transition_entries, overall_entries])
        .groupBy("chart", "GameID")
        .count()
    )


def _pages(entries: DataFrame) -> DataFrame:
    """Paginate each ranking, returning the scored ``games`` and ``best`` score per ``page``."""
    score = F.col("count") / (F.col("count_total") + _SHRINKAGE)
    page = F.floor((F.col("places_so_far") - 1) / _PAGE_SIZE).alias("page")

    def paginate(df: DataFrame, scan: type[Scan]) -> DataFrame:
        return (
            scan(
                df.withColumn("places", F.lit(1)),
                ["chart"],
                [-F.col("count"), "GameID"],
            )
            .sums("places", "count")
            .rows()
            .groupBy("chart", page)
            .agg(
                F.collect_list(F.struct("GameID", score.alias("score"))).alias("games"),
                F.max(score).alias("best"),
            )
        )

    return SkewedKey.sampled(entries, "chart").apply(entries, paginate)


def _candidates(
    readings: DataFrame, pages: DataFrame, first: int, last: int, tasks: int
) -> DataFrame:
    """Fetch the scored games on pages ``first`` to ``last`` for each (player, ranking) pair.

    Each page is fetched once per ``shard`` and exploded to its players within that shard's task,
    so a popular ranking is spread evenly across tasks instead of causing skew.
    """
    player_ids = F.collect_list("PlayerID").alias("readers")
    requests = _with_shard(readings, tasks).groupBy("shard", "chart").agg(player_ids)
    page_requests = explode_range(requests, F.lit(first), F.lit(last), "page")
    return (
        lookup(page_requests, pages, ["chart", "page"])
        .repartition(tasks, "shard")
        .withColumn("PlayerID", F.explode("readers"))
        .select("shard", "PlayerID", F.inline("games"))
    )


def _prune_ranking_lookups(
    readings: DataFrame, pages: DataFrame, page: int, top_games: DataFrame, count: int
) -> DataFrame:
    """Keep (player, ranking) pairs whose ``page`` exists and could change the player's results."""
    upper_bounds = pages.filter(F.col("page") == page).select("chart", "best")
    thresholds = top_games.filter(F.col("list_position") == count).select(
        "PlayerID", "score"
    )
    joined = lookup(
        lookup(readings, upper_bounds, "chart"), thresholds, "PlayerID", "left"
    )
    meets_threshold = F.isnull("score") | (F.col("best") >= F.col("score"))
    return joined.filter(meets_threshold).select("PlayerID", "chart")
