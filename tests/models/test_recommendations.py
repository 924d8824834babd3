import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from playstrata.models import queries, recommendations
from playstrata.session import scoped_settings
from playstrata.sources.tables import (
    GAMES_INFO,
    GAMES_UPDATES,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
)
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import at, append_input_file, game, make_activity

PLAYS_SQL = """
    WITH {layers}
    SELECT PlayerID, start_at, GameID FROM matched
    WHERE PlayerID IS NOT NULL AND start_at IS NOT NULL
"""


def split_plays(data_dir):
    plays = sorted(fetch_sql_rows(PLAYS_SQL, data_dir))
    cutoff = at("2024-04-01T00:00")
    return [row for row in plays if row[1] < cutoff], [
        row for row in plays if row[1] >= cutoff
    ]


def games_by_player(plays):
    games = defaultdict(set)
    for player_id, _, game_id in plays:
        games[player_id].add(game_id)
    return games


def get_top_ten_unplayed_games(scores, played_games):
    return sorted(
        scores.keys() - played_games, key=lambda game_id: (-scores[game_id], game_id)
    )[:10]


def brute_force_recommendations(data_dir):
    history, _ = split_plays(data_dir)
    played_games = games_by_player(history)
    counts_by_source = defaultdict(
        Counter, {None: Counter(g for games in played_games.values() for g in games)}
    )
    transitions = {
        (a[0], a[2], b[2])
        for a, b in pairwise(history)
        if a[0] == b[0] and a[2] != b[2]
    }
    for _, from_game, to_game in transitions:
        counts_by_source[from_game][to_game] += 1
        counts_by_source[to_game][from_game] += 1

    expected = []
    for player_id, games in played_games.items():
        scores = defaultdict(float)
        for game_counts in (counts_by_source[source] for source in (None, *games)):
            smoothed_total = game_counts.total() + 5
            for game_id, count in game_counts.items():
                scores[game_id] = max(scores[game_id], count / smoothed_total)
        ranked_games = enumerate(get_top_ten_unplayed_games(scores, games), start=1)
        expected += [
            (player_id, rank, game_id, scores[game_id])
            for rank, game_id in ranked_games
        ]
    return expected


def test_recommendations_match_brute_force(spark, any_dir):
    result_df = queries.game_recommendations(spark, any_dir)
    assert_same_rows(collect_rows(result_df), brute_force_recommendations(any_dir))


def test_candidate_count_is_bounded_for_player_with_thousands_of_games(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    game_ids = [f"g{number}" for number in range(2500)]
    histories = {"collector": game_ids[:2000]} | {
        f"p{n}": rng.sample(game_ids, 800) for n in range(60)
    }
    start_times = [
        (at("2024-01-01") + timedelta(minutes=offset)).isoformat()
        for offset in range(2000)
    ]
    plays = [
        make_activity(PlayerID=player_id, GameID=game_id, StartTime=start)
        for player_id, history in histories.items()
        for game_id, start in zip(history, start_times)
    ]
    append_input_file(
        tmp_path, GAMES_INFO, [game(GameID=game_id) for game_id in game_ids]
    )
    append_input_file(tmp_path, PLAYERS_ACTIVITY, plays)
    for table in (GAMES_UPDATES, LANDING_FILES):
        append_input_file(tmp_path, table, [])
    original_candidates = recommendations._candidates
    candidate_counts = []

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        candidate_counts.append(candidates_df.filter("PlayerID = 'collector'").count())
        return candidates_df

    monkeypatch.setattr(recommendations, "_candidates", candidates_spy)
    result_df = queries.game_recommendations(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df), brute_force_recommendations(str(tmp_path))
    )
    assert sum(candidate_counts) < 20 * 2000


def test_global_popularity_candidates_do_not_skew_partitions(
    spark, tmp_path, monkeypatch
):
    plays = [make_activity(PlayerID=f"p{n}", GameID=f"g{n % 16}") for n in range(2000)]
    append_input_file(tmp_path, GAMES_INFO, [game(GameID=f"g{n}") for n in range(16)])
    append_input_file(tmp_path, PLAYERS_ACTIVITY, plays)
    for table in (GAMES_UPDATES, LANDING_FILES):
        append_input_file(tmp_path, table, [])
    original_candidates = recommendations._candidates
    partition_sizes = []

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        partition_sizes.extend(
            Counter(collect_rows(candidates_df.select(F.spark_partition_id()))).values()
        )
        return candidates_df

    monkeypatch.setattr(recommendations, "_candidates", candidates_spy)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 2000, raising=False)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.game_recommendations(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df), brute_force_recommendations(str(tmp_path))
    )
    assert sum(partition_sizes) == 16 * 2000 and max(partition_sizes) < 3000


def test_hit_rate_exceeds_popularity_baseline(spark, data_dir):
    played_games, holdout_games = map(games_by_player, split_plays(data_dir))
    popularity = Counter(
        game_id for games in played_games.values() for game_id in games
    )
    baseline_hits = sum(
        not holdout_games[player_id].isdisjoint(
            get_top_ten_unplayed_games(popularity, games)
        )
        for player_id, games in played_games.items()
    )
    recommended = collect_rows(queries.game_recommendations(spark, data_dir))
    assert (
        len(
            {
                player_id
                for player_id, _, game_id, _ in recommended
                if game_id in holdout_games[player_id]
            }
        )
        > baseline_hits
    )
