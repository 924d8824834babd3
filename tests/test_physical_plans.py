"""Check the core reports' physical plans for unnecessary reads, shuffles and joins."""

import re

import pytest

from playstrata.cli import discover_queries
from playstrata.schemas import PLAYERS
from playstrata.session import scoped_settings
from playstrata.sources.landing import read_landing, create_scratch_landing
from tests.comparison import executed_plan
from tests.records import create_landing_files_df, make_landed_file, make_activity

QUERIES = discover_queries()


def get_scanned_columns(plan):
    return sorted(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan \w+ \[(.*?)\]", plan)))
    )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("session_duration_local_zone", "SessionID StartTime EndTime", 0),
        ("player_level_metrics", "Level EnemiesDefeated QuestsCompleted", 1),
        ("custom_level_bands", "Level EnemiesDefeated QuestsCompleted", 1),
        ("arrival_lateness", "StartTime landed_at", 1),
        (
            "game_genre_metrics",
            "GameID StartTime EndTime QuestsCompleted GameID Genre Game_Length",
            3,
        ),
    ],
)
def test_column_pruning_and_shuffle_count(spark, data_dir, name, columns, shuffles):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(QUERIES[name](spark, data_dir))
    assert get_scanned_columns(plan) == sorted(columns.split())
    assert len(re.findall(r"- Exchange ", plan)) == shuffles


def test_genre_report_pushes_down_filters(spark, data_dir):
    plan = executed_plan(QUERIES["game_genre_metrics"](spark, data_dir))
    assert plan.count("PushedFilters: [IsNotNull(GameID)]") == 2


def test_read_landing_avoids_shuffles_and_python_udfs(spark):
    landing_dir = create_scratch_landing(
        create_landing_files_df(
            spark, [make_landed_file("Players/day/a.json", [make_activity()])]
        )
    )
    plan = executed_plan(read_landing(spark, landing_dir, PLAYERS))
    assert not re.search("Exchange|Python|Arrow", plan)
