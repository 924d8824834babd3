from playstrata.incremental import reports
from playstrata.plans import gold, silver
from playstrata.sources.tables import PLAYERS_ACTIVITY
from tests.comparison import collect_rows
from tests.records import (
    create_activity_df,
    at,
    append_input_file,
    game,
    create_games_df,
    make_activity,
)

INCREMENTS = {
    1: [make_activity(EndTime="2024-03-01T10:00:24"), make_activity(GameID="shooter")],
    2: [
        make_activity(EndTime="2024-03-01T10:01:24"),
        make_activity(EndTime="2024-03-01T10:00:24", Level=70),
    ],
    3: [make_activity(GameID="unknown")],
}


def test_incremental_reports_match_full_refresh_after_replay(spark, warehouse):
    games_df = silver.clean_games(
        create_games_df(spark, [game(), game(GameID="shooter", Genre="FPS")])
    )
    for increment_id in (1, 2, 1, 3):
        increment_df = silver.clean_activities(
            create_activity_df(spark, INCREMENTS[increment_id])
        )
        reports.add_increment(warehouse, increment_df, games_df, increment_id)

    all_activities_df = silver.clean_activities(
        create_activity_df(spark, sum(INCREMENTS.values(), []))
    )
    assert [collect_rows(warehouse.read(table)) for table in gold.TABLES] == [
        collect_rows(gold.session_metrics(all_activities_df)),
        collect_rows(gold.game_genre_metrics(all_activities_df, games_df)),
        collect_rows(gold.player_level_metrics(all_activities_df)),
    ]
    history_df = reports.genre_metrics_by_increment(
        warehouse.read(reports.TOTALS_TABLE)
    )
    assert collect_rows(
        history_df.select("Genre", "increment", "Total_QuestsCompleted")
    ) == [
        *(("FPS", increment_id, 2) for increment_id in INCREMENTS),
        ("RPG", 1, 2),
        ("RPG", 2, 6),
        ("RPG", 3, 6),
    ]


def test_increments_resume_from_last_full_refresh(spark, warehouse):
    games_df = create_games_df(spark, [game(), game(GameID="shooter", Genre="FPS")])

    def run_full_refresh(*increment_ids):
        records = [
            record
            for increment_id in increment_ids
            for record in INCREMENTS[increment_id]
        ]
        silver.write_tables(warehouse, games_df, create_activity_df(spark, records))
        gold.run(warehouse)
        return collect_rows(gold.read_combined_reports(warehouse))

    def apply_increment(increment_id):
        increment_df = silver.clean_activities(
            create_activity_df(spark, INCREMENTS[increment_id])
        )
        reports.add_increment(
            warehouse, increment_df, silver.clean_games(games_df), increment_id
        )
        return collect_rows(gold.read_combined_reports(warehouse))

    run_full_refresh(1)
    assert apply_increment(2) == run_full_refresh(1, 2)
    assert apply_increment(3) == run_full_refresh(1, 2, 3)


def test_monthly_increments_read_separate_files(spark, tmp_path):
    timestamps = ["2024-01-31T23:59", "2024-02-01T00:00", "2024-02-29T12:00"]
    append_input_file(
        tmp_path,
        PLAYERS_ACTIVITY,
        [make_activity(landed_at=at(timestamp)) for timestamp in timestamps],
    )
    activities_df = silver.clean_activities(PLAYERS_ACTIVITY.read(spark, str(tmp_path)))
    monthly_dfs = reports.split_monthly_increments(activities_df).values()
    assert [
        spark.read.parquet(*month_df.inputFiles()).count() for month_df in monthly_dfs
    ] == [1, 2]
