from pyspark.sql import functions as F

from playstrata.plans import bronze, gold, silver
from playstrata.session import scoped_settings
from playstrata.sources.landing import create_scratch_landing
from tests.comparison import collect_rows, collect_values
from tests.records import (
    create_activity_df,
    at,
    create_landing_files_df,
    game,
    create_games_df,
    make_landed_file,
    make_activity,
)


def test_level_bands_map_30_and_60_to_unknown(spark):
    expected_labels = {
        -5: "Beginner",
        29: "Beginner",
        30: "Unknown",
        31: "Mid-Level",
        59: "Mid-Level",
        60: "Unknown",
        61: "Advanced",
        2**40: "Advanced",
        None: "Unknown",
    }
    cleaned_df = silver.clean_activities(
        create_activity_df(
            spark, [make_activity(Level=level) for level in expected_labels]
        )
    )
    assert collect_values(cleaned_df.select("Level")) == list(expected_labels.values())


def test_only_exact_rating_codes_get_a_label(spark):
    codes = ["E", "T", "M", "e", " E", "Teen", None]
    games_df = create_games_df(
        spark, [game(GameID=f"g{n}", Rating=code) for n, code in enumerate(codes)]
    )
    labels = collect_values(
        silver.clean_games(games_df).orderBy("GameID").select("Rating")
    )
    assert labels == ["Everyone", "Teen", "Mature", *["NoRating"] * 4]


def test_clean_games_deduplicates_by_game_id_including_null(spark):
    games_df = create_games_df(
        spark, [game(GameID=game_id) for game_id in ["g", "g", "G", "g ", None, None]]
    )
    deduplicated_df = silver.clean_games(games_df).select("GameID")
    assert collect_rows(deduplicated_df) == [(None,), ("G",), ("g",), ("g ",)]


def test_clean_games_resolves_conflicting_duplicates_by_sort_order(spark):
    games_df = create_games_df(spark, [game(Game_Length=hours) for hours in (5, 9, 7)])
    deduplicated_df = silver.clean_games(games_df, prefer=[F.desc("Game_Length")])
    assert collect_values(deduplicated_df.select("Game_Length")) == [9]


def test_clean_activities_preserves_column_order_and_appends_duration(spark):
    raw_df = create_activity_df(
        spark, [make_activity(), make_activity(EndTime="n/a")]
    ).drop("landed_at")
    cleaned_df = silver.clean_activities(raw_df)
    assert cleaned_df.columns == [*raw_df.columns, "SessionDuration"]
    assert collect_rows(
        cleaned_df.select("StartTime", "EndTime", "SessionDuration")
    ) == [
        (at("2024-03-01T10:00"), None, None),
        (at("2024-03-01T10:00"), at("2024-03-01T11:00"), 60.0),
    ]


def test_silver_and_gold_handle_inferred_bronze_schema(spark, warehouse):
    mistyped_record = make_activity(
        Level="high", QuestsCompleted="n/a", EnemiesDefeated=5.0, Region="EU"
    )
    files = [
        make_landed_file("Games/day/a.json", [{"GameID": "g", "Genre": "RPG"}]),
        make_landed_file("Players/day/a.json", [make_activity(), mistyped_record]),
        make_landed_file("Players/day/b.json", "[{"),
    ]
    bronze.run(
        warehouse,
        create_scratch_landing(create_landing_files_df(spark, files)),
        infer_schema=True,
    )
    dtypes = dict(warehouse.read(bronze.ACTIVITY_TABLE).dtypes)
    assert list(dtypes) == sorted([*mistyped_record, "_corrupt_record"])
    assert [dtypes[column] for column in ("Level", "EnemiesDefeated")] == [
        "string",
        "double",
    ]

    silver.run(warehouse)
    gold.run(warehouse)
    assert "Region" in warehouse.read(silver.ACTIVITY_TABLE).columns
    assert collect_rows(warehouse.read(gold.LEVEL_TABLE)) == [
        ("Beginner", 3, 2),
        ("Unknown", 5, None),
    ]
    assert collect_rows(warehouse.read(gold.GENRE_TABLE)) == [("RPG", 60, 2, None)]


def test_wide_table_distributes_hot_key_across_partitions(spark, warehouse):
    game_ids = ["busy"] * 6000 + ["quiet", "unlisted", None] * 10
    activity_df = create_activity_df(
        spark, [make_activity(GameID=game_id) for game_id in game_ids]
    ).repartition(4)
    games_df = create_games_df(
        spark,
        [
            game(GameID=game_id, Genre=game_id)
            for game_id in ("busy", "busy", "quiet", None)
        ],
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        silver.write_wide_activity(warehouse, games_df, activity_df)
    wide_df = warehouse.read(silver.WIDE_ACTIVITY_TABLE)
    game_counts = collect_rows(wide_df.groupBy("GameID", "Genre").count())
    assert game_counts == [("busy", "busy", 6000), ("quiet", "quiet", 10)]
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                wide_df.groupBy("_metadata.file_name").count()
            )
        )
        < 2000
    )
