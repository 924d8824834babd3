from playstrata.plans import silver
from playstrata.plans.refresh import refresh_scratch_warehouse
from playstrata.quality.reconciliation import reconcile
from tests.comparison import collect_rows
from tests.records import create_landing_files_df, game, make_landed_file, make_activity


def test_reports_unloaded_file_and_duplicate_rows_by_layer(spark):
    files = [
        make_landed_file("Games/day/a.json", [game()]),
        make_landed_file("Players/day/a.json", [make_activity()]),
    ]
    warehouse = refresh_scratch_warehouse(create_landing_files_df(spark, files))
    warehouse.append(silver.ACTIVITY_TABLE, warehouse.read(silver.ACTIVITY_TABLE))
    files.append(make_landed_file("Games/day/later.json", [game(), game()]))

    mismatches_df = reconcile(warehouse, create_landing_files_df(spark, files)).filter(
        "NOT is_balanced"
    )
    assert collect_rows(mismatches_df.drop("is_balanced")) == [
        ("bronze", "games", 3, 1),
        ("gold", "quests", 4, 2),
        ("silver", "activities", 1, 2),
        ("silver", "quests", 2, 4),
    ]
