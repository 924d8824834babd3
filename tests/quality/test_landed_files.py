from datetime import date

from playstrata.quality import landed_files
from tests.comparison import collect_rows
from tests.records import at, create_landing_files_df, game, make_landed_file

# Expected status and record count by file content. Many cases are intentionally malformed.
EXPECTED_STATUS_BY_CONTENT = {
    '[{"a": "]"}, {"b": [{}]}] \r\n': ("ok", 2),
    '{"é": 1}': ("ok", 1),
    "[ ]": ("empty", 0),
    "": ("blank", 0),
    " \t\r\n": ("blank", 0),
    " ": ("broken", 0),
    '[{"a": 1}, {"a"': ("broken", 0),
    "[{}, 1]": ("broken", 0),
    "[[{}]]": ("broken", 0),
    '"text"': ("broken", 0),
    '{"a": NaN}': ("broken", 0),
    "[{}][{}, {}]": ("trailing", 1),
    "[{}], [{}]": ("trailing", 1),
    "[{}]]": ("trailing", 1),
    "{}}": ("trailing", 1),
    "[] x": ("trailing", 0),
}


def test_audit_classifies_all_files_and_quarantines_malformed_ones(spark, warehouse):
    files = [
        make_landed_file(f"Games/day/{n:02}.json", body)
        for n, body in enumerate(EXPECTED_STATUS_BY_CONTENT)
    ]
    landed_files.audit(
        warehouse,
        create_landing_files_df(spark, [*files, make_landed_file("stray.json", "[{")]),
    )

    assert collect_rows(warehouse.read(landed_files.AUDIT_TABLE)) == [
        *(
            (
                f["path"],
                "Games",
                *EXPECTED_STATUS_BY_CONTENT[f["body"]],
                len(f["body"].encode()),
            )
            for f in files
        ),
        ("stray.json", None, "ignored", 0, 2),
    ]
    malformed_bodies = [
        body
        for body, (status, _) in EXPECTED_STATUS_BY_CONTENT.items()
        if status in ("broken", "trailing")
    ]
    expected_quarantined = [
        (f["path"], f["body"]) for f in files if f["body"] in malformed_bodies
    ]
    assert (
        collect_rows(
            warehouse.read(landed_files.QUARANTINE_TABLE).select("path", "body")
        )
        == expected_quarantined
    )


def test_schema_drift_distinguishes_explicit_null_from_missing_field(spark):
    drifted_record = game(Rating=None, Game_Length=7.0, genre=None)
    del drifted_record["Genre"]
    files = [
        make_landed_file("Games/day/a.json", [drifted_record, drifted_record, game()]),
        make_landed_file("Games/day/b.json", game(Game_Length="7")),
    ]
    assert collect_rows(
        landed_files.detect_schema_drift(create_landing_files_df(spark, files))
    ) == [
        ("Games", date(2024, 5, 1), "Game_Length", "mistyped", 3, 2),
        ("Games", date(2024, 5, 1), "Genre", "missing", 2, 1),
        ("Games", date(2024, 5, 1), "genre", "undeclared", 2, 1),
    ]


def test_dataset_without_deliveries_is_reported_as_single_gap(spark):
    arrival_times = [
        "2024-05-01T00:00:00",
        "2024-05-01T01:59:59",
        "2024-05-01T06:00:00",
    ]
    files = [
        make_landed_file(f"Games/day/{n}.json", "", landed_at)
        for n, landed_at in enumerate(arrival_times)
    ]
    assert collect_rows(
        landed_files.find_delivery_gaps(create_landing_files_df(spark, files))
    ) == [
        ("Games", at("2024-05-01T02:00"), at("2024-05-01T06:00"), 2),
        ("Players", at("2024-05-01T00:00"), at("2024-05-01T08:00"), 4),
    ]
