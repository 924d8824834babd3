import json

import pytest

from playstrata.schemas import GAME_FIELDS, GAMES, PLAYERS
from playstrata.sources import landing
from tests.comparison import assert_same_rows, collect_rows
from tests.records import create_landing_files_df, game, make_landed_file

MALFORMED_ROWS = [(None, None)]

# File contents and their expected (GameID, Game_Length) rows. Many are intentionally malformed.
FILE_CONTENT_CASES = [
    (json.dumps([game(), game()], indent=2), [("g", 10), ("g", 10)]),
    ('{"GameID": "lone"}', [("lone", None)]),
    ('[{"GameID": "first"}] [{"GameID": "second"}]', [("first", None)]),
    ('[{"GameID": "kept"}] and then some text', [("kept", None)]),
    ('[\r\n{"Game_Length": 1,\r\n"Other": [1], "GameID": " a "}\r\n]', [(" a ", 1)]),
    ('[{"GameID": "\\u00e9"}, {"GameID": "é"}]', [("é", None), ("é", None)]),
    ('[{"gameid": "lower case", "Game_Length": 2}]', [(None, 2)]),
    (
        '[{"Game_Length": "7", "GameID": "a"}, {"Game_Length": 3}]',
        [("a", None), (None, 3)],
    ),
    (
        '[{"Game_Length": 7.0, "GameID": 12}, {"GameID": true}]',
        [("12", None), ("true", None)],
    ),
    (
        '[{"Game_Length": [1, 2], "GameID": "a"}, {"GameID": "b"}]',
        [("a", None), ("b", None)],
    ),
    ('[{"Game_Length": {"GameID": "x"}, "GameID": "a"}]', [("a", None)]),
    ('[{"Game_Length": "", "GameID": ""}, {"GameID": "b"}]', [("", None), ("b", None)]),
    ('[{"Game_Length": 99999999999999999999, "GameID": "a"}]', [("a", None)]),
    ("[]", []),
    ("", []),
    (" \n", []),
    ('[{"GameID": "whole"}, {"GameID": "cut', MALFORMED_ROWS),
    ('[{"GameID": "whole"}', MALFORMED_ROWS),
    ('{"GameID": "whole", "Game_Length": 1', MALFORMED_ROWS),
    ('{"GameID": "whole", "Genre": "cut', MALFORMED_ROWS),
    ('[{"GameID": "a"}, 5]', MALFORMED_ROWS),
    ('[{"GameID": "a"}, null]', MALFORMED_ROWS),
    ("[{'GameID': 'single quotes'}]", MALFORMED_ROWS),
    ("null", MALFORMED_ROWS),
    ("service unavailable", MALFORMED_ROWS),
]


@pytest.mark.parametrize("source", ["folder", "file table"])
def test_reads_only_first_json_value_per_file(spark, source):
    files, expected = [], []
    for index, (body, rows) in enumerate(FILE_CONTENT_CASES):
        files.append(make_landed_file(f"Games/day/{index}.json", body))
        expected += rows
    if source == "folder":
        landing_dir = landing.create_scratch_landing(
            create_landing_files_df(spark, files)
        )
        records_df = landing.read_landing(spark, landing_dir, GAMES)
    else:
        records_df = landing.parse_landed_records(
            create_landing_files_df(spark, files), GAMES
        )
    actual = [(row[0], row[4]) for row in collect_rows(records_df.select(*GAME_FIELDS))]
    assert_same_rows(actual, expected)


def test_ignores_files_outside_landing_layout(spark, tmp_path):
    valid_paths = [
        "Games/2024-05-01/a.json",
        "Games/_x/.json",
        "Games/a b/1+1%20:é.json",
    ]
    ignored_paths = [
        "Games/a.json",
        "Games/a/b/c.json",
        "Games/a/b.JSON",
        "Archive/Games/a/b.json",
    ]
    landing_dir = str(tmp_path / "landing area")
    landing.write_files(
        create_landing_files_df(
            spark, [make_landed_file(p, game()) for p in valid_paths + ignored_paths]
        ),
        landing_dir,
    )
    paths_df = landing.read_landing(spark, landing_dir, GAMES).select("source_path")
    assert collect_rows(paths_df) == sorted((path,) for path in valid_paths)
    assert landing.read_landing(spark, landing_dir, PLAYERS).isEmpty()


def test_file_table_round_trip_preserves_paths_and_bodies(spark):
    paths = [
        "Games/a/b.json",
        "notes.txt",
        "../outside.json",
        "_hidden/a*[b]{c}.json",
        "x.json.gz",
    ]
    files_df = create_landing_files_df(
        spark, [make_landed_file(path, "é\r\n\U0001f3ae") for path in paths]
    )
    round_trip_df = landing.read_file_table(
        spark, landing.create_scratch_landing(files_df)
    )
    assert collect_rows(round_trip_df.select("path", "body")) == collect_rows(
        files_df.select("path", "body")
    )


def test_preserves_source_file_names_and_reports_hidden_files(spark, tmp_path):
    (tmp_path / "Games/day").mkdir(parents=True)
    for name in ("b%41 c.json", "_a.json"):
        (tmp_path / "Games/day" / name).write_text(json.dumps(game()))
    paths_df = landing.read_landing(spark, str(tmp_path), GAMES).select("source_path")
    assert collect_rows(paths_df) == [("Games/day/b%41 c.json",)]
    assert landing.list_hidden_deliveries(spark, str(tmp_path)) == ["Games/day/_a.json"]
