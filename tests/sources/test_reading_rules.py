"""Test that all landed file readers are consistent with bronze, using synthetic edge cases."""

import json

import pytest

from playstrata.incremental.compaction import compact
from playstrata.plans import bronze, refresh
from playstrata.quality import landed_files, reconciliation
from playstrata.schemas import GAME_FIELDS, GAMES
from playstrata.sources.inference import infer_fields
from playstrata.sources.landing import parse_landed_records
from tests.comparison import collect_rows
from tests.records import create_landing_files_df, make_landed_file, get_file_mtimes

RECORDS = [
    '{"GameID": "first", "GameID": "last", "Note": 1, "Note": "a \\"b\\": 2"}',
    '{"GameID": 1.50, "Genre": 1e400, "Rating": -0}',
    '{"GameID": "1.50", "Exact": 12345678901234567890.5, "Huge": 1e400}',
    f'{{"GameID": "long", "Round": 1000000000000000000.0, "Whole": {"9" * 39}}}',
    '{"GameID": "named", "source_path": "theirs", "Ping": 1, "ping": 2, "In": {"a": 1, "a": 2}}',
    '{"GameID": "marked"}',
]
EXPECTED_GAME_IDS = ["1.50", "1.50", "last", "long", "marked", "named"]


@pytest.fixture(scope="module")
def files(spark):
    bodies = ["[" + record.replace(", ", ",\r\n  ") + "]" for record in RECORDS]
    bodies[-1] = "\ufeff" + bodies[-1]
    return create_landing_files_df(
        spark, [make_landed_file(f"Games/d/{n}.json", b) for n, b in enumerate(bodies)]
    )


def test_file_table_and_audits_match_bronze(files):
    warehouse = refresh.refresh_scratch_warehouse(files)
    bronze_rows = collect_rows(warehouse.read(bronze.GAMES_TABLE))
    assert [row[0] for row in bronze_rows] == EXPECTED_GAME_IDS
    assert (
        collect_rows(parse_landed_records(files, GAMES).select(*GAME_FIELDS))
        == bronze_rows
    )
    assert set(
        collect_rows(landed_files.classify_files(files).select("status", "records"))
    ) == {("ok", 1)}
    assert (
        reconciliation.reconcile(warehouse, files).filter("NOT is_balanced").isEmpty()
    )


def test_infers_types_from_last_json_literal_for_each_key(files):
    inferred_types = dict(collect_rows(infer_fields(files).drop("dataset")))
    numeric_types = {
        "Exact": "double",
        "Huge": "double",
        "Round": "double",
        "Whole": "bigint",
    }
    assert (
        inferred_types.items()
        >= {"Note": "string", "In": "struct", **numeric_types}.items()
    )
    drift_df = landed_files.detect_schema_drift(files).filter(
        "field IN ('Note', 'GameID')"
    )
    expected = [("GameID", "mistyped", 1), ("Note", "undeclared", 1)]
    assert collect_rows(drift_df.select("field", "issue", "records")) == expected


def test_load_with_inferred_schema_preserves_all_fields(files):
    bronze_df = refresh.refresh_scratch_warehouse(files, infer_schema=True).read(
        bronze.GAMES_TABLE
    )
    assert [
        row[0] for row in collect_rows(bronze_df.select("GameID"))
    ] == EXPECTED_GAME_IDS
    colliding_fields_df = bronze_df.filter("GameID = 'named'").select(
        "source_path", "Ping", "ping_2"
    )
    assert collect_rows(colliding_fields_df) == [("theirs", 1, 2)]


def test_compaction_preserves_json_literals(files, tmp_path):
    def parse_preserving_literals(text):
        return json.loads(text, parse_float=str, parse_int=str, object_pairs_hook=repr)

    report_df = compact(files, str(tmp_path / "out"))
    assert collect_rows(report_df.select("records", "game_ids")) == [
        (6, len(set(EXPECTED_GAME_IDS)))
    ]
    (name,) = get_file_mtimes(tmp_path / "out")
    lines = (tmp_path / "out" / name).read_text().splitlines()
    assert sorted(map(parse_preserving_literals, lines)) == sorted(
        map(parse_preserving_literals, RECORDS)
    )
