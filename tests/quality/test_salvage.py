"""Tests for record recovery, using synthetic, intentionally corrupted files."""

import json
import re
from itertools import accumulate

from playstrata.plans import bronze
from playstrata.quality import landed_files, queries, salvage
from playstrata.sources.landing import read_file_table, create_scratch_landing
from playstrata.sources.tables import LANDING_FILES
from tests.comparison import collect_rows, fetch_sql_rows
from tests.records import create_landing_files_df, game, make_landed_file, make_activity


def salvaged(spark, bodies):
    """Return the records recovered from each file body."""
    files_df = create_landing_files_df(
        spark, [make_landed_file(str(n), body) for n, body in enumerate(bodies)]
    )
    salvaged_by_path = dict(collect_rows(salvage.salvage_files(files_df)))
    return [
        json.loads(salvaged_by_path.get(f"{n}.salvaged.json", "[]"))
        for n in range(len(bodies))
    ]


def test_recovers_only_complete_records_at_every_truncation_offset(spark):
    records = [
        {"a": '}, {"b": 1}]'},
        {},
        {"é": [{"inner": 1}, {"inner": 2}]},
        {"c": "\\"},
        game(),
    ]
    parts = [json.dumps(record, ensure_ascii=False) for record in records]
    body = f"[{','.join(parts)}]"
    end_offsets = list(accumulate(len(part) + 1 for part in parts))
    offsets = range(len(body))
    expected = [
        [record for record, end in zip(records, end_offsets) if end <= offset]
        for offset in offsets
    ]
    assert salvaged(spark, [body[:offset] for offset in offsets]) == expected


def test_recovers_only_records_missed_by_load(spark):
    cases = {
        '[{"n": 1}]': [],
        '[{"n": 1}]\r\n[{"n": 2}, {"n": 2}]': [{"n": 2}, {"n": 2}],
        '{"n": 1}\n{"n": 2}\n{"n"': [{"n": 2}],
        '[] [{"n": 1}]': [{"n": 1}],
        '[{"n": 1}, 17, null, "{}", {"n": 2}]': [{"n": 1}, {"n": 2}],
        '[{"n": 1}, {"n": NaN}]': [{"n": 1}],
        '[{"n": 1}, ' + '{"deep": ' * 50_000: [{"n": 1}],
        "upload failed": [],
    }
    assert salvaged(spark, list(cases)) == list(cases.values())


def test_load_after_salvage_ingests_each_complete_record_once(spark, warehouse):
    activities = [make_activity(SessionID=session_id) for session_id in "abcde"]
    files = [
        make_landed_file(
            "Players/day/twice.json",
            json.dumps(activities[:1]) + json.dumps(activities[1:3]),
        ),
        make_landed_file("Players/day/cut off.json", json.dumps(activities[3:])[:-9]),
        make_landed_file("Games/day/cut.json", json.dumps([game()])[:-1]),
    ]
    landing_dir = create_scratch_landing(create_landing_files_df(spark, files))
    for expected_file_count in (3, 0):
        landed_files.audit(warehouse, read_file_table(spark, landing_dir))
        assert salvage.salvage(warehouse, landing_dir) == expected_file_count
    bronze.run(warehouse, landing_dir)
    sessions_df = warehouse.read(bronze.ACTIVITY_TABLE).select("SessionID")
    assert collect_rows(sessions_df) == [(None,), ("a",), ("b",), ("c",), ("d",)]
    assert collect_rows(warehouse.read(bronze.GAMES_TABLE).select("GameID")) == [
        (None,),
        ("g",),
    ]


def test_salvaged_session_ids_appear_in_their_source_files(spark, any_dir):
    bodies_by_path = dict(
        fetch_sql_rows("SELECT path, body FROM landing_files", any_dir)
    )
    records = queries.landing_file_salvage(spark, any_dir).collect()
    assert records
    for record in records:
        source_body = bodies_by_path[
            record.source_path.removesuffix(salvage.SALVAGED_SUFFIX)
        ]
        assert (record.SessionID or "") in source_body


def test_recovers_records_before_and_after_corruption(spark):
    def make_corrupt_case(index, offset):
        records = [
            game(GameID=f"{index}{suffix}", Client={"GameID": "nested"})
            for suffix in "abc"
        ]
        first, middle, last = map(json.dumps, records)
        variants = [
            f"[{first},{middle[:offset]}[{last}]",
            f"[{first},{middle[:offset]}\n<log>\n,{last}]",
        ]
        return variants[index % 2], [records[0], records[2]]

    record_length = len(json.dumps(game(GameID="0b", Client={"GameID": "nested"})))
    bodies, expected = zip(
        *(make_corrupt_case(index, index // 2) for index in range(2, 2 * record_length))
    )
    assert salvaged(spark, bodies) == list(expected)


def test_salvage_deduplicates_redelivered_records(spark):
    activities = [make_activity(SessionID=session_id) for session_id in "abcdef"]
    corrupt_files = [
        make_landed_file("Players/day/1.json", json.dumps(activities[:3])[:-1]),
        make_landed_file(
            "Players/day/2.json",
            json.dumps(activities[3:5])[:-1] + json.dumps(activities[3:]),
        ),
        make_landed_file(
            "Players/day/3.json", json.dumps(activities[3:], indent=2)[:-9]
        ),
    ]
    all_files = [*corrupt_files, make_landed_file("Players/day/4.json", activities[:2])]
    salvaged_files = collect_rows(
        salvage.salvage_files(
            create_landing_files_df(spark, corrupt_files),
            create_landing_files_df(spark, all_files),
        )
    )
    assert [json.loads(body) for _, body in salvaged_files] == [
        activities[2:3],
        activities[3:],
    ]


def test_recovers_all_complete_flat_records_from_faulty_uploads(
    spark, warehouse, data_dir
):
    files_df = LANDING_FILES.read_files(spark, f"{data_dir}/landing_incidents.parquet")
    landing_dir = create_scratch_landing(files_df)
    landed_files.audit(warehouse, files_df)
    assert salvage.salvage(warehouse, landing_dir) > 0
    bronze.run(warehouse, landing_dir, infer_schema=True)
    loaded_session_ids = {
        row[0]
        for row in warehouse.read(bronze.ACTIVITY_TABLE).select("SessionID").collect()
    }
    field_pattern = r'\s*"\w+":\s*(?:"[^"\n]*"|[-\d.]+|null)\s*'
    for row in files_df.filter(
        files_df.path.rlike(r"^Players/[^/]+/[^/]+\.json$")
    ).collect():
        for record_json in re.findall(
            rf"\{{{field_pattern}(?:,{field_pattern})*\}}", row.body
        ):
            assert json.loads(record_json).get("SessionID") in loaded_session_ids
