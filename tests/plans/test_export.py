import json
import re
from collections import Counter

from playstrata.plans import export
from playstrata.schemas import GAME_FIELDS, GAMES, PLAYERS
from playstrata.sources.landing import read_landing
from tests.comparison import collect_rows
from tests.records import (
    create_activity_df,
    at,
    game,
    make_activity,
    get_file_mtimes,
    create_updates_df,
)

EXPORT_PATH_PATTERN = r"Players/(\d{4}-\d\d-\d\d)/players_activity_\1_(\d\d)[^/]*\.json"


def test_export_writes_size_limited_json_arrays_partitioned_by_hour(spark, tmp_path):
    records = [make_activity(landed_at=at("2024-03-01T23:59:59"))] * 95
    records += [
        make_activity(SessionID=f"s{n}", landed_at=at("2024-03-02T00:00"))
        for n in range(25)
    ]
    file_count = export.write_to_landing(
        create_activity_df(spark, records), PLAYERS, str(tmp_path), limit=10
    )

    records_per_hour = Counter()
    for path in get_file_mtimes(tmp_path):
        file_records = json.loads((tmp_path / path).read_text())
        assert 1 <= len(file_records) <= 10
        assert all(
            record | {"SessionID": "s"} == make_activity() for record in file_records
        )
        records_per_hour[re.fullmatch(EXPORT_PATH_PATTERN, path).groups()] += len(
            file_records
        )
    assert records_per_hour == {("2024-03-01", "23"): 95, ("2024-03-02", "00"): 25}
    assert file_count == len(get_file_mtimes(tmp_path))


def test_export_round_trips_arbitrary_strings_and_nulls(spark, tmp_path):
    texts = ["", " ", None, 'a\r\n"b"\\', "],[", "\x00 \U0001f3ae", "x" * 5000]
    records = [game(Publisher=text) for text in texts] + [dict.fromkeys(GAME_FIELDS)]
    updates_df = create_updates_df(spark, records)
    export.write_to_landing(updates_df, GAMES, str(tmp_path))
    loaded_df = read_landing(spark, str(tmp_path), GAMES)
    result_df = loaded_df.select(*GAME_FIELDS, export.batch_hour("source_path"))
    assert collect_rows(result_df) == collect_rows(updates_df)
