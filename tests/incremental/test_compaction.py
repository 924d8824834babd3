import json
from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from playstrata.incremental.compaction import compact
from playstrata.sources.landing import read_file_table, create_scratch_landing
from tests.comparison import collect_rows
from tests.records import (
    create_landing_files_df,
    game,
    make_landed_file,
    get_file_mtimes,
)


def read_written_records(output_dir):
    lines = (
        line
        for name in get_file_mtimes(output_dir)
        for line in (output_dir / name).open()
    )
    return sorted(map(json.loads, lines), key=json.dumps)


def test_compaction_preserves_values_and_leaves_source_files_unchanged(spark, tmp_path):
    edge_case = game(
        Game_Length="7", Publisher='two\nlines "é"', Price=7.0, Tags=[1, {"a": None}]
    )
    files = [
        make_landed_file("Games/day/array.json", [game(), game(), edge_case]),
        make_landed_file("Games/day/lone.json", edge_case),
        make_landed_file("Games/day/cut_off.json", "[{"),
    ]
    landing = create_scratch_landing(create_landing_files_df(spark, files))
    mtimes_before = get_file_mtimes(landing)
    compact(read_file_table(spark, landing), str(tmp_path / "out"))
    assert read_written_records(tmp_path / "out") == sorted(
        [game(), game(), edge_case, edge_case], key=json.dumps
    )
    assert get_file_mtimes(landing) == mtimes_before


def test_rerun_overwrites_output_using_new_target_file_size(spark, tmp_path):
    games = [game(GameID=f"g{n:02}") for n in range(40)]
    files_df = create_landing_files_df(
        spark, [make_landed_file(f"Games/d/{n}.json", [g]) for n, g in enumerate(games)]
    )
    for target_bytes, expected_file_count in ((1200, 4), (10**6, 1)):
        report_df = compact(files_df, str(tmp_path / "out"), target_bytes)
        assert collect_rows(report_df) == [
            ("Games", date(2024, 5, 1), 40, 40, 40, expected_file_count)
        ]
        assert read_written_records(tmp_path / "out") == games


def test_arrow_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    arrow_udf = F.arrow_udf
    log_path = tmp_path / "batch_sizes"

    def make_logging_udf(func, return_type):
        def logging_wrapper(texts: pa.Array, counts: pa.Array) -> pa.Array:
            with log_path.open("a") as log_file:
                print(texts.nbytes, file=log_file)
            return func(texts, counts)

        return arrow_udf(logging_wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_logging_udf)
    record = game(Publisher="x" * 10_000)
    record_counts = [10] * 100 + [150]
    files = [
        make_landed_file(f"Games/d/{n}.json", [record] * count)
        for n, count in enumerate(record_counts)
    ]
    report_df = compact(
        create_landing_files_df(spark, files).coalesce(1), str(tmp_path / "out")
    )
    assert collect_rows(report_df) == [("Games", date(2024, 5, 1), 101, 1150, 1, 1)]
    assert max(map(int, log_path.read_text().split())) < 3 * 1024**2
