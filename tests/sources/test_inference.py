import pytest

from playstrata.schemas import DATASETS, PLAYERS
from playstrata.sources.inference import with_inferred_schemas, infer_fields
from playstrata.sources.landing import read_landing, create_scratch_landing
from tests.comparison import collect_rows
from tests.records import create_landing_files_df, game, make_landed_file


def test_single_value_can_widen_inferred_type(spark):
    bodies = [
        '[{"whole": 1, "fraction": 1, "power": 1, "mixed": 1, "unset": null, "flag": true}]',
        '{"whole": -2, "fraction": 7.0, "power": 1e3, "mixed": false, "list": [], "object": {}}',
        "[{",
    ]
    files_df = create_landing_files_df(
        spark, [make_landed_file(f"Games/d/{n}.json", b) for n, b in enumerate(bodies)]
    )
    assert dict(collect_rows(infer_fields(files_df).drop("dataset"))) == {
        "whole": "bigint",
        "fraction": "double",
        "power": "double",
        "mixed": "string",
        "unset": "string",
        "flag": "boolean",
        "list": "array",
        "object": "struct",
        "_corrupt_record": "string",
    }


def test_flat_records_match_spark_schema_inference(spark):
    contents = [
        [game(Price=7, Beta=True)],
        game(Price=0.5, Game_Length="7", Note=None),
        "[{",
        "",
    ]
    files_df = create_landing_files_df(
        spark,
        [make_landed_file(f"Games/d/{n}.json", c) for n, c in enumerate(contents)],
    )
    landing_dir = create_scratch_landing(files_df)
    games, players = with_inferred_schemas(DATASETS, files_df)
    loaded_df = read_landing(spark, landing_dir, games).drop("source_path")
    expected_df = spark.read.json(f"{landing_dir}/Games/*/*.json", multiLine=True)
    assert (loaded_df.dtypes, collect_rows(loaded_df)) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )
    assert players == PLAYERS


def test_loads_nested_values_as_json_and_prefers_declared_field_casing(spark):
    body = '{"GameID": "g", "gameid": 1, "Tags": ["a"], "Shop": {"open":true}}'
    files_df = create_landing_files_df(
        spark, [make_landed_file("Games/day/a.json", body)]
    )
    games, _ = with_inferred_schemas(DATASETS, files_df)
    loaded_df = read_landing(spark, create_scratch_landing(files_df), games).drop(
        "source_path"
    )
    nested_fields = {"Shop": '{"open":true}', "Tags": '["a"]'}
    assert loaded_df.first().asDict() == {"GameID": "g", "gameid_2": 1, **nested_fields}


def test_quoted_number_does_not_trigger_file_rescan(spark):
    records = [game(Game_Length=length) for length in ("7", *range(2000))]
    landed_file = make_landed_file("Games/day/a.json", records)
    files_df = create_landing_files_df(spark, [landed_file])
    games, _ = with_inferred_schemas(DATASETS, files_df)
    loaded_df = read_landing(spark, create_scratch_landing(files_df), games).select(
        "Game_Length"
    )
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_read_before = storage_stats.getLong("bytesRead")
    assert collect_rows(loaded_df) == sorted(
        (str(record["Game_Length"]),) for record in records
    )
    assert (
        0
        < storage_stats.getLong("bytesRead") - bytes_read_before
        < 2 * len(landed_file["body"])
    )


def test_raises_when_field_count_exceeds_limit(spark):
    files_df = create_landing_files_df(
        spark, [make_landed_file("Games/day/a.json", game())]
    )
    with pytest.raises(ValueError, match="more than 5 field names"):
        with_inferred_schemas(DATASETS, files_df, max_fields=5)
