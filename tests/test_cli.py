import uuid
from unittest.mock import patch

import pytest

from playstrata import cli
from playstrata.sources.tables import GAMES_INFO, GAMES_UPDATES, PLAYERS_ACTIVITY
from tests.comparison import collect_rows
from tests.records import append_input_file, game, make_activity


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``{warehouse}``, ``{landing}`` and ``{output}`` to options."""
    cli_options = {
        "warehouse": f"--warehouse {tmp_path}/warehouse --prefix w{uuid.uuid4().hex}_",
        "landing": f"--landing {tmp_path}/landing",
        "output": f"--output {tmp_path}/output",
    }

    def run_command(command: str, *sql_templates: str) -> None:
        prefix = cli_options["warehouse"].split()[-1]
        with patch.object(cli, "build_session", return_value=spark):
            cli.main(
                [
                    *command.format(**cli_options).split(),
                    *(sql.format(prefix) for sql in sql_templates),
                ]
            )

    run_command(
        "generate {landing} --first 2024-05-01T00:00 --deliveries 2 --activities 50"
    )
    return run_command


def test_layers_run_separately_and_gold_is_queryable(spark, run, tmp_path):
    for command in (
        "bronze {warehouse} {landing}",
        "silver {warehouse}",
        "gold {warehouse}",
    ):
        run(command)
    run("sql {warehouse} {output}", "SELECT count(*) AS n FROM {}gold.Session_metrics")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/output")) == [(1,)]


def test_reconcile_fails_until_warehouse_catches_up(run, capsys):
    run("refresh {warehouse} {landing} --retry-wait 0")
    run("reconcile {warehouse} {landing}")
    run("generate {landing} --first 2024-05-02T00:00 --activities 5")
    with pytest.raises(SystemExit, match="out of balance"):
        run("reconcile {warehouse} {landing}")
    for command in ("ingest", "catch-up", "reconcile"):
        run(command + " {warehouse} {landing}")
    run("expired {warehouse} --keep-versions 1")
    assert "gold/session_metrics/v00000001" in capsys.readouterr().out


def test_landed_files_are_ingested_audited_and_compacted(spark, run, tmp_path, capsys):
    for command in ("ingest", "ingest --run 2", "audit", "salvage"):
        run(command + " {warehouse} {landing}")
    run("compact {landing} {output}")
    assert spark.read.text(f"{tmp_path}/output").count() == 120
    run(
        "sql {warehouse}",
        "SELECT run, count(*) AS n FROM {}bronze.players_activity GROUP BY run",
    )
    run(
        "sql {warehouse}",
        "SELECT status, count(*) AS n FROM {}ops.landing_file_audit GROUP BY 1",
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|100|" in stdout and "|ok|4|" in stdout


def test_query_runs_by_name(run, data_dir, capsys):
    run(f"query player_level_metrics --data {data_dir}")
    assert "Mid-Level" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not take --warehouse"):
        run(f"query player_level_metrics --data {data_dir} {{warehouse}}")


def test_stream_resumes_in_persistent_warehouse(spark, run, tmp_path):
    for session_id in ("first", "second"):
        append_input_file(
            tmp_path, PLAYERS_ACTIVITY, [make_activity(SessionID=session_id)]
        )
        run(f"query stream_silver_activities --data {tmp_path} {{warehouse}}")
    silver_df = spark.read.parquet(f"{tmp_path}/warehouse/silver/players_activity")
    assert collect_rows(silver_df.select("SessionID")) == [("first",), ("second",)]


@pytest.mark.parametrize("stream_first", [True, False])
def test_batch_and_streaming_gold_updates_are_mutually_exclusive(
    run, tmp_path, stream_first
):
    append_input_file(tmp_path, GAMES_INFO, [game()])
    append_input_file(tmp_path, PLAYERS_ACTIVITY, [make_activity()])
    run(f"query silver_layer_job --data {tmp_path} {{warehouse}}")
    stream_command = f"query stream_gold_metrics --data {tmp_path} {{warehouse}}"
    batch_command = f"update-gold --input {tmp_path}/players_activity.parquet --batch 0 {{warehouse}}"
    run(stream_command if stream_first else batch_command)
    with pytest.raises(
        (SystemExit, ValueError), match="A stream keeps|has no checkpoint"
    ):
        run(batch_command if stream_first else stream_command)


def test_batches_update_warehouse_incrementally(spark, run, tmp_path):
    append_input_file(tmp_path, GAMES_UPDATES, [game()])
    run(f"merge-games --input {tmp_path}/games_updates.parquet {{warehouse}}")
    for batch_id, records in enumerate(
        [[], [make_activity(EndTime=None), make_activity()]], start=1
    ):
        append_input_file(tmp_path, PLAYERS_ACTIVITY, records)
        batch_options = (
            f"--input {tmp_path}/players_activity.parquet --batch {batch_id}"
        )
        for command in ("merge-sessions", "backfill", "update-gold"):
            run(f"{command} {batch_options} {{warehouse}}")
    totals_sql = """
        SELECT (SELECT count(*) FROM {0}silver.sessions) AS sessions,
               (SELECT count(*) FROM {0}silver.activity_by_play_date) AS records,
               (SELECT Total_QuestsCompleted FROM {0}gold.games_genre_metrics) AS quests
    """
    run("sql {warehouse} {output}", totals_sql)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/output")) == [(1, 2, 4)]
