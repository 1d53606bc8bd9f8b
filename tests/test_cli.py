"""Tests for the CLI, its settings and the shared folder."""

from dataclasses import asdict
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.config import Settings
from playmart.session import (
    SHARED_FOLDER_SETTING,
    delete_spill_files,
    get_shared_folder,
    spill,
)
from tests.support.compare import to_tuples
from tests.support.files import make_log_line, make_song_json, write_sources
from tests.support.rows import make_event, to_epoch_ms, make_song_record, write_data_dir


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command on two plays, one with a null user ID; return its exit code and stdout."""
    logs = {"a.json": [make_log_line(), make_log_line(userid=None)]}
    settings = write_sources(tmp_path, logs, {"s.json": make_song_json()})
    config_path = tmp_path / "playmart.toml"
    config_path.write_text(
        "\n".join(f'{key} = "{value}"' for key, value in asdict(settings).items())
    )

    def run_command(*args):
        exit_code = main([*map(str, args), "--config", str(config_path)])
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.fixture
def result(run, tmp_path):
    """Run a command, assert that it succeeds, and return the rows it writes."""

    def run_and_read_output(command, *args):
        output_path = tmp_path / "results" / command
        assert run(command, *args, "--output", output_path)[0] == 0
        return to_tuples(pq.read_table(output_path))

    return run_and_read_output


def test_warehouse_lifecycle_end_to_end(run, result, tmp_path, monkeypatch):
    exit_code, stdout = run("all")
    assert exit_code == 0
    assert "Which song titles are played most?\n   1. Tide: 1\n" in stdout

    delivery_dir = write_data_dir(
        tmp_path / "delivery", new_events=[make_event(), make_event(userid="2")]
    )
    assert ("songplays", 1, 1, 2) in result("deliver", "monday", delivery_dir)
    assert len(result("merge", "current_users", delivery_dir)) == 2
    chart = result("stream", "daily_chart", f"{delivery_dir}/new_events.parquet")
    assert [row[2:] for row in chart] == [("Tide", 2)]
    assert result("compact", "songplays") == [("songplays", 2, 2, 2, 1)]
    monkeypatch.setattr("playmart.sources.files._OWN_TOKENS", set())
    assert "songplays/data/load_no=1" in run("reclaim")[1]
    assert result(
        "sql", "SELECT count(*) FROM songplays JOIN time USING (start_time)"
    ) == [(2,)]
    assert result("query", "top_songs", tmp_path / "warehouse") == [("Tide", 2)]
    assert {row[-1] for row in result("audit")} == {0}
    assert run("reset")[0] == 0
    assert {count for _, count in result("counts")} == {0}


def test_load_delivery_backfill_and_extract_share_one_warehouse(
    run, result, tmp_path, monkeypatch
):
    assert run("etl")[0] == 0
    early_events = [make_event(song="Ebb", userid="2", ts=to_epoch_ms("2021-02-01"))]
    assert (
        run(
            "deliver",
            "monday",
            write_data_dir(tmp_path / "monday", new_events=early_events),
        )[0]
        == 0
    )
    late_songs = [
        make_song_record(song_id="S2", title="Ebb", received_at=datetime(2021, 2, 2))
    ]
    tuesday_dir = write_data_dir(tmp_path / "tuesday", new_songs=late_songs)
    backfilled_rows = result("backfill", tuesday_dir)
    assert [row[4] for row in backfilled_rows] == ["S2"]
    assert "1. Ebb: 1" in run("cycle", "tuesday", tuesday_dir)[1]
    assert result("extract", "2021-01-04 12:00:01", "2021-02-02") == backfilled_rows
    assert len(result("predict", "churn", "2021-02-02")) == 1
    assert result("sql", "SELECT scored_users FROM model_quality") == [(1,)]

    (tmp_path / "leaving.txt").write_text("2\n")
    monkeypatch.setattr("playmart.sources.files._OWN_TOKENS", set())
    exit_code, stdout = run("erase", tmp_path / "leaving.txt")
    assert exit_code == 1
    assert "songplays/data/load_no=2" in stdout


def test_strict_load_exits_with_error_on_invalid_row(run):
    exit_code, stdout = run("etl", "--strict")
    assert exit_code == 1
    assert "not_null:user_id" in stdout


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("inventory", "|logs/"),
        ("drift", "userAgent"),
        ("rejects", "reason"),
        ("load-folders", "|ok"),
        ("stream-logs", "a.json"),
    ],
)
def test_source_commands_print_expected_output(run, command, expected):
    exit_code, stdout = run(command)
    assert exit_code == 0
    assert expected in stdout


def test_packed_sources_give_same_results(run, tmp_path):
    assert run("pack", tmp_path / "packed")[0] == 0
    lines = pq.read_table(
        tmp_path / "packed" / "log_lines.parquet", columns=["line_no", "body"]
    )
    assert sorted(to_tuples(lines)) == [
        (1, make_log_line()),
        (2, make_log_line(userid=None)),
    ]
    assert "|Tide " in run("query", "files_to_answers", tmp_path / "packed")[1]


def test_settings_precedence_is_arguments_then_file_then_session(
    spark, configure, tmp_path
):
    names = ("warehouse", "log_data", "song_data")
    configure({f"spark.playmart.{name}": "session" for name in names})
    config_path = tmp_path / "playmart.toml"
    config_path.write_text('log_data = "file"\nsong_data = "file"')
    settings = Settings.load(
        spark, str(config_path), song_data="argument", log_data=None
    )
    assert settings == Settings("session", "file", "argument")


def test_missing_and_unknown_settings_raise(spark):
    with pytest.raises(ValueError, match="missing settings: warehouse"):
        Settings.load(spark)
    with pytest.raises(ValueError, match="unknown settings: logs"):
        Settings.load(spark, warehouse="w", logs="l")


def test_spill_files_remain_in_shared_folder_until_deleted(spark):
    spilled_df = spill(spark.range(3))
    spill_file, *_ = spilled_df.inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in spill_file
    delete_spill_files(spilled_df)
    assert not Path(spill_file.removeprefix("file:")).parent.exists()


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
