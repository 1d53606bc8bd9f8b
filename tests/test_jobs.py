"""Test the batch jobs against files on disk and verify the resulting warehouse state."""

import gzip
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote

import pytest

from playmart.jobs import analysis, etl, queries, reset, resume, staging
from playmart.jobs.counts import count_table_rows
from playmart.plans.sql import SONGPLAYS_SQL
from playmart.quality.sources import folder_inventory
from playmart.quality.staged import enforce_constraints
from playmart.sources import inputs
from playmart.sources.json_records import drop_blank_bodies
from playmart.sources.table import ConstraintViolation
from playmart.sources.warehouse import Warehouse
from playmart.streaming import loads
from playmart.tables import SONGPLAYS, STAGING_EVENTS, STAR_TABLES, TIME
from tests.support.compare import (
    assert_same_table,
    to_multiset,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from tests.support.files import (
    make_log_line,
    make_song_json,
    write_files,
    write_sources,
)
from tests.support.rows import (
    make_event,
    make_events_df,
    read_rows,
    make_song_record,
    make_song_records_df,
    write_data_dir,
)


@pytest.fixture
def settings(tmp_path):
    """Settings for sources with one valid log file and one containing synthetic bad records."""
    logs = {
        "2021/01/a.json": [make_log_line(length=201.4), "", make_log_line(userid=None)],
        "2021/02/b.json": [
            make_log_line(length=201.5),
            '{"ts": 1',
            make_log_line(ts=None) + make_log_line(),
        ],
    }
    songs = {
        "A/B/C/one.json": make_song_json(duration=199.5),
        "two.json": make_song_json(title="Ebb"),
    }
    return write_sources(tmp_path, logs, songs)


def test_etl_loads_all_tables_from_nested_folders(spark, settings, warehouse):
    report = etl.run_etl(spark, settings)
    assert to_tuples(
        report.select("table_name", "status", "row_count", "rejected_rows")
    ) == [
        ("staging_events", "ok", 4, 2),
        ("staging_songs", "ok", 2, 0),
        ("songplays", "ok", 3, 1),
        ("users", "ok", 1, 1),
        ("songs", "ok", 2, 0),
        ("artists", "ok", 1, 0),
        ("time", "ok", 1, 0),
    ]
    assert to_multiset(warehouse.read(SONGPLAYS).select("song_id")) == to_multiset(
        [("S1",), ("S1",), (None,)]
    )
    rejected_df = warehouse.table("staging_events").quarantine()
    assert sorted(
        to_tuples(rejected_df.selectExpr("faults", "right(file_path, 9)", "raw_text"))
    ) == [
        ("malformed", "02/b.json", '{"ts": 1'),
        ("not_null:ts", "02/b.json", make_log_line(ts=None)),
    ]
    assert sorted(to_tuples(rejected_df.select("line_no"))) == [(2,), (3,)]
    assert warehouse.unused_folders() == []


def test_streaming_rejects_include_line_numbers(spark, settings, warehouse):
    loads.load_event_logs(spark, settings).awaitTermination()
    rejected_df = warehouse.table(STAGING_EVENTS.name).quarantine()
    assert to_multiset(rejected_df.select("faults", "line_no")) == to_multiset(
        [("malformed", 2), ("not_null:ts", 3)]
    )


def test_log_load_uses_single_scan_without_shuffle(spark, settings):
    plan = get_physical_plan(staging.checked_logs(spark, settings))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_log_load_supports_glob_patterns_and_gzip(spark, settings):
    gzip_path = Path(settings.log_data, "2021", "01", "more.json.gz")
    gzip_path.write_bytes(
        gzip.compress(f"{make_log_line()}\r\n{make_log_line()}".encode())
    )
    january_settings = replace(settings, log_data=f"{settings.log_data}/2021/01*")
    assert (
        staging.load_event_logs(spark, january_settings, strict=True).read().count()
        == 4
    )


def test_unusual_file_names_and_empty_files_match_packed_sources(spark, tmp_path):
    names = [
        "a.json",
        "_/x.json",
        "_z.json",
        ".dot/_deep/y.json",
        "b/.c d[1].json",
        "_k=v.json",
    ]
    logs = {
        name: [make_log_line(song=name), f"{name} is made-up junk"] for name in names
    }
    songs = {name: make_song_json(title=name) for name in names} | {"A/empty.json": ""}
    file_settings = write_sources(tmp_path, logs, songs)
    markers = dict.fromkeys(
        ["_SUCCESS", "_temporary/0/a.json", ".a.json.tmp"], "not data"
    )
    for source in (file_settings.log_data, file_settings.song_data):
        write_files(Path(source), markers)
    packed_dir = write_data_dir(
        tmp_path / "packed",
        log_lines=[
            {"file_path": f"logs/{name}", "line_no": n, "body": body}
            for name, lines in logs.items()
            for n, body in enumerate(lines, start=1)
        ],
        song_files=[
            {"file_path": f"songs/{name}", "body": body} for name, body in songs.items()
        ],
    )
    packed_settings = inputs.scratch_settings(spark, packed_dir)
    assert to_multiset(folder_inventory(spark, file_settings)) == to_multiset(
        folder_inventory(spark, packed_settings)
    )
    for load in (staging.load_event_logs, staging.load_song_files):
        rows = to_multiset(load(spark, file_settings).read())
        assert rows == to_multiset(load(spark, packed_settings).read())
        assert rows.total() == len(names)
    reject_locations = to_tuples(
        staging.report_rejects(spark, file_settings)
        .read()
        .select("file_path", "line_no")
    )
    assert {(unquote(path), n) for path, n in reject_locations} == {
        (f"file:{file_settings.log_data}/{name}", 2) for name in names
    }
    quarantine = (
        Warehouse(spark, file_settings.warehouse)
        .table(STAGING_EVENTS.name)
        .quarantine()
    )
    assert to_multiset(quarantine.select("file_path", "line_no")) == to_multiset(
        reject_locations
    )


def test_missing_source_fails_only_its_own_table(spark, settings):
    report = etl.run_etl(
        spark, replace(settings, song_data=settings.song_data + "-missing")
    )
    (failed,) = report.where("status = 'failed'").collect()
    assert failed.table_name == "staging_songs"
    assert "PATH_NOT_FOUND" in failed.error
    assert report.where("table_name = 'songplays'").first().row_count == 3


def test_full_pipeline_run_replaces_existing_data(spark, settings):
    staging.load_event_logs(spark, settings)
    _, answers = analysis.files_to_answers(spark, settings, k=1)
    assert to_tuples(answers.select("question", "label", "total")) == [
        (1, "Ebb", 2),
        (2, "12", 800),
        (3, "Ana", 800),
        (4, "1", 3),
    ]


def test_analysis_raises_on_missing_table(spark, settings):
    with pytest.raises(LookupError, match="songplays"):
        analysis.run_analysis(spark, settings)


def test_failed_folder_loads_no_rows_and_reports_first_bad_line(
    spark, settings, warehouse
):
    report = staging.load_log_folders(spark, settings).orderBy("folder")
    assert to_tuples(report.drop("folder", "bad_file")) == [
        (3, 0, "ok", 2, None),
        (3, 2, "failed", 0, 2),
    ]
    events_table = warehouse.table("staging_events")
    assert events_table.read().count() == 2
    assert sorted(to_tuples(events_table.quarantine().select("line_no"))) == [
        (2,),
        (3,),
    ]


def test_reject_line_numbers_are_correct_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    line_counts = {"long.json": 120, "short.json": 3, "other.json": 20}
    # Each synthetic malformed line contains its own line number.
    logs = {
        name: [
            f"line {n}" if n % 7 == 1 else make_log_line() for n in range(1, count + 1)
        ]
        for name, count in line_counts.items()
    }
    settings = write_sources(
        tmp_path, logs | {"clean.json": [make_log_line()]}, {"s.json": make_song_json()}
    )
    report = staging.report_rejects(spark, settings).read()
    for rejected_df in (report, staging.load_event_logs(spark, settings).quarantine()):
        actual = rejected_df.selectExpr(
            "substring_index(file_path, '/', -1)", "line_no", "raw_text"
        )
        assert to_multiset(actual) == to_multiset(
            (name, n, f"line {n}")
            for name, count in line_counts.items()
            for n in range(1, count + 1, 7)
        )


def test_rejects_are_quarantined_when_source_file_changes_during_load(
    spark, settings, warehouse
):
    def overwrite_file_and_locate(rejected_df):
        Path(settings.log_data, "2021/02/b.json").write_text(make_log_line())
        return staging.get_line_locator(settings)(rejected_df)

    table = warehouse.create(STAGING_EVENTS)
    table.append(
        drop_blank_bodies(staging.checked_logs(spark, settings)),
        locate=overwrite_file_and_locate,
    )
    assert to_tuples(table.quarantine().select("line_no")) == [(None,), (None,)]


def test_reset_empties_only_staging_and_star_tables(spark, settings, warehouse):
    other_spec = replace(STAGING_EVENTS, name="other")
    for spec in (STAGING_EVENTS, other_spec):
        warehouse.store(spec, make_events_df(spark, [make_event()]))
    for _ in range(2):
        reset.reset_warehouse(spark, settings)
        assert set(count_table_rows(warehouse).values()) == {0}
    assert warehouse.read(other_spec).count() == 1


def test_reset_reports_schema_and_previous_row_counts(spark, small_dir):
    report = queries.reset_warehouse(spark, small_dir).collect()
    staging_counts = {
        name: len(read_rows(small_dir, name))
        for name in ("staging_events", "staging_songs")
    }
    assert len(report) == 18 + 10 + 9 + 5 + 5 + 5 + 7
    assert all(
        (row.rows_before, row.rows_after) == (staging_counts.get(row[0]), 0)
        for row in report
    )
    assert all(row.required for row in report if row.table_name == "time")
    assert [row[:4] for row in report if row.required and row.table_name != "time"] == [
        ("staging_events", "ts", 16, "bigint"),
        ("songplays", "songplay_id", 1, "bigint"),
        ("songplays", "start_time", 2, "timestamp_ntz"),
        ("songplays", "user_id", 3, "string"),
        ("users", "user_id", 1, "string"),
        ("songs", "song_id", 1, "string"),
        ("artists", "artist_id", 1, "string"),
    ]


def test_fact_table_has_unique_positive_surrogate_keys(spark, data_dir):
    facts = queries.build_songplays(spark, data_dir)
    assert_same_table(facts.drop("songplay_id"), run_sql(SONGPLAYS_SQL, data_dir))
    ids = [key for (key,) in to_tuples(facts.select("songplay_id"))]
    assert len(set(ids)) == len(ids)
    assert min(ids) >= 1


def test_build_interrupted_twice_writes_each_row_exactly_once(spark, warehouse):
    staging_dfs = make_events_df(
        spark, [make_event(), make_event()]
    ), make_song_records_df(spark, [make_song_record()])
    assert "songplays" in resume.run_build_steps(warehouse, "night", *staging_dfs)
    facts = to_multiset(warehouse.read(SONGPLAYS))
    assert "artists" in resume.run_build_steps(warehouse, "night", *staging_dfs)
    expected = [
        ("songplays", 2, 2),
        ("users", 2, 1),
        ("songs", 2, 1),
        ("artists", 3, 1),
    ]
    for _ in range(2):
        report = resume.finish_build(warehouse, "night", *staging_dfs)
        assert to_tuples(report) == [*expected, ("time", 3, 1)]
    assert to_multiset(warehouse.read(SONGPLAYS)) == facts
    assert all(len(warehouse.table(spec.name).folders) == 1 for spec in STAR_TABLES)


def test_build_with_same_id_repopulates_tables_after_reset(spark, settings, warehouse):
    staging_dfs = make_events_df(spark, [make_event()]), make_song_records_df(
        spark, [make_song_record()]
    )
    for _ in range(2):
        reset.reset_warehouse(spark, settings)
        report = resume.finish_build(warehouse, "nightly", *staging_dfs)
        assert to_tuples(report) == [(spec.name, 1, 1) for spec in STAR_TABLES]


def test_hourly_totals_join_time_dimension_only_when_requested(
    spark, settings, warehouse
):
    staging_dfs = make_events_df(spark, [make_event()]), make_song_records_df(
        spark, [make_song_record()]
    )
    etl.append_star_tables(warehouse, *staging_dfs)
    etl.append_star_tables(warehouse, *staging_dfs, [TIME])
    for join_time_dimension, seconds in ((False, 200), (True, 400)):
        answers = analysis.run_analysis(
            spark, settings, through_time=join_time_dimension
        )
        assert to_tuples(answers.where("question = 2").select("label", "total")) == [
            ("12", seconds)
        ]


def test_length_constraint_counts_bytes_and_never_truncates(spark, warehouse):
    at_limit = "é" * 100
    too_long = "é" * 101
    spec = inputs.NEW_EVENTS
    events = make_events_df(
        spark, [make_event(song=at_limit), make_event(song=too_long, userid=None)]
    )
    enforce_constraints(warehouse, spec, events)
    rejected_df = warehouse.table(spec.name).quarantine().select("song", "faults")
    assert to_tuples(rejected_df) == [(too_long, "not_null:userid,too_long:song")]
    with pytest.raises(ConstraintViolation):
        enforce_constraints(warehouse, spec, events, strict=True)
    assert to_tuples(warehouse.read(spec).select("song")) == [(at_limit,)]
