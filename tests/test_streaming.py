"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.jobs.analysis import read_star_schema
from playmart.jobs.etl import append_star_tables
from playmart.jobs.reset import reset_warehouse
from playmart.plans.questions import top_usage_hours
from playmart.plans.sql import SONGPLAYS_SQL
from playmart.sources import inputs
from playmart.sources.trees import SourceTree
from playmart.streaming import loads, runner, sql, summaries
from playmart.tables import SONGPLAYS, STAGING_EVENTS
from tests.support.compare import assert_same_table, to_multiset, run_sql, to_tuples
from tests.support.faults import stopping_after_commit, stopping_before_commit
from tests.support.files import make_log_line, write_files, write_sources
from tests.support.rows import (
    make_arrow_table,
    make_event,
    make_events_df,
    to_epoch_ms,
    read_rows,
    make_song_record,
    make_song_records_df,
)

STREAMS = [
    (SONGPLAYS, loads.append_songplays, SONGPLAYS_SQL),
    (
        loads.DISTINCT_EVENTS,
        loads.dedup_events,
        "SELECT DISTINCT * FROM staging_events",
    ),
    (summaries.HOURLY_USAGE, summaries.hourly_usage, sql.HOURLY_USAGE_SQL),
    (summaries.DAILY_CHART, summaries.daily_chart, sql.DAILY_CHART_SQL),
    (summaries.USER_ACTIVITY, summaries.user_activity, sql.USER_ACTIVITY_SQL),
    (
        summaries.LISTENING_SESSIONS,
        summaries.listening_sessions,
        sql.LISTENING_SESSIONS_SQL,
    ),
]


class Inbox:
    """A landing directory for Parquet event files, read as a streaming source."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self._folder = folder
        self.stream = runner.read_parquet(spark, str(folder), STAGING_EVENTS.ddl)

    def deliver(self, rows) -> None:
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, STAGING_EVENTS.columns), self._folder / file_name
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("spec", "start", "statement"), STREAMS, ids=[s[0].name for s in STREAMS]
)
def test_stream_matches_batch_result_with_out_of_order_events_and_restarts(
    spark, warehouse, inbox, awkward_dir, spec, start, statement
):
    rows = read_rows(awkward_dir, "staging_events")
    Random(1).shuffle(rows)
    needs_records = spec in (SONGPLAYS, summaries.DAILY_CHART)
    static_inputs = [inputs.records(spark, awkward_dir)] if needs_records else []

    def run_stream():
        start(warehouse, inbox.stream, *static_inputs).awaitTermination()

    for batch_index, inject_failure in enumerate(
        [stopping_before_commit, stopping_after_commit]
    ):
        inbox.deliver(rows[batch_index::3])
        with inject_failure(spec.name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
        run_stream()
    inbox.deliver(rows[2::3])
    run_stream()

    expected = run_sql(statement, awkward_dir)
    assert_same_table(warehouse.read(spec).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("spec", "start"),
    [
        (summaries.HOURLY_USAGE, summaries.hourly_usage),
        (summaries.TITLE_PLAYS, summaries.daily_chart),
        (summaries.LISTENING_SESSIONS, summaries.listening_sessions),
    ],
)
def test_timestamps_in_wrong_unit_are_quarantined_without_blocking_stream(
    spark, warehouse, inbox, spec, start
):
    static_inputs = (
        [make_song_records_df(spark, [make_song_record()])]
        if start is summaries.daily_chart
        else []
    )
    for factors in ([1, 1000], [-1000, 1_000_000]):
        inbox.deliver(
            [make_event(ts=to_epoch_ms("2021-01-04") * factor) for factor in factors]
        )
        start(warehouse, inbox.stream, *static_inputs).awaitTermination()
    target = warehouse.table(spec.name)
    assert (target.read().count(), target.quarantine().count()) == (1, 3)


def test_late_play_merges_sessions_across_week_boundary(warehouse, inbox):
    def ingest_and_count_session_plays(*timestamps):
        inbox.deliver(
            [make_event(ts=to_epoch_ms(timestamp)) for timestamp in timestamps]
        )
        summaries.listening_sessions(warehouse, inbox.stream).awaitTermination()
        sessions = warehouse.read(summaries.LISTENING_SESSIONS).orderBy("start_ts")
        return [row.plays for row in sessions.collect()]

    assert ingest_and_count_session_plays(
        "2020-12-01", "2021-01-03 23:40", "2021-01-04 00:40"
    ) == [1, 1, 1]
    assert ingest_and_count_session_plays("2021-01-04 00:10") == [1, 3]
    assert ingest_and_count_session_plays("2021-01-04 01:10:00.001") == [1, 3, 1]
    assert ingest_and_count_session_plays() == [1, 3, 1]


@pytest.mark.parametrize(
    ("spec", "start"),
    [
        (summaries.USER_ACTIVITY, summaries.user_activity),
        (summaries.LISTENING_SESSIONS, summaries.listening_sessions),
    ],
)
def test_late_event_does_not_rewrite_files_of_other_users(
    warehouse, inbox, spec, start
):
    inbox.deliver([make_event(userid=str(user_id)) for user_id in range(20)])
    start(warehouse, inbox.stream).awaitTermination()
    files_before = warehouse.table(spec.name).files()
    inbox.deliver([make_event(ts=to_epoch_ms("2020-12-01"))])
    start(warehouse, inbox.stream).awaitTermination()
    (new_file,) = warehouse.table(spec.name).files().keys() ^ files_before.keys()
    assert pq.ParquetFile(urlparse(new_file).path).read()["user_id"].to_pylist() == [
        "1"
    ]


def test_top_usage_hours_includes_streamed_plays(spark, warehouse, inbox):
    records = make_song_records_df(spark, [make_song_record()])
    append_star_tables(warehouse, make_events_df(spark, []), records)
    inbox.deliver([make_event()])
    loads.append_songplays(warehouse, inbox.stream, records).awaitTermination()
    for join_time_dimension in (False, True):
        assert to_tuples(
            top_usage_hours(read_star_schema(warehouse, join_time_dimension))
        ) == [(12, 200)]


def test_hidden_log_files_are_ingested_once(spark, warehouse, tmp_path):
    settings = write_sources(
        tmp_path, {"a.json": [make_log_line()], "_b.json": [make_log_line()]}, {}
    )
    loads.load_event_logs(spark, settings).awaitTermination()
    write_files(
        Path(settings.log_data), {"_late/c.json": make_log_line(), "_SUCCESS": "marker"}
    )
    loads.load_event_logs(spark, settings).awaitTermination()
    loaded_files = loads.read_loaded_log_files(warehouse).select(
        "file_path", "rows_loaded"
    )
    file_names = ["a.json", "_b.json", "_late/c.json"]
    assert to_multiset(loaded_files) == to_multiset(
        (f"file:{settings.log_data}/{name}", 1) for name in file_names
    )


def test_log_files_are_ingested_once_until_warehouse_reset(spark, warehouse, tmp_path):
    # The malformed lines are synthetic test data.
    settings = write_sources(
        tmp_path, {"a.json": [make_log_line() * 2, "", "{", "{}"]}, {}
    )

    def ingest_logs():
        loads.load_event_logs(spark, settings).awaitTermination()
        file_stats = (
            loads.read_loaded_log_files(warehouse)
            .orderBy("file_path")
            .drop("file_path")
        )
        return to_tuples(file_stats), warehouse.read(STAGING_EVENTS).count()

    assert ingest_logs() == ingest_logs() == ([(4, 1, 1, 2)], 2)
    write_files(Path(settings.log_data), {"later/b.json": make_log_line()})
    with stopping_before_commit("staging_events"), pytest.raises(
        StreamingQueryException
    ):
        ingest_logs()
    expected = ([(4, 1, 1, 2), (1, 0, 0, 1)], 3)
    assert ingest_logs() == expected
    reset_warehouse(spark, settings)
    write_files(Path(settings.log_data), {"later/c.json": make_log_line()})
    assert ingest_logs() == ([*expected[0], (1, 0, 0, 1)], 4)


def test_hidden_folders_are_streamed_in_place(spark, warehouse, tmp_path):
    settings = write_sources(tmp_path, {"a.json": [make_log_line()]}, {})
    loads.load_event_logs(spark, settings).awaitTermination()
    file_names = [
        "_late/b.json",
        "_late/.x/c.json",
        "_late/_d.json",
        "e/_f, {g}[1]/h.json",
        "i.json",
    ]
    for batch in (file_names[:1], file_names[1:]):
        write_files(Path(settings.log_data), dict.fromkeys(batch, make_log_line()))
        loads.load_event_logs(spark, settings).awaitTermination()
    loaded_files = to_tuples(
        loads.read_loaded_log_files(warehouse).select("file_path", "rows_loaded")
    )
    assert {unquote(path): row_count for path, row_count in loaded_files} == {
        f"file:{settings.log_data}/{name}": 1 for name in ["a.json", *file_names]
    }
    assert [copy.name for copy in tmp_path.glob("**/hidden-logs/**/*.json")] == [
        "x_d.json"
    ]


def test_partially_copied_hidden_folder_is_not_ingested_twice(
    spark, warehouse, tmp_path
):
    settings = write_sources(
        tmp_path, {f"_late/{n}.json": [make_log_line()] for n in "ab"}, {}
    )
    copy_dir = warehouse.create(STAGING_EVENTS).progress_location("hidden-logs")
    tree = SourceTree(spark, settings.log_data)
    tree.copy([min(tree.hidden)], copy_dir)
    loads.load_event_logs(spark, settings).awaitTermination()
    assert to_tuples(loads.read_loaded_log_files(warehouse).select("rows_loaded")) == [
        (1,),
        (1,),
    ]
