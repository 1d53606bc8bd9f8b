"""Tests for maintenance job guarantees: reruns are idempotent and unrelated rows are preserved."""

from datetime import date, datetime

import pytest

from playmart.config import Settings
from playmart.jobs.counts import count_table_rows
from playmart.jobs.etl import append_star_tables
from playmart.jobs.reset import create_missing_tables
from playmart.maintenance import cycle, deliveries, dimensions, facts, queries
from playmart.maintenance.erasure import erase_users
from playmart.maintenance.incremental import apply_delivery
from playmart.maintenance.level_history import merge_level_history
from playmart.maintenance.sql import (
    APPENDED_SONGPLAYS_SQL,
    DELIVERY_GROWTH_SQL,
    SONGPLAYS_AFTER_CYCLE_SQL,
)
from playmart.plans.sql import TABLE_COUNTS_SQL, STAR_CTES
from playmart.sources import inputs
from playmart.tables import ARTISTS, SONGPLAYS, STAGING_EVENTS
from tests.support.compare import assert_same_table, to_multiset, run_sql, to_tuples
from tests.support.faults import Stopped, stopping_before_commit
from tests.support.rows import (
    make_event,
    make_events_df,
    make_df,
    to_epoch_ms,
    make_song_record,
    make_song_records_df,
    table,
)


def make_new_songs_df(spark, rows):
    received_rows = [row | {"received_at": datetime(2021, 3, 1)} for row in rows]
    return make_df(spark, received_rows, inputs.NEW_SONGS.columns)


def test_two_appends_preserve_rows_and_assign_unique_keys(spark, data_dir):
    songplays_df = queries.append_songplays(spark, data_dir)
    assert_same_table(
        songplays_df.drop("songplay_id"), run_sql(APPENDED_SONGPLAYS_SQL, data_dir)
    )
    assert set(to_multiset(songplays_df.select("songplay_id")).values()) == {1}


def test_upsert_users_ignores_stale_and_duplicate_events(spark, warehouse):
    def merge(**overrides):
        users_table = dimensions.upsert_users(
            warehouse, make_events_df(spark, [make_event(**overrides)])
        )
        return to_tuples(users_table.read().select("level", "last_ts", "action"))

    assert merge(ts=10, level="free") == [("free", 10, "inserted")]
    assert merge(ts=20, level=None) == [(None, 20, "updated")]
    assert merge(ts=20, level=None) == [(None, 20, "unchanged")]
    assert merge(ts=15, level="paid") == [(None, 20, "unchanged")]


def test_upsert_songs_applies_correction_once_and_quarantines_null_keys(
    spark, warehouse
):
    songs_table = dimensions.upsert_songs(
        warehouse,
        make_song_records_df(
            spark, [make_song_record(year=1999), make_song_record(song_id=None)]
        ),
    )
    assert to_tuples(songs_table.quarantine().select("faults")) == [
        ("not_null:song_id",)
    ]
    for action in ("updated", "unchanged"):
        songs_table = dimensions.upsert_songs(
            warehouse, make_new_songs_df(spark, [make_song_record(year=None)])
        )
        assert to_tuples(songs_table.read().select("year", "action")) == [
            (None, action)
        ]


def test_resolve_artists_overwrites_dimension(spark, warehouse):
    song_records = [
        make_song_record(artist_name="Zed", year=year) for year in (1, 2)
    ] + [make_song_record()] * 5
    for _ in range(2):
        dimensions.resolve_artists(warehouse, make_song_records_df(spark, song_records))
        assert to_tuples(warehouse.read(ARTISTS)) == [("A1", "Zed", None, None, None)]


def test_late_events_split_and_shift_level_periods(spark, warehouse):
    ts_by_day = {day: to_epoch_ms(f"2021-01-{day:02}") for day in range(1, 10)}

    def merge(level_by_day):
        events = [
            make_event(ts=ts_by_day[day], level=level)
            for day, level in level_by_day.items()
        ]
        history_df = merge_level_history(
            warehouse, make_events_df(spark, events)
        ).read()
        return sorted(
            to_tuples(
                history_df.select("version", "level", "valid_from_ts", "valid_to_ts")
            )
        )

    merge({1: "free", 3: "free", 5: "free", 9: "paid"})
    for _ in range(2):
        assert merge({4: "paid", 8: "paid"}) == [
            (1, "free", ts_by_day[1], ts_by_day[4]),
            (2, "paid", ts_by_day[4], ts_by_day[5]),
            (3, "free", ts_by_day[5], ts_by_day[8]),
            (4, "paid", ts_by_day[8], None),
        ]


def test_late_event_writes_only_changed_periods(spark, warehouse):
    events = [
        make_event(userid=str(user_id), ts=ts)
        for user_id in range(20)
        for ts in (10, 30)
    ]
    files_before = merge_level_history(warehouse, make_events_df(spark, events)).files()
    history_table = merge_level_history(
        warehouse, make_events_df(spark, [make_event(ts=20, level="paid")])
    )
    assert files_before.items() < history_table.files().items()
    rewritten_df = (
        history_table.read(with_load_no=True)
        .where("load_no = 2")
        .select("user_id", "version")
    )
    assert sorted(to_tuples(rewritten_df)) == [("1", 1), ("1", 2), ("1", 3)]


def test_backfill_preserves_rows_and_keys_and_fills_only_missing_song_ids(
    spark, warehouse
):
    events_df = make_events_df(
        spark, [make_event(song=song, location=song) for song in ("Tide", "Ebb", "?")]
    )
    append_star_tables(
        warehouse,
        events_df,
        make_song_records_df(spark, [make_song_record()]),
        [SONGPLAYS],
    )
    songplays_table = warehouse.table(SONGPLAYS.name)
    keys_before = to_multiset(songplays_table.read().select("songplay_id", "location"))
    for song_id in ("S2", "S0"):
        late_songs = [
            make_song_record(song_id=song_id, title=title) for title in ("Tide", "Ebb")
        ]
        facts.backfill_song_ids(warehouse, make_new_songs_df(spark, late_songs))
        backfilled_df = warehouse.read(songplays_table.spec)
        assert (
            to_multiset(backfilled_df.select("songplay_id", "location")) == keys_before
        )
        song_ids = dict(to_tuples(backfilled_df.select("location", "song_id")))
        assert song_ids == {"Tide": "S1", "Ebb": "S2", "?": None}


def test_extend_time_inserts_each_second_once(spark, warehouse):
    def extend_and_count(*timestamps):
        events_df = make_events_df(spark, [make_event(ts=ts) for ts in timestamps])
        return dimensions.extend_time(warehouse, events_df).count()

    assert [
        extend_and_count(1000, 5000),
        extend_and_count(1999, 2000),
        extend_and_count(1999, 2000),
        extend_and_count(),
    ] == [2, 1, 0, 0]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_event_merge_is_idempotent_and_preserves_existing_duplicates(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("playmart.operators.merge.BROADCAST_ROW_LIMIT", broadcast_limit)
    staging_table = warehouse.store(
        STAGING_EVENTS, make_events_df(spark, [make_event(), make_event()])
    )
    new_events = [make_event(ts=-1), make_event(auth=""), make_event(ts=2**63 - 1)]
    delivery_df = make_events_df(
        spark, [make_event(), make_event(ts=None), *new_events, *new_events]
    )
    for _ in range(2):
        deliveries.insert_unseen_events(staging_table, delivery_df)
        assert to_multiset(staging_table.read()) == to_multiset(
            [make_event(), make_event(), *new_events]
        )


def test_refresh_rewrites_only_affected_date_partitions(spark, warehouse):
    unaffected_date = date(2021, 1, 1)
    affected_date = date(2021, 1, 4)
    staged_df = make_events_df(
        spark, [make_event(ts=to_epoch_ms("2021-01-01")), make_event()]
    )
    totals_table = warehouse.store(
        deliveries.DAILY_TOTALS, deliveries.compute_daily_totals(staged_df)
    )
    files_before = totals_table.read_partitions([unaffected_date]).inputFiles()
    delivery_df = make_events_df(spark, [make_event(), make_event(userid="2")])
    for _ in range(2):
        totals_df = deliveries.refresh_daily_totals(warehouse, staged_df, delivery_df)
        assert sorted(to_tuples(totals_df.drop("level"))) == [
            (unaffected_date, 1, 200, 1, False),
            (affected_date, 2, 400, 2, True),
        ]
    assert (
        warehouse.table(totals_table.spec.name)
        .read_partitions([unaffected_date])
        .inputFiles()
        == files_before
    )


@pytest.mark.parametrize("stop_at", ["users", "staging_events"])
def test_interrupted_delivery_completes_on_retry(spark, warehouse, stop_at):
    create_missing_tables(warehouse)
    delivery = make_events_df(spark, [make_event(), make_event()]), make_new_songs_df(
        spark, [make_song_record()]
    )
    with stopping_before_commit(stop_at), pytest.raises(Stopped):
        apply_delivery(warehouse, "monday", *delivery)
    for delivery_name in ("monday", "sent again"):
        apply_delivery(warehouse, delivery_name, *delivery)
        assert set(count_table_rows(warehouse).values()) == {1}


def test_single_day_delivery_reads_only_matching_partition(spark, warehouse):
    daily_events = [
        make_event(ts=to_epoch_ms(f"2021-01-0{day} 12:00")) for day in (3, 4, 5)
    ]
    staging_table = warehouse.store(STAGING_EVENTS, make_events_df(spark, daily_events))
    (input_file,) = deliveries.find_new_events(
        staging_table, make_events_df(spark, [make_event(auth="x")])
    ).inputFiles()
    assert "period=2021-01-04" in input_file


def test_delivered_text_over_byte_limit_is_quarantined_and_not_loaded(spark, warehouse):
    create_missing_tables(warehouse)
    events_df = make_events_df(
        spark, [make_event(firstname="x" * size) for size in (200, 201)]
    )
    songs_df = make_new_songs_df(
        spark, [make_song_record(artist_location="x" * size) for size in (200, 201)]
    )
    apply_delivery(warehouse, "monday", events_df, songs_df)
    assert set(count_table_rows(warehouse).values()) == {1}
    for table_name, column in (
        ("staging_events", "firstname"),
        ("staging_songs", "artist_location"),
    ):
        quarantined_df = warehouse.table(table_name).quarantine()
        assert to_tuples(quarantined_df.select("faults")) == [(f"too_long:{column}",)]


def test_delivery_cycle_yields_retained_backfilled_and_new_songplays(spark, data_dir):
    songplays_df = queries.run_delivery_cycle(spark, data_dir)
    assert_same_table(
        songplays_df.drop("songplay_id"), run_sql(SONGPLAYS_AFTER_CYCLE_SQL, data_dir)
    )
    assert set(to_multiset(songplays_df.select("songplay_id")).values()) == {1}


def test_delivery_cycle_is_idempotent(spark, warehouse):
    create_missing_tables(warehouse)
    apply_delivery(
        warehouse,
        "old",
        make_events_df(spark, [make_event()]),
        make_new_songs_df(spark, []),
    )
    delivery = make_events_df(spark, [make_event(userid="2")]), make_new_songs_df(
        spark, [make_song_record()]
    )
    settings = Settings(warehouse.folder.location)
    snapshots = []
    for _ in range(2):
        reports = cycle.run_delivery_cycle(spark, settings, "monday", *delivery)
        assert to_tuples(reports.answers.select("label", "total"))[0] == ("Tide", 2)
        assert {row.violations for row in reports.audit.collect()} == {0}
        snapshots.append([stored_table.folders for stored_table in warehouse.tables()])
    assert snapshots[0] == snapshots[1]


def test_compaction_keeps_all_rows_in_fewer_files(spark, small_dir):
    expected_counts = run_sql(DELIVERY_GROWTH_SQL, small_dir).select(
        ["table_name", "rows_after"]
    )
    report = queries.compact_tables(spark, small_dir).collect()
    assert to_multiset(row[:2] for row in report) == to_multiset(expected_counts)
    assert all(0 < row.distinct_rows <= row.row_count for row in report)
    assert all(1 <= row.files_after < row.files_before for row in report)


def test_reclaim_storage_during_load_keeps_only_newly_loaded_rows(spark, small_dir):
    delivery_ctes = (
        "staging_events AS (FROM new_events), staging_songs AS (FROM new_songs),"
    )
    dropped_counts, loaded_counts = (
        dict(
            to_tuples(
                run_sql(f"WITH {source_ctes} {STAR_CTES} {TABLE_COUNTS_SQL}", small_dir)
            )
        )
        for source_ctes in ("", delivery_ctes)
    )
    report = queries.reclaim_storage(spark, small_dir).collect()
    assert to_multiset(row[:4] for row in report) == to_multiset(
        (name, dropped_counts[name], count, count)
        for name, count in loaded_counts.items()
    )
    assert all(row.bytes_freed > 0 for row in report)


def test_interrupted_erasure_completes_on_retry_and_purges_user_from_files(
    spark, warehouse, tmp_path
):
    create_missing_tables(warehouse)
    rows = [
        make_event(),
        make_event(userid="leaver", ts=0),
        make_event(userid="leaver", song="x" * 201),
    ]
    events_df = make_events_df(spark, rows)
    apply_delivery(
        warehouse, "monday", events_df, make_new_songs_df(spark, [make_song_record()])
    )
    merge_level_history(warehouse, events_df)
    erasure_requests_df = table(
        spark, "id string", [("leaver",), ("leaver",), ("?",), ("",), (None,)]
    )
    with stopping_before_commit("time"), pytest.raises(Stopped):
        erase_users(warehouse, erasure_requests_df)
    for expected_erased_rows in (1, 0):
        report = erase_users(warehouse, erasure_requests_df).collect()
        assert sum(row.erased_rows for row in report) == expected_erased_rows
        assert {(row.rows_after, *row.left_to_delete) for row in report} == {(1,)}
    assert not any(
        b"leaver" in path.read_bytes() for path in tmp_path.rglob("*.parquet")
    )
