"""Test star schema transformation rules on individual rows with explicit expected values."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import count, count_distinct, expr

from playmart.functions import clock
from playmart.functions.text import extract_device, fold
from playmart.plans import questions, star
from playmart.plans.reconcile import reconcile_counts
from playmart.quality.matches import confusable_songs
from playmart.tables import SONGPLAYS, TIME
from tests.support.compare import to_multiset, to_tuples
from tests.support.rows import (
    make_event,
    make_events_df,
    to_epoch_ms,
    make_song_record,
    make_song_records_df,
    table,
)


def test_songplays_matches_within_one_second_and_keeps_unmatched_plays(spark):
    lengths = [198, 199, 200, 201, 202]
    plays = [make_event(sessionid=length, length=Decimal(length)) for length in lengths]
    plays += [
        make_event(length=None),
        make_event(song=None),
        make_event(song="tide"),
        make_event(page="Like"),
    ]
    records = make_song_records_df(
        spark, [make_song_record(), make_song_record(title=None)]
    )
    facts = star.songplays(make_events_df(spark, plays), records).select(
        "session_id", "song_id"
    )
    expected = [*zip(lengths, [None, "S1", "S1", "S1", None]), *[(1, None)] * 3]
    assert to_multiset(facts) == to_multiset(expected)


def test_duplicate_matches_and_dimension_rows_inflate_totals(spark):
    events = make_events_df(
        spark, [make_event(), make_event(page="Home", level="paid")]
    )
    records = make_song_records_df(
        spark, [make_song_record(), make_song_record(year=1999, artist_location="Hill")]
    )
    assert sorted(
        to_tuples(questions.all_answers(questions.StagedStar(events, records)))
    ) == [
        (1, 1, "Tide", 2 * 2),
        (2, 1, "12", 2 * 2 * 200),
        (3, 1, "Ana", 2 * 2 * 2 * 200),
        (4, 1, "1", 2 * 2),
    ]


def test_confusable_songs_returns_each_pair_once_for_track_with_many_ids(spark):
    records = make_song_records_df(
        spark, [make_song_record(song_id=f"S{n:04}") for n in range(2000)]
    )
    pairs = confusable_songs(make_events_df(spark, [make_event()] * 3), records)
    summary = pairs.groupBy("shared_plays", "plays_a", "plays_b").agg(
        count("*"),
        count_distinct("song_id_a", "song_id_b"),
        expr("every(song_id_a < song_id_b)"),
    )
    assert to_tuples(summary) == [(3, 3, 3, 1999 * 1000, 1999 * 1000, True)]


def test_time_dimension_truncates_toward_zero_in_utc_with_iso_weeks_and_sunday_as_zero(
    spark,
):
    # 02:30 on 14 March 2021 falls in a DST gap in the session time zone.
    timestamps = [
        to_epoch_ms("2021-01-01 00:00:59.999"),
        to_epoch_ms("2021-01-01 00:00:59"),
        to_epoch_ms("2021-03-14 02:30"),
    ]
    events = make_events_df(
        spark, [make_event(ts=ts) for ts in [*timestamps, -1500, -1]]
    )
    assert sorted(to_tuples(star.time(events))) == [
        (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 3),
        (datetime(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
        (datetime(2021, 1, 1, 0, 0, 59), 0, 1, 53, 1, 2021, 5),
        (datetime(2021, 3, 14, 2, 30), 2, 14, 10, 3, 2021, 0),
    ]


def test_nanosecond_timestamp_is_quarantined_and_counted_as_rejected(spark, warehouse):
    events = make_events_df(
        spark, [make_event(), make_event(ts=to_epoch_ms("2021-01-01") * 10**6)]
    )
    records = make_song_records_df(spark, [make_song_record()])
    for spec in (SONGPLAYS, TIME):
        target = warehouse.store(spec, star.build_star_table(spec, events, records))
        assert (target.read().count(), target.quarantine().count()) == (1, 1)
    tables_with_rejects = (
        reconcile_counts(events, records)
        .where("rejected_rows = 1")
        .select("table_name")
    )
    assert sorted(to_tuples(tables_with_rejects)) == [("songplays",), ("time",)]


def test_dates_are_floored_and_filtered_on_utc_day_boundaries(spark):
    df = table(
        spark, "ts bigint", [(ts,) for ts in (-1, 0, clock.DAY_MS - 1, clock.DAY_MS)]
    )
    filtered_df = df.where(clock.is_on_dates([date(1969, 12, 31), date(1970, 1, 2)]))
    assert to_tuples(filtered_df.select("ts", clock.utc_date(), clock.utc_hour())) == [
        (-1, date(1969, 12, 31), 23),
        (clock.DAY_MS, date(1970, 1, 2), 0),
    ]


def test_fold_normalises_unicode_trims_spaces_and_lowercases(spark):
    decomposed = " ZOE\N{COMBINING DIAERESIS} "
    cases = {decomposed: "zoë", "ТУМАН": "туман", "\tAna": "\tana", "": "", None: None}
    df = table(spark, "text string", [(text,) for text in cases])
    assert dict(to_tuples(df.select("text", fold("text")))) == cases


def test_extract_device_returns_first_token_in_first_parentheses(spark):
    cases = {
        "A ( Car ; OS) (TV)": "Car",
        "A (TV)": "TV",
        "A (TV": "unknown",
        None: "unknown",
    }
    user_agents = table(spark, "agent string", [(agent,) for agent in cases])
    assert (
        dict(to_tuples(user_agents.select("agent", extract_device("agent")))) == cases
    )
