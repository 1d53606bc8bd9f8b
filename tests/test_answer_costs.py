"""Test that queries over one row per play shuffle the plays only when writing them."""

import pytest
from pyspark.sql.functions import expr, length

from playmart.maintenance import dimensions, facts
from playmart.maintenance.queries import answers_without_fanout
from playmart.operators import sieves
from playmart.plans import star
from playmart.plans.questions import StoredStar, top_usage_hours
from playmart.session import spill
from tests.support.compare import to_multiset
from tests.support.costs import costs
from tests.support.rows import (
    make_event,
    make_events_df,
    make_song_record,
    make_song_records_df,
    write_data_dir,
)

NUM_TRACKS = 1000
TITLE_BYTES = 256


def test_large_catalog_gives_same_results_and_shuffles_plays_once(
    spark, configure, monkeypatch, tmp_path
):
    plays = [make_event(), make_event(song="TIDE"), make_event(song="Unknown")] * 1000
    data_dir = write_data_dir(
        tmp_path,
        staging_events=plays,
        staging_songs=[make_song_record(), make_song_record()],
    )
    expected = to_multiset(answers_without_fanout(spark, data_dir))
    assert (1, 1, "Tide", 2000) in expected
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieves, "UNSIFTED_ROWS", 0)
    with costs(spark) as metrics:
        assert to_multiset(answers_without_fanout(spark, data_dir)) == expected
    assert metrics["shuffled_rows"] < 1.1 * len(plays)


@pytest.fixture
def no_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def replicate_with_long_titles(df, column):
    """Replicate each row with synthetic titles that compress poorly and change when case-folded."""
    title = expr("upper(sha2(string(n), 512) || sha2(string(-n), 512))")
    replicated_df = df.selectExpr("*", f"explode(sequence(1, {NUM_TRACKS})) AS n")
    return spill(replicated_df.withColumn(column, title).drop("n"))


def test_best_match_shuffles_each_title_twice_per_join_side(spark, no_broadcast):
    events_df = replicate_with_long_titles(
        make_events_df(spark, [make_event()]), "song"
    )
    records_df = replicate_with_long_titles(
        make_song_records_df(spark, [make_song_record()]), "title"
    )
    with costs(spark) as metrics:
        songplays_df = facts.best_match_songplays(events_df, records_df)
    assert to_multiset(songplays_df.select("song_id", "match_kind")) == {
        ("S1", "exact"): NUM_TRACKS
    }
    assert metrics["shuffled_rows"] < 4.1 * NUM_TRACKS
    assert metrics["shuffled_bytes"] < 5 * NUM_TRACKS * TITLE_BYTES


def test_hash_collisions_do_not_cause_false_matches(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(facts, "_folded_hash", lambda title, artist: length(title))
    unmatched_events = [
        make_event(song="Time"),
        make_event(artist="Bo"),
        make_event(artist=None),
        make_event(length=None),
    ]
    events_df = make_events_df(
        spark, [make_event(), make_event(song="TIDE"), *unmatched_events]
    )
    records_df = make_song_records_df(
        spark, [make_song_record(), make_song_record(title="Tile", song_id="S0")]
    )
    actual = to_multiset(
        facts.best_match_songplays(events_df, records_df).select(
            "song_id", "match_kind"
        )
    )
    assert actual == {("S1", "exact"): 1, ("S1", "folded"): 1, (None, "none"): 4}


def test_top_usage_hours_shuffles_hours_once_as_one_row_per_song(spark, no_broadcast):
    start_time_expr = f"TIMESTAMP_NTZ'2021-01-04' + nullif(id div {NUM_TRACKS}, 7) * INTERVAL '1' HOUR"
    plays_df = spark.range(24 * NUM_TRACKS, numPartitions=1).selectExpr(
        f"string(id % {NUM_TRACKS}) AS song_id", f"{start_time_expr} AS start_time"
    )
    songs_df = spark.range(NUM_TRACKS).selectExpr(
        "string(id) AS song_id", "200 AS duration"
    )
    users_df = star.users(make_events_df(spark, []))
    artists_df = star.artists(make_song_records_df(spark, []))
    star_schema = StoredStar(spill(plays_df), users_df, songs_df, artists_df)
    with costs(spark) as metrics:
        actual = to_multiset(top_usage_hours(star_schema, k=25))
    assert actual == to_multiset(
        (None if hour == 7 else hour, 200 * NUM_TRACKS) for hour in range(24)
    )
    assert metrics["shuffled_rows"] < 3 * NUM_TRACKS


def test_artist_resolution_shuffles_full_rows_only_for_duplicates(spark, no_broadcast):
    unique_df = replicate_with_long_titles(
        make_song_records_df(spark, [make_song_record(artist_name="Zoe")]), "title"
    )
    records_df = spill(
        unique_df.union(
            make_song_records_df(spark, [make_song_record()] * 2 * NUM_TRACKS)
        )
    )
    with costs(spark) as metrics:
        actual = to_multiset(
            dimensions.build_resolved_artists(records_df).select(
                "artist_id", "name", "variants"
            )
        )
    assert actual == {("A1", "Zoe", 2): 1}
    assert metrics["shuffled_bytes"] < 0.3 * NUM_TRACKS * TITLE_BYTES
