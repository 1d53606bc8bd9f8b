"""Test that hot-key and unmatched plays bypass the shuffle when joining a large catalogue."""

import pytest
from pyspark.sql.functions import expr

from playmart.maintenance.facts import backfill_song_ids, best_match_songplays
from playmart.operators import sieves
from playmart.plans import star
from playmart.session import spill
from playmart.tables import SONGPLAYS
from tests.support.compare import to_multiset
from tests.support.costs import costs
from tests.support.rows import (
    make_event,
    make_events_df,
    make_song_record,
    make_song_records_df,
)


@pytest.mark.parametrize("build", [star.repairable_songplays, best_match_songplays])
def test_unmatched_plays_bypass_shuffle(spark, configure, monkeypatch, build):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plays = [
        make_event(),
        make_event(song="TIDE"),
        make_event(artist=None),
        *[make_event(song="Unknown")] * 7,
    ]
    session_ids = expr("explode(sequence(1L, 300L))")
    events = spill(make_events_df(spark, plays).withColumn("sessionid", session_ids))
    records = make_song_records_df(
        spark,
        [
            make_song_record(),
            make_song_record(song_id="S2"),
            make_song_record(artist_name=None),
        ],
    )
    expected = to_multiset(build(events, records))
    monkeypatch.setattr(sieves, "UNSIFTED_ROWS", 0)
    with costs(spark) as metrics:
        assert to_multiset(build(events, records)) == expected
    assert 0 < metrics["shuffled_rows"] < 1000


def make_skewed_plays(spark):
    """Return plays (3,000 of one track, one each of 40 others, 3 unmatched) and song records."""
    hot_key_df = make_events_df(spark, [make_event()]).withColumn(
        "sessionid", expr("explode(sequence(1L, 3000L))")
    )
    rare_plays = [make_event(song=f"Rare {i}") for i in range(40)]
    unmatched_plays = [
        make_event(song="Unknown"),
        make_event(artist=None),
        make_event(length=None),
    ]
    records = [
        make_song_record(),
        make_song_record(song_id="S2"),
        make_song_record(artist_name=None),
    ]
    records += [make_song_record(title=f"Rare {i}", song_id=f"R{i}") for i in range(40)]
    return spill(
        hot_key_df.union(make_events_df(spark, rare_plays + unmatched_plays))
    ), make_song_records_df(spark, records)


@pytest.mark.parametrize("build", [star.repairable_songplays, best_match_songplays])
def test_hot_key_plays_bypass_shuffle_when_song_records_fit_in_broadcast(
    spark, configure, monkeypatch, build
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events, records = make_skewed_plays(spark)
    expected = to_multiset(build(events, records))
    monkeypatch.setattr(sieves, "UNSIFTED_ROWS", 0)
    for max_broadcast_bytes, expected_range in [
        (500, range(1, 1000)),
        (0, range(3000, 4000)),
    ]:
        monkeypatch.setattr(sieves, "POPULAR_BYTES", max_broadcast_bytes, raising=False)
        with costs(spark) as metrics:
            assert to_multiset(build(events, records)) == expected
        assert metrics["shuffled_rows"] in expected_range


def test_backfill_shuffles_unresolved_plays_only_on_write(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events, records = make_skewed_plays(spark)
    warehouse.store(SONGPLAYS, star.repairable_songplays(events, records.limit(0)))
    late_records = records.withColumns(
        {
            "received_at": expr("TIMESTAMP_NTZ'2021-04-01'"),
            "duration": expr("int(duration)"),
        }
    )
    monkeypatch.setattr(sieves, "UNSIFTED_ROWS", 0)
    with costs(spark) as metrics:
        backfilled_df = backfill_song_ids(warehouse, late_records)
    expected = [("S1",)] * 3000 + [(f"R{i}",) for i in range(40)]
    assert to_multiset(backfilled_df.select("song_id")) == to_multiset(expected)
    assert warehouse.read(SONGPLAYS).count() == 3043
    assert metrics["shuffled_rows"] < 4000


def test_unplayed_song_records_are_filtered_before_join(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    numbered_df = make_song_records_df(spark, [make_song_record()]).selectExpr(
        "*", "explode(sequence(0, 3000)) AS n"
    )
    title = expr("if(n = 0, title, sha2(string(n), 512))")
    records = spill(numbered_df.withColumn("title", title).drop("n"))
    events = make_events_df(spark, [make_event(), make_event(song="Unknown")])
    with costs(spark) as baseline_metrics:
        expected = to_multiset(star.repairable_songplays(events, records))
    monkeypatch.setattr(sieves, "UNSIFTED_ROWS", 0)
    monkeypatch.setattr(sieves, "POPULAR_BYTES", 0, raising=False)
    with costs(spark) as metrics:
        assert to_multiset(star.repairable_songplays(events, records)) == expected
    assert metrics["shuffled_bytes"] < 0.3 * baseline_metrics["shuffled_bytes"]
