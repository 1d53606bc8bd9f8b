"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest

from playmart.analytics import queries
from playmart.analytics.sketches import find_frequent_tracks
from playmart.plans.sql import INSTANT, WEEK_START
from tests.support.compare import run_sql, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_artist_listeners_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT artist, period, count(*) AS plays, count(DISTINCT userid) AS listeners
        FROM (SELECT *, unnest([strftime({INSTANT}, '%Y-%m'), 'all']) AS period FROM staging_events)
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userid <> '' GROUP BY ALL"""
    exact = sorted(to_tuples(run_sql(statement, data_dir)))
    approx = sorted(to_tuples(queries.approx_artist_listeners(spark, data_dir)))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for (*_, estimate), (*_, listeners) in zip(approx, exact):
        assert estimate >= 1
        assert abs(estimate - listeners) <= max(0.05 * listeners, 2)


def test_approx_session_quantiles_are_within_rank_error(spark, data_dir):
    statement = f"""
        SELECT {WEEK_START} AS week, span
        FROM (SELECT min(ts) AS ts, max(ts) - min(ts) AS span FROM staging_events
              WHERE userid <> '' AND sessionid IS NOT NULL GROUP BY userid, sessionid)
        ORDER BY span"""
    durations_by_week = defaultdict(list)
    for week, duration in to_tuples(run_sql(statement, data_dir)):
        durations_by_week[week].append(duration)
    approx = to_tuples(queries.approx_session_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in approx) == sorted(
        (w, p) for w in durations_by_week for p in (50, 90, 99)
    )
    for week, percentile, count, estimate in approx:
        assert count == len(durations_by_week[week])
        ranks = [
            n
            for n, duration in enumerate(durations_by_week[week], start=1)
            if duration == estimate
        ]
        assert any(
            abs(n - count * percentile / 100) <= 0.005 * count + 1 for n in ranks
        )


def test_approx_heavy_tracks_finds_all_heavy_hitters_and_excludes_rare_tracks(
    spark, data_dir
):
    statement = """
        SELECT artist, song, count(*) FROM staging_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in to_tuples(run_sql(statement, data_dir))}
    approx = {
        row[:2]: row[2]
        for row in to_tuples(queries.approx_heavy_tracks(spark, data_dir))
    }
    threshold = sum(exact.values()) / 1000
    assert {
        track for track, plays in exact.items() if plays >= threshold
    } <= approx.keys()
    for track, estimate in approx.items():
        assert exact[track] >= threshold / 2
        assert abs(estimate - exact[track]) <= threshold / 2


def test_heavy_hitter_is_found_when_cardinality_far_exceeds_sketch_capacity(spark):
    plays = spark.range(400_000, numPartitions=2).selectExpr(
        "'NextSong' AS page",
        "'Ana' AS artist",
        "if(id < 400, 'hit', string(id)) AS song",
    )
    ((_, song, estimate),) = to_tuples(find_frequent_tracks(plays))
    assert song == "hit"
    assert abs(estimate - 400) <= 200
