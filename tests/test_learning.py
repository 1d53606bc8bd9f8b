"""Test that models beat holdout baselines, recover synthetic preferences and avoid data leakage."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from playmart.functions.clock import HOUR_MS, epoch_ms
from playmart.learning import forecast, propensity, queries, recommend
from playmart.sources import inputs
from tests.support.compare import to_multiset, run_sql, to_tuples
from tests.support.rows import make_event, make_events_df

PLAYS_FROM_CLAUSE = "FROM staging_events WHERE page = 'NextSong' AND userid <> ''"


def roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def before(events, cutoff):
    return events.where(col("ts") < epoch_ms(cutoff))


def get_artists_by_user(data_dir, condition) -> dict[str, set]:
    artists_by_user = defaultdict(set)
    query = f"SELECT DISTINCT userid, artist {PLAYS_FROM_CLAUSE} AND artist IS NOT NULL AND {condition}"
    for user, artist in to_tuples(run_sql(query, data_dir)):
        artists_by_user[user].add(artist)
    return artists_by_user


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    cutoff = epoch_ms(queries.RECOMMENDATION_CUTOFF)
    train, holdout = (
        get_artists_by_user(medium_dir, f"ts {op} {cutoff}") for op in ("<", ">=")
    )
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [artist for artist in popular_artists if artist not in seen][:10]
            )
        )
        for user, seen in train.items()
    )
    recommendations = to_tuples(queries.recommend_artists(spark, medium_dir))
    assert (
        sum(artist in holdout[user] for user, _, artist, _ in recommendations)
        > baseline_hits
    )


def test_recommendations_rank_unseen_artists_without_leakage(spark, data_dir):
    cutoff = queries.RECOMMENDATION_CUTOFF
    events = inputs.events(spark, data_dir)
    train = get_artists_by_user(data_dir, f"ts < {epoch_ms(cutoff)}")
    catalogue = set().union(*train.values())
    recommendations = sorted(to_tuples(recommend.recommend_artists(events, cutoff)))
    for user, seen in train.items():
        ranks, artists, scores = (
            [row[i] for row in recommendations if row[0] == user] for i in (1, 2, 3)
        )
        assert ranks == list(range(1, min(10, len(catalogue - seen)) + 1))
        assert len(set(artists) & (catalogue - seen)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    assert to_multiset(
        recommend.recommend_artists(before(events, cutoff), cutoff)
    ) == to_multiset(recommendations)


@pytest.mark.parametrize(
    ("outcome", "least_auc"), [(propensity.CHURN, 0.68), (propensity.UPGRADE, 0.62)]
)
def test_propensity_scores_meet_minimum_auc_without_leakage(
    spark, warehouse, large_dir, outcome, least_auc
):
    cutoff = queries.PROPENSITY_CUTOFF
    events = inputs.events(spark, large_dir)
    predictions = propensity.predict(warehouse, events, outcome, cutoff)
    users, _, labels, scores = zip(*to_tuples(predictions))
    assert roc_auc(scores, labels) >= least_auc
    metrics = warehouse.read(propensity.MODEL_QUALITY).first()
    assert metrics.roc_auc == pytest.approx(roc_auc(scores, labels), abs=0.005)
    pre_cutoff_predictions = propensity.predict(
        warehouse, before(events, cutoff), outcome, cutoff
    )
    pre_cutoff_scores = dict(
        to_tuples(pre_cutoff_predictions.select("user_id", "score"))
    )
    assert pre_cutoff_scores == pytest.approx(dict(zip(users, scores)), abs=1e-7)


def test_propensity_cohorts_and_labels_match_reference_sql(spark, data_dir):
    cutoff = epoch_ms(queries.PROPENSITY_CUTOFF)
    window_ms = 28 * 24 * HOUR_MS
    query = f"""
        SELECT userid,
               count(*) FILTER (WHERE ts < {cutoff} AND page = 'NextSong') AS plays,
               count(*) FILTER (WHERE ts < {cutoff} AND level = 'paid') AS paid,
               count(*) FILTER (WHERE ts >= {cutoff} AND page = 'NextSong') = 0 AS churned,
               count(*) FILTER (WHERE ts >= {cutoff} AND level = 'paid') > 0 AS upgraded
        FROM staging_events
        WHERE userid <> '' AND ts >= {cutoff - window_ms} AND ts < {cutoff + window_ms}
        GROUP BY ALL HAVING plays > 0"""
    users = to_tuples(run_sql(query, data_dir))
    churn = queries.predict_churn(spark, data_dir)
    upgrade = queries.predict_upgrade(spark, data_dir)
    assert to_multiset(churn.drop("score")) == to_multiset(
        (u, n, churned) for u, n, _, churned, _ in users
    )
    assert to_multiset(upgrade.drop("score")) == to_multiset(
        (u, n, upgraded) for u, n, paid, _, upgraded in users if not paid
    )
    assert all(0 <= row[-1] <= 1 for row in to_tuples(churn) + to_tuples(upgrade))


def test_segment_inertia_does_not_exceed_largest_share_baseline(spark, data_dir):
    result = np.array(
        [row[1:] for row in to_tuples(queries.segment_listeners(spark, data_dir))]
    )
    shares, segments = result[:, :4], result[:, 4]

    def compute_inertia(labels):
        clusters = [shares[labels == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert shares.sum(axis=1) == pytest.approx(1)
    assert set(segments) <= {0, 1, 2, 3}
    assert compute_inertia(segments) <= compute_inertia(shares.argmax(axis=1)) + 1e-9


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    forecast_rows = sorted(to_tuples(queries.forecast_hourly_plays(spark, medium_dir)))
    actual, last_week, predicted = np.array([row[1:] for row in forecast_rows]).T
    assert np.abs(predicted - actual).mean() < np.abs(last_week - actual).mean()

    first_hour = epoch_ms(queries.FORECAST_START) // HOUR_MS
    query = f"SELECT ts // {HOUR_MS} - {first_hour} FROM staging_events WHERE page = 'NextSong'"
    plays_by_hour = to_multiset(run_sql(query, medium_dir))
    assert [*last_week, *actual] == [plays_by_hour[hour,] for hour in range(-168, 168)]

    pre_cutoff_events = before(inputs.events(spark, medium_dir), queries.FORECAST_START)
    pre_cutoff_forecast = sorted(
        to_tuples(
            forecast.forecast_hourly_plays(pre_cutoff_events, queries.FORECAST_START)
        )
    )
    assert [row[-1] for row in pre_cutoff_forecast] == pytest.approx(predicted)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic sessions, each in one of four genres (the artist's first letter), plus noise."""
    rng, plays = Random(1), []
    for session in range(400):
        for position in range(8):
            genre = "abcd"[session % 4] if rng.random() < 0.95 else rng.choice("abcd")
            artist = f"{genre}{rng.randrange(15)}"
            plays.append(make_event(sessionid=session, ts=position, artist=artist))
    edge_cases = [
        make_event(sessionid=-1, artist="alone"),
        make_event(artist=None),
        make_event(userid="", artist="x"),
    ]
    return make_events_df(spark, plays + edge_cases)
