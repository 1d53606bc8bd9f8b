"""Reports on activity within client sessions. Duplicate events are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from playmart.functions.clock import SECOND_MS
from playmart.functions.events import SESSION_KEY, in_session, is_play, track_seconds
from playmart.operators.groups import Groups
from playmart.operators.merge import with_fingerprint
from playmart.operators.ranking import ranking_order, top_k_per_group
from playmart.operators.sequences import with_next

PLAY_ORDER = ["ts", "iteminsession", "artist", "song", "length"]
SKIP_THRESHOLD = 0.5


def group_by_session(events: DataFrame, columns: Sequence[str]) -> Groups:
    """Group logged-in users' deduplicated events by session, selecting the given columns."""
    fingerprinted = with_fingerprint(
        events.where(in_session()), [*SESSION_KEY, *columns]
    )
    return Groups.of(fingerprinted, SESSION_KEY).distinct()


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, event, play and artist counts, and entry and exit pages."""
    sessions = group_by_session(
        events, ["ts", "iteminsession", "page", "artist", "length"]
    )
    return sessions.transform(_aggregate_sessions).rows()


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    """Compute session metrics. All support partial aggregation, so a session can span many tasks."""
    return (
        events.withColumn("place", struct("ts", "iteminsession", "page"))
        .groupBy(*SESSION_KEY, when(is_play(), col("artist")).alias("played_artist"))
        .agg(
            expr("min(place) AS first"),
            expr("max(place) AS last"),
            expr("count(*) AS requests"),
            count_if(is_play()).alias("plays"),
            F.sum(when(is_play(), track_seconds()).otherwise(0)).alias("seconds"),
        )
        .groupBy(expr("userid AS user_id"), expr("sessionid AS session_id"))
        .agg(
            expr("min(first).ts AS start_ts"),
            expr("max(last).ts AS end_ts"),
            expr("sum(requests) AS event_count"),
            expr("sum(plays) AS plays"),
            expr("sum(seconds) AS total_seconds"),
            expr("count(played_artist) AS artist_count"),
            expr("min(first).page AS entry_page"),
            expr("max(last).page AS exit_page"),
        )
    )


def compute_track_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's skip rate. A play is a skip if the next one starts before its midpoint.

    The last play of a session and plays without a positive length are excluded.
    """
    completion_ratio = expr(
        f"least((next.ts - ts) / (double(length) * {SECOND_MS}), 1)"
    )
    return (
        with_next(
            group_by_session(events.where(is_play()), PLAY_ORDER), PLAY_ORDER, ["ts"]
        )
        .rows()
        .where(
            "next IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0"
        )
        .withColumn("heard", completion_ratio)
        .groupBy("artist", "song")
        .agg(
            expr("count(*) AS judged_plays"),
            expr(f"count_if(heard < {SKIP_THRESHOLD}) AS skips"),
            expr(f"count_if(heard < {SKIP_THRESHOLD}) / count(*) AS skip_rate"),
            expr("avg(heard) AS mean_heard"),
        )
    )


def count_track_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive tracks within sessions, including self-transitions."""
    valid_plays = events.where(is_play()).where(
        "artist IS NOT NULL AND song IS NOT NULL"
    )
    return (
        with_next(
            group_by_session(valid_plays, PLAY_ORDER), PLAY_ORDER, ["artist", "song"]
        )
        .rows()
        .where("next IS NOT NULL")
        .selectExpr(
            "artist", "song", "next.artist AS next_artist", "next.song AS next_song"
        )
        .groupBy("artist", "song", "next_artist", "next_song")
        .agg(expr("count(*) AS transitions"))
    )


def rank_next_tracks(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent next tracks for each track, with transition probabilities."""
    track_key = ["artist", "song"]
    counts = count_track_transitions(events)
    totals = counts.groupBy(*track_key).agg(expr("sum(transitions) AS total"))
    top_transitions = top_k_per_group(
        counts, track_key, ranking_order("transitions", "next_artist", "next_song"), k
    )
    return top_transitions.join(totals, track_key).selectExpr(
        *track_key,
        "rank",
        "next_artist",
        "next_song",
        "transitions",
        "transitions / total AS probability",
    )
