"""Query plans for the four standard questions.

Every joined row counts, so duplicate dimension keys multiply their totals. The plans reproduce
that result without materializing the join fan-out: the fact table is pre-aggregated by join key,
and only the counts are joined to the dimensions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions import clock
from playmart.functions.events import is_play
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import ranking_order, top_k, top_k_per_group
from playmart.plans import matching
from playmart.plans import star as derive

TOP_K = 5


class Star(Protocol):
    """Query interface to the star schema: three dimensions, and fact row counts as ``plays``."""

    users: DataFrame
    songs: DataFrame
    artists: DataFrame

    def plays_by_song(self) -> DataFrame: ...

    def plays_by_song_and_hour(self) -> DataFrame: ...

    def plays_by_user(self) -> DataFrame: ...


@dataclass(frozen=True)
class StoredStar:
    """A star schema backed by tables that have already been built.

    By default, a play's hour is derived from its ``start_time``. If ``time`` is given, it is joined
    instead, which shuffles the fact table and counts a play once per matching ``time`` row.
    """

    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    time: DataFrame | None = None

    def plays_by_song(self) -> DataFrame:
        return self.songplays.groupBy("song_id").agg(expr("count(*) AS plays"))

    def plays_by_song_and_hour(self) -> DataFrame:
        if self.time is None:
            return _count_plays_by_song_and_hour(self.songplays)
        plays_with_time = self.songplays.join(self.time, "start_time")
        return plays_with_time.groupBy("song_id", "hour").agg(expr("count(*) AS plays"))

    def plays_by_user(self) -> DataFrame:
        return self.songplays.groupBy("user_id").agg(expr("count(*) AS plays"))


def _count_plays_by_song_and_hour(songplays: DataFrame) -> DataFrame:
    """Count hourly plays, shuffling one row per song so a later join can reuse the partitioning."""
    hours = [*range(24), "NULL"]
    count_exprs = (
        f"struct(int({hour}) AS hour, count_if(hour <=> {hour}) AS plays)"
        for hour in hours
    )
    return (
        songplays.withColumn("hour", F.hour("start_time"))
        .groupBy("song_id")
        .agg(expr(f"array({', '.join(count_exprs)}) AS hours"))
        .selectExpr("song_id", "inline(hours)")
        .where("plays > 0")
    )


@dataclass(frozen=True)
class StagedStar:
    """A star schema view of one load of the staging tables, without building the fact table."""

    events: DataFrame
    records: DataFrame

    @property
    def users(self) -> DataFrame:
        return derive.users(self.events)

    @property
    def songs(self) -> DataFrame:
        return derive.songs(self.records)

    @property
    def artists(self) -> DataFrame:
        return derive.artists(self.records)

    def plays_by_song(self) -> DataFrame:
        return self.plays_by_song_and({})

    def plays_by_song_and_hour(self) -> DataFrame:
        return self.plays_by_song_and(
            {"hour": clock.utc_hour(f"ts - ts % {clock.SECOND_MS}")}
        )

    def plays_by_user(self) -> DataFrame:
        plays = matching.with_fact_row_count(
            self._with_user.where(is_play()), self.records
        )
        return plays.groupBy(expr("userid AS user_id")).agg(
            expr("sum(fact_rows) AS plays")
        )

    def plays_by_song_and(self, group_exprs: dict[str, Column]) -> DataFrame:
        """Count fact rows by song and by the named ``group_exprs``, evaluated on the events."""
        tracks = matching.count_plays_per_track(
            self._with_user.withColumns(group_exprs), *group_exprs
        )
        matched = matching.match_with_counts(tracks, self.records, "song_id")
        return matched.groupBy("song_id", *group_exprs).agg(
            expr("sum(plays * copies) AS plays")
        )

    @property
    def _with_user(self) -> DataFrame:
        return self.events.where("userid IS NOT NULL")


def top_songs(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the most played titles. Songs that share a title are counted together."""
    joined = lookup_join(star.songs, star.plays_by_song(), "song_id")
    return top_k(
        joined.groupBy("title").agg(expr("sum(plays) AS count")), "count", "title", k
    )


def top_usage_hours(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the top UTC hours of the day by total duration of played songs."""
    song_durations = star.songs.groupBy("song_id").agg(
        expr("sum(bigint(duration)) AS seconds")
    )
    joined = star.plays_by_song_and_hour().join(song_durations, "song_id")
    usage_by_hour = joined.groupBy("hour").agg(
        expr("sum(plays * seconds) AS total_usage")
    )
    return top_k(usage_by_hour, "total_usage", "hour", k)


def top_artists(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the top artist names by total duration of played songs.

    Uses the ``artist_id`` from the song dimension, not the one on the fact row.
    """
    duration_by_artist = (
        lookup_join(star.songs, star.plays_by_song(), "song_id")
        .groupBy("artist_id")
        .agg(expr("sum(plays * bigint(duration)) AS seconds"))
    )
    joined = lookup_join(star.artists, duration_by_artist, "artist_id")
    duration_by_name = joined.groupBy("name").agg(
        expr("sum(seconds) AS total_duration")
    )
    return top_k(duration_by_name, "total_duration", "name", k)


def top_users(star: Star, k: int = TOP_K) -> DataFrame:
    """Return the users with the most fact rows, including plays that match no song."""
    joined = star.plays_by_user().join(star.users.groupBy("user_id").count(), "user_id")
    return top_k(
        joined.selectExpr("user_id", "plays * count AS total"), "total", "user_id", k
    )


class Question(NamedTuple):
    wording: str
    answer: Callable[[Star, int], DataFrame]


QUESTIONS = (
    Question("Which song titles are played most?", top_songs),
    Question("Which hours of the day have the most listening time?", top_usage_hours),
    Question("Which artists are played for the longest time?", top_artists),
    Question("Which users have the most listening records?", top_users),
)


def all_answers(star: Star, k: int = TOP_K) -> DataFrame:
    """Return all answers as rows of ``question``, ``rank``, ``label`` and ``total``."""
    answers = []
    for number, question in enumerate(QUESTIONS, start=1):
        answer = question.answer(star, k)
        (label_col, label_type), (total_col, _) = answer.dtypes
        answers.append(
            answer.selectExpr(
                f"{number} AS question",
                f"int({'NULL' if label_type == 'string' else label_col}) AS numeric_label",
                f"string({label_col}) AS label",
                f"{total_col} AS total",
            )
        )
    order_by = ranking_order("total", "numeric_label", "label")
    ranked = top_k_per_group(union_all(answers), ["question"], order_by, k)
    return ranked.select("question", "rank", "label", "total")
