"""Charts and coverage of the catalogue. A play counts once per song or artist that it matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions import clock
from playmart.functions.events import is_play
from playmart.operators.ranking import ranking_order, top_k_per_group
from playmart.plans.matching import match_distinct_ids, count_plays_per_track
from playmart.session import materialize, spill


def compute_catalog_coverage(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per release decade, how many songs there are and how many of them are ever played."""
    decades = (
        records.where("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(expr("max(year - year % 10) FILTER (WHERE year > 0) AS decade"))
    )
    return (
        decades.join(
            _count_matched_plays("song_id", events, records, {}), "song_id", "left"
        )
        .groupBy("decade")
        .agg(
            expr("count(*) AS song_count"),
            expr("count(plays) AS played_songs"),
            expr("count(*) - count(plays) AS unplayed_songs"),
            expr("coalesce(sum(plays), 0) AS plays"),
        )
    )


def build_weekly_song_chart(
    events: DataFrame, records: DataFrame, k: int = 10
) -> DataFrame:
    """Each week's most played songs, with their rank among all songs of the week before.

    No week is ranked in full, which would sort the catalogue in one task. The previous rank of a
    charted song is found by counting the songs that were at least as good.
    """
    weekly = materialize(
        _count_matched_plays(
            "song_id", events, records, {"week_start": clock.week_start()}
        )
    )
    chart = top_k_per_group(
        weekly, ["week_start"], ranking_order("plays", "song_id"), k
    )
    earlier = weekly.selectExpr(
        "week_start + 7 AS week_start", "song_id", "plays AS earlier_plays"
    )
    # Once written, the chart has a known size, and is broadcast only if that is small.
    chart = spill(chart.join(earlier, ["week_start", "song_id"], "left"))

    rivals = earlier.toDF("week_start", "rival_id", "rival_plays")
    previous = (
        rivals.join(chart, "week_start")
        .where(
            "rival_plays > earlier_plays OR rival_plays = earlier_plays AND rival_id <= song_id"
        )
        .groupBy("week_start", "song_id")
        .agg(expr("int(count(*)) AS previous_rank"))
    )
    titles = records.groupBy("song_id").agg(expr("min(title) AS title"))
    return (
        chart.join(previous, ["week_start", "song_id"], "left")
        .join(titles, "song_id")
        .select("week_start", "rank", "song_id", "title", "plays", "previous_rank")
    )


def rank_artists_by_location(
    events: DataFrame, records: DataFrame, k: int = 5
) -> DataFrame:
    """The most played artists in each listener location, with their share of all its plays."""
    located = events.where("location IS NOT NULL")
    counts = _count_matched_plays(
        "artist_id", located, records, {"location": col("location")}
    )
    totals = located.where(is_play()).groupBy("location").count()
    names = records.groupBy("artist_id").agg(expr("min(artist_name) AS name"))
    return (
        top_k_per_group(counts, ["location"], ranking_order("plays", "artist_id"), k)
        .join(totals, "location")
        .join(names, "artist_id")
        .selectExpr(
            "location",
            "rank",
            "artist_id",
            "name",
            "plays",
            "plays / count AS play_share",
        )
    )


def _count_matched_plays(
    key: str, events: DataFrame, records: DataFrame, by: dict[str, Column]
) -> DataFrame:
    matched = match_distinct_ids(
        count_plays_per_track(events.withColumns(by), *by), records, key
    )
    return matched.groupBy(*by, key).agg(expr("sum(plays) AS plays"))
