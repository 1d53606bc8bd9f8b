"""Extracts and aggregates that take advantage of the star schema's storage layout."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.clock import timestamp_literal
from playmart.operators.joins import lookup_join
from playmart.sources.warehouse import Warehouse
from playmart.tables import ARTISTS, SONGPLAYS, SONGS, USERS


def read_songplays_for_period(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Read plays in the UTC interval ``[start, end)``, scanning only the relevant months."""
    plays = warehouse.table(SONGPLAYS.name).read_between(start.date(), end.date())
    start_time = col("start_time")
    return plays.where(
        (start_time >= timestamp_literal(start)) & (start_time < timestamp_literal(end))
    )


def aggregate_usage_by_gender_level(warehouse: Warehouse) -> DataFrame:
    """Count plays, matched plays and users by gender and subscription level at the time of play.

    Files are clustered by user, so map-side partial aggregation does most of the work.
    """
    user_play_counts = (
        warehouse.read(SONGPLAYS)
        .groupBy("user_id", "level")
        .agg(expr("count(*) AS plays"), expr("count(song_id) AS matched_plays"))
    )
    return (
        lookup_join(warehouse.read(USERS), user_play_counts, ["user_id", "level"])
        .groupBy("gender", "level")
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(matched_plays) AS matched_plays"),
            expr("count(DISTINCT user_id) AS user_count"),
        )
    )


def build_artist_discography(warehouse: Warehouse) -> DataFrame:
    """Return each artist's song count, total duration and range of known release years.

    A song with duplicate rows is counted once, using its maximum duration.
    """
    artist_stats = (
        warehouse.read(SONGS)
        .where("artist_id IS NOT NULL")
        .withColumn("known_year", expr("if(year > 0, year, NULL)"))
        .groupBy("artist_id", "song_id")
        .agg(
            expr("max(bigint(duration)) AS duration"),
            expr("min(known_year) AS first_year"),
            expr("max(known_year) AS last_year"),
        )
        .groupBy("artist_id")
        .agg(
            expr("count(*) AS song_count"),
            expr("sum(duration) AS total_duration"),
            expr("min(first_year) AS first_year"),
            expr("max(last_year) AS last_year"),
        )
    )
    artist_names = (
        warehouse.read(ARTISTS).groupBy("artist_id").agg(expr("min(name) AS name"))
    )
    return artist_stats.join(artist_names, "artist_id", "left").select(
        "artist_id", "name", "song_count", "total_duration", "first_year", "last_year"
    )
