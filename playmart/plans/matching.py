"""Matching of play events to song records.

Events carry no song id. A play matches a song record if title and artist name are exactly equal
and the lengths, both in whole seconds, are less than two seconds apart. Nulls never match.

Reports pre-aggregate plays to one row per reported *track* (song, artist, length), so a popular
song contributes only a few rows to the join, regardless of its play count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag

from playmart.functions.events import is_play
from playmart.operators.joins import band_join, lookup_join

TOLERANCE_SECONDS = 2

TRACK_COLUMNS = ["song", "artist", "length"]
RECORDING_COLUMNS = ["title", "artist_name", "duration"]
NAME_JOIN_KEYS = {"song": "title", "artist": "artist_name"}


def match_records(
    tracks: DataFrame,
    records: DataFrame,
    how: str = "inner",
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Join ``tracks``, which must contain ``TRACK_COLUMNS``, to all matching song records."""
    return band_join(
        tracks, records, NAME_JOIN_KEYS, ("length", "duration"), tolerance, how
    )


def count_plays_per_track(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``plays`` by track and any additional ``group_cols``."""
    return (
        events.where(is_play())
        .groupBy(*TRACK_COLUMNS, *group_cols)
        .agg(expr("count(*) AS plays"))
    )


def match_with_counts(
    tracks: DataFrame, records: DataFrame, *group_cols: str, how: str = "inner"
) -> DataFrame:
    """Join like ``match_records``, after deduplicating records and counting them in ``copies``.

    Only ``RECORDING_COLUMNS`` and ``group_cols`` are kept from the records.
    """
    record_counts = records.groupBy(*RECORDING_COLUMNS, *group_cols).agg(
        expr("count(*) AS copies")
    )
    return match_records(tracks, record_counts, how)


def match_distinct_ids(tracks: DataFrame, records: DataFrame, id_col: str) -> DataFrame:
    """Return each row of ``tracks`` once per distinct song or artist id that it matches.

    If an id lists a track with several durations, only the shortest match is kept. The window for
    this runs on the catalogue, which avoids a distinct on the join output.
    """
    window = Window.partitionBy("title", "artist_name", id_col).orderBy("duration")
    durations = records.select(*RECORDING_COLUMNS, id_col).dropna().distinct()
    return (
        match_records(
            tracks, durations.withColumn("shorter", lag("duration").over(window))
        )
        .where(
            f"shorter IS NULL OR bigint(length) - bigint(shorter) >= {TOLERANCE_SECONDS}"
        )
        .select(*tracks.columns, id_col)
    )


def count_matches_per_track(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``matches`` by ``group_cols`` for every track that could match a record.

    The result is built from the catalogue alone, and plays can equi-join it on ``TRACK_COLUMNS``.
    """
    max_diff = TOLERANCE_SECONDS - 1
    lengths_expr = f"explode(sequence(bigint(duration) - {max_diff}, bigint(duration) + {max_diff}))"
    return (
        records.where("title IS NOT NULL AND artist_name IS NOT NULL")
        .selectExpr(
            "title AS song",
            "artist_name AS artist",
            f"{lengths_expr} AS seconds",
            *group_cols,
        )
        .withColumn(
            "length", col("seconds").try_cast(records.schema["duration"].dataType)
        )
        .groupBy(*TRACK_COLUMNS, *group_cols)
        .agg(expr("count(*) AS matches"))
    )


def with_fact_row_count(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``fact_rows``: the number of fact table rows that one play of the track produces.

    This is 1 unless several records match, so only the few ambiguous tracks are joined.
    """
    ambiguous_tracks = count_matches_per_track(records).where("matches > 1")
    return (
        lookup_join(plays, ambiguous_tracks, TRACK_COLUMNS, "left")
        .withColumn("fact_rows", expr("coalesce(matches, 1)"))
        .drop("matches")
    )
