"""Improve fact table matches by backfilling from late-arriving records or normalizing text."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from playmart.functions.events import is_play
from playmart.functions.text import fold
from playmart.operators.joins import band_join
from playmart.operators.sieves import skew_aware_left_join
from playmart.plans import star
from playmart.plans.matching import (
    RECORDING_COLUMNS,
    TOLERANCE_SECONDS,
    TRACK_COLUMNS,
    count_matches_per_track,
)
from playmart.session import delete_spill_files, spill
from playmart.sources.commits import ProgressMarker
from playmart.sources.warehouse import Warehouse
from playmart.tables import SONGPLAYS, WHOLE_SECONDS_TYPE

BEST_MATCH_SONGPLAYS = replace(
    SONGPLAYS,
    name="songplays_best_match",
    columns=SONGPLAYS.columns | {"match_kind": "string"},
    partition_by=None,
    hidden={},
)

_DURATION_DIFF = "abs(bigint(duration) - bigint(length))"
_ID_TIEBREAK_ORDER = "song_id, artist_id IS NULL, artist_id"


def backfill_song_ids(
    warehouse: Warehouse, new_records: DataFrame, delivery: str | None = None
) -> DataFrame:
    """Backfill ids on unmatched plays from late-arriving records and return all repaired plays.

    Candidates are ranked by closest duration, then by latest arrival. The update is a single commit
    that rewrites only the ``open`` partition, adds and removes no rows, and preserves every
    ``songplay_id``. Each play is repaired at most once, and a named ``delivery`` is applied once.
    """
    table = warehouse.table(SONGPLAYS.name)
    marker = ProgressMarker(f"repair {delivery}") if delivery else None
    if table.holds(marker):
        return table.read_partitions(["repaired"])
    keyed_records = new_records.where("song_id IS NOT NULL")
    latest_first = "TIMESTAMP_NTZ'1970-01-01' - received_at"
    best_matches = spill(
        count_matches_per_track(
            keyed_records, "duration", "received_at", "song_id", "artist_id"
        )
        .withColumn("length", col("length").try_cast(WHOLE_SECONDS_TYPE))
        .groupBy(*TRACK_COLUMNS)
        .agg(
            expr(
                f"min(struct({_DURATION_DIFF}, {latest_first}, {_ID_TIEBREAK_ORDER})) AS best"
            )
        )
    )
    column_updates = {
        "song_id": col("best.song_id"),
        "artist_id": col("best.artist_id"),
        "match_state": expr("if(best IS NULL, 'open', 'repaired')"),
        "delivery": when(isnull("best"), col("delivery")).otherwise(lit(delivery)),
    }
    joined_plays = _look_up_tracks(
        table.read_partitions(["open"], with_hidden=True), best_matches
    )
    table.replace(
        joined_plays.withColumns(column_updates).drop("best"), ["open"], marker
    )
    delete_spill_files(best_matches)
    return table.read_partitions(["repaired"])


def best_match_songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build one fact row per play, matching regardless of case, outer spaces and Unicode form.

    Exact matches rank above normalized ones, with ties broken by closest duration, then lowest ids.
    ``match_kind`` is exact, folded or none. Text is normalized per distinct track, not per play.
    """
    plays = events.where(is_play())
    best_matches = spill(_find_best_matches(plays, records))
    match_kind = (
        "CASE WHEN respelt THEN 'folded' WHEN NOT respelt THEN 'exact' ELSE 'none' END"
    )
    return star.select_fact_columns(
        _look_up_tracks(plays, best_matches), f"{match_kind} AS match_kind"
    )


def _find_best_matches(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Return the best record's ids per matched track, with ``respelt`` flagging inexact spellings.

    Normalized names are shuffled as a hashed join key and compared after the shuffle. All
    candidates for a track land in the same task, which also selects the best one. Both sides are
    deduplicated by spelling and length, so popular tracks and duplicate records cause no skew.
    """
    tracks = (
        plays.select(*TRACK_COLUMNS)
        .dropna()
        .distinct()
        .withColumn("played_as", _folded_hash("song", "artist"))
    )
    recordings = (
        records.dropna(subset=[*RECORDING_COLUMNS, "song_id"])
        .groupBy(*RECORDING_COLUMNS)
        .agg(expr(f"min(struct({_ID_TIEBREAK_ORDER})) AS ids"))
        .withColumn("listed_as", _folded_hash("title", "artist_name"))
    )
    join_keys = {"played_as": "listed_as"}
    band_cols = ("length", "duration")
    spelling_differs = "song <> title OR artist <> artist_name"
    is_normalized_match = (fold("song") == fold("title")) & (
        fold("artist") == fold("artist_name")
    )
    return (
        band_join(
            tracks, recordings, join_keys, band_cols, TOLERANCE_SECONDS, with_cell=True
        )
        .where(~expr(spelling_differs) | is_normalized_match)
        .groupBy("listed_as", "band_cell", *TRACK_COLUMNS)
        .agg(
            expr(
                f"min(struct({spelling_differs} AS respelt, {_DURATION_DIFF}, ids)) AS best"
            )
        )
        .select(
            *TRACK_COLUMNS, "best.respelt", "best.ids.song_id", "best.ids.artist_id"
        )
    )


def _folded_hash(*columns: str) -> Column:
    return xxhash64(*map(fold, columns))


def _look_up_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    return skew_aware_left_join(
        plays,
        tracks,
        dict(zip(TRACK_COLUMNS, TRACK_COLUMNS)),
        lambda left, right: left.join(right, TRACK_COLUMNS, "left"),
    )
