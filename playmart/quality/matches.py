"""Reports on play-to-song match rates and the causes of failed matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit

from playmart.functions import clock
from playmart.functions.events import is_play, logged_in_user_id
from playmart.functions.text import fold
from playmart.operators.blocks import BLOCKS, in_block_pairs
from playmart.operators.joins import lookup_join
from playmart.plans.matching import (
    RECORDING_COLUMNS,
    TRACK_COLUMNS,
    match_distinct_ids,
    match_records,
    count_matches_per_track,
    count_plays_per_track,
)
from playmart.session import materialize

TOLERANCES = (1, 2, 3, 5, 10)

_IDS_PER_BLOCK = 256


def match_rate_by_day(events: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each day's plays into five match outcomes and compute the match rate."""
    tracks = count_plays_per_track(events, clock.utc_date().alias("play_date"))
    tracks = lookup_join(
        tracks, count_matches_per_track(records), TRACK_COLUMNS, "left"
    )
    tracks = lookup_join(
        tracks, _get_catalog_names(records), ["song", "artist"], "left"
    )
    outcomes = {
        "incomplete": "song IS NULL OR artist IS NULL OR length IS NULL",
        "matched_once": "matches = 1",
        "matched_many": "matches > 1",
        "wrong_length": "is_listed",
        "unknown_track": "true",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in outcomes.items()
    )
    return (
        tracks.selectExpr("play_date", "plays", f"CASE {cases} END AS outcome")
        .groupBy("play_date")
        .agg(
            expr("sum(plays) AS plays"),
            *(
                expr(f"sum(if(outcome = '{name}', plays, 0)) AS {name}")
                for name in outcomes
            ),
        )
        .withColumn("match_rate", expr("(matched_once + matched_many) / plays"))
    )


def unmatched_tracks(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return tracks with plays that match no song record, along with the likely ``cause``.

    Causes in order of precedence: length (in the catalog with a different duration), spelling
    (differs in case, whitespace or Unicode form), song_missing (the artist exists), artist_missing.
    """
    plays = events.where(is_play()).where("artist IS NOT NULL AND song IS NOT NULL")
    normalized_cols = {"folded_artist": fold("artist"), "folded_song": fold("song")}
    tracks = (
        match_records(plays, records.select(*RECORDING_COLUMNS).distinct(), "left_anti")
        .groupBy("artist", "song")
        .agg(
            count("*").alias("plays"),
            count_distinct(logged_in_user_id()).alias("listeners"),
        )
        .withColumns(normalized_cols)
    )
    catalog = _get_catalog_names(records)
    tracks = tracks.join(catalog, ["artist", "song"], "left")
    for flag, keys in {
        "is_respelt": list(normalized_cols),
        "has_artist": ["folded_artist"],
    }.items():
        lookup = (
            catalog.withColumns(normalized_cols)
            .select(*keys)
            .distinct()
            .withColumn(flag, lit(True))
        )
        tracks = lookup_join(tracks, lookup, keys, "left")
    return tracks.selectExpr(
        "artist",
        "song",
        "plays",
        "listeners",
        """CASE WHEN is_listed THEN 'length'
                WHEN is_respelt THEN 'spelling'
                WHEN has_artist THEN 'song_missing'
                ELSE 'artist_missing' END AS cause""",
    )


def confusable_songs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return pairs of song IDs that match the same plays and therefore duplicate fact rows.

    Pairs are generated per track rather than per play, so the cost scales with the output size.
    For tracks with many IDs, the pairs are distributed across tasks.
    """
    matched = materialize(
        match_distinct_ids(count_plays_per_track(events), records, "song_id")
    )
    left, right = in_block_pairs(
        matched, matched.drop("plays"), TRACK_COLUMNS, "song_id", _IDS_PER_BLOCK
    )
    pairs = (
        left.withColumnRenamed("song_id", "song_id_a")
        .join(
            right.withColumnRenamed("song_id", "song_id_b"), [*TRACK_COLUMNS, *BLOCKS]
        )
        .where("song_id_a < song_id_b")
        .groupBy("song_id_a", "song_id_b")
        .agg(expr("sum(plays) AS shared_plays"))
    )
    totals = matched.groupBy("song_id").agg(expr("sum(plays) AS plays"))
    for side in "ab":
        join_key = f"song_id_{side}"
        pairs = lookup_join(pairs, totals.toDF(join_key, f"plays_{side}"), join_key)
    return pairs.select("song_id_a", "song_id_b", "shared_plays", "plays_a", "plays_b")


def match_tolerance_sweep(
    events: DataFrame, records: DataFrame, tolerances: Sequence[int] = TOLERANCES
) -> DataFrame:
    """Compare matched plays against duplicated fact rows for each length tolerance.

    All results are derived from a single join at the largest tolerance.
    """
    tracks = count_plays_per_track(events.where("userid IS NOT NULL"))
    candidates = match_records(
        tracks, records.groupBy(*RECORDING_COLUMNS).count(), "left", max(tolerances)
    )
    candidates = candidates.withColumn(
        "distance", expr("abs(bigint(duration) - bigint(length))")
    )
    match_counts = candidates.groupBy(*TRACK_COLUMNS, "plays").agg(
        *(expr(f"sum(if(distance < {t}, count, 0)) AS within_{t}") for t in tolerances)
    )
    struct_exprs = ", ".join(
        f"""struct({t} AS tolerance_seconds,
                   coalesce(sum(plays), 0) AS plays,
                   coalesce(sum(plays) FILTER (WHERE within_{t} > 0), 0) AS matched_plays,
                   coalesce(sum(plays) FILTER (WHERE within_{t} > 1), 0) AS ambiguous_plays,
                   coalesce(sum(plays * greatest(within_{t}, 1)), 0) AS fact_rows)"""
        for t in tolerances
    )
    return match_counts.selectExpr(f"array({struct_exprs}) AS sweep").selectExpr(
        "inline(sweep)"
    )


def _get_catalog_names(records: DataFrame) -> DataFrame:
    names = records.selectExpr("title AS song", "artist_name AS artist").distinct()
    return names.withColumn("is_listed", lit(True))
