"""Integrity reports for primary and foreign keys, which are declared but not enforced."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from playmart.functions import clock
from playmart.functions.events import is_play
from playmart.operators.blocks import BLOCKS, in_block_pairs
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans import matching, star
from playmart.plans.matching import TRACK_COLUMNS
from playmart.session import materialize

_ROWS_PER_BLOCK = 1024


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find keys (the first column) with multiple distinct rows and list the columns that differ."""
    key, *attributes = columns
    diff_exprs = ", ".join(
        f"if(min({c}) <> max({c}) OR count({c}) BETWEEN 1 AND count(*) - 1, '{c}', NULL)"
        for c in attributes
    )
    return (
        df.select(*columns)
        .where(f"{key} IS NOT NULL")
        .distinct()
        .groupBy(col(key).alias("key_value"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"concat_ws(',', {diff_exprs}) AS differing"),
        )
        .where("row_count > 1")
    )


def duplicate_key_report(events: DataFrame, records: DataFrame) -> DataFrame:
    """Run ``find_duplicate_keys`` for the user, song and artist dimensions."""
    dimensions = {
        "users": (events, star.USER_COLUMNS),
        "songs": (records, star.SONG_COLUMNS),
        "artists": (records, star.ARTIST_COLUMNS),
    }
    return union_all(
        find_duplicate_keys(df, list(columns)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, (df, columns) in dimensions.items()
    )


def orphan_key_report(
    events: DataFrame, records: DataFrame, new_events: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Count, per dimension, the incoming fact rows whose key is missing from the staged data.

    Inner joins would drop these rows if the facts were appended without updating the dimensions.
    Incoming plays are matched against both staged and incoming song records.
    """
    catalog = records.unionByName(new_records.select(*records.columns))
    plays = matching.with_fact_row_count(new_events.where(is_play()), catalog)
    tracks = matching.count_plays_per_track(new_events)
    matched = matching.match_with_counts(
        tracks, catalog, "song_id", "artist_id", how="left"
    )
    matched = matched.withColumn("fact_rows", expr("plays * coalesce(copies, 1)"))
    checks = {
        "users": (plays, events, col("userid")),
        "time": (plays, events, clock.epoch_second()),
        "songs": (matched, records, col("song_id")),
        "artists": (matched, records, col("artist_id")),
    }
    return union_all(
        count_orphans(*check).selectExpr(f"'{name}' AS dimension", "*")
        for name, check in checks.items()
    )


def count_orphans(facts: DataFrame, dimension: DataFrame, key: Column) -> DataFrame:
    """Count total ``fact_rows``, those with a null key, and those missing from the dimension.

    Both sides are pre-aggregated by key before the single shuffle, so hot keys cause no skew.
    """
    fact_keys = facts.withColumn("key", key).selectExpr(
        "key", "fact_rows", "false AS is_known"
    )
    dim_keys = dimension.withColumn("key", key).selectExpr(
        "key", "0 AS fact_rows", "true AS is_known"
    )
    keys = (
        fact_keys.unionByName(dim_keys)
        .groupBy("key")
        .agg(
            expr("sum(fact_rows) AS fact_rows"),
            expr("key IS NOT NULL AND NOT max(is_known) AS is_orphan"),
        )
    )
    return keys.selectExpr(
        "coalesce(sum(fact_rows), 0) AS fact_rows",
        "coalesce(sum(fact_rows) FILTER (WHERE key IS NULL), 0) AS null_keys",
        "coalesce(sum(fact_rows) FILTER (WHERE is_orphan), 0) AS orphan_rows",
        "count_if(is_orphan) AS orphan_keys",
    )


def fanout_inflation(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the titles and users whose play counts are inflated by join fan-out.

    A play that matches multiple song records produces multiple fact rows, and each of those joins
    to every dimension row with the same key.
    """
    plays = events.where("userid IS NOT NULL").where(is_play())
    titles = _title_inflation(plays, records).selectExpr("'title' AS kind", "*")
    users = _user_inflation(plays, events, records).selectExpr("'user' AS kind", "*")
    return titles.unionByName(users).where("reported_plays > true_plays")


def _user_inflation(
    plays: DataFrame, events: DataFrame, records: DataFrame
) -> DataFrame:
    facts = (
        matching.with_fact_row_count(plays, records)
        .groupBy(expr("userid AS user_id"))
        .agg(expr("sum(fact_rows) AS fact_rows"), expr("count(*) AS true_plays"))
    )
    return facts.join(
        star.users(events).groupBy("user_id").count(), "user_id"
    ).selectExpr(
        "user_id AS label", "fact_rows * count AS reported_plays", "true_plays"
    )


def _title_inflation(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Compute reported and true play counts per title.

    The true count includes a track once per title, even if it matches through multiple songs.
    Joining every track to every title of its songs would be quadratic for a placeholder ID shared
    by many records. Instead, a track's plays are aggregated under its song with the most titles,
    and only the additional titles from its other songs are expanded per track.
    """
    titles = star.songs(records).groupBy("song_id", expr("title AS label")).count()
    title_counts = titles.groupBy("song_id").agg(expr("count(*) AS titles"))
    matched = (
        matching.match_with_counts(
            matching.count_plays_per_track(plays), records, "song_id"
        )
        .groupBy(*TRACK_COLUMNS, "plays", "song_id")
        .agg(expr("sum(copies) AS matches"))
    )
    matched = materialize(lookup_join(matched, title_counts, "song_id"))
    main_id = expr("max(struct(titles, song_id)).song_id AS main_id")
    matched = lookup_join(
        matched, matched.groupBy(*TRACK_COLUMNS).agg(main_id), TRACK_COLUMNS
    )

    song_totals = matched.groupBy("song_id").agg(
        expr("sum(plays * matches) AS fact_rows"),
        expr("sum(if(song_id = main_id, plays, 0)) AS plays"),
    )
    base_counts = lookup_join(titles, song_totals, "song_id").selectExpr(
        "label", "fact_rows * count AS reported", "plays"
    )
    main_titles = titles.selectExpr("song_id AS covering_id", "label AS covered")
    join_inputs = (
        materialize(matched.where("song_id <> main_id")).withColumn(
            "member", xxhash64(*TRACK_COLUMNS)
        ),
        titles.withColumn("member", xxhash64("label")),
    )
    track_blocks, title_blocks = in_block_pairs(
        *join_inputs, ["song_id"], "member", _ROWS_PER_BLOCK
    )
    additional_counts = (
        track_blocks.join(title_blocks, ["song_id", *BLOCKS])
        .join(
            main_titles,
            expr("main_id = covering_id AND label <=> covered"),
            "left_anti",
        )
        .select(*TRACK_COLUMNS, "label", "plays")
        .distinct()
        .selectExpr("label", "0L AS reported", "plays")
    )
    return (
        base_counts.unionByName(additional_counts)
        .groupBy("label")
        .agg(expr("sum(reported) AS reported_plays"), expr("sum(plays) AS true_plays"))
    )
