"""The fact table and the four dimensions, derived from staged events and song records.

Dimensions are deduplicated by full row, not by key: a user seen at two levels has two rows. Rows
missing a required value are kept here and rejected when the table is written.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import day, expr, hour, month, weekofyear, year

from playmart.functions import clock
from playmart.functions.events import is_play
from playmart.operators.sieves import skew_aware_left_join
from playmart.plans.matching import (
    NAME_JOIN_KEYS,
    RECORDING_COLUMNS,
    TRACK_COLUMNS,
    match_records,
)
from playmart.tables import TableSpec

# Staging-to-dimension column mappings, with the key column first.
USER_COLUMNS = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "gender": "gender",
    "level": "level",
}
SONG_COLUMNS = {
    name: name for name in ("song_id", "title", "artist_id", "year", "duration")
}
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


def build_star_table(
    spec: TableSpec, events: DataFrame, records: DataFrame
) -> DataFrame:
    """Build one of the five star schema tables from staged events and song records."""
    builders = {
        "songplays": lambda: repairable_songplays(events, records),
        "users": lambda: users(events),
        "songs": lambda: songs(records),
        "artists": lambda: artists(records),
        "time": lambda: time(events),
    }
    return builders[spec.name]()


def songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build a fact row per play and matching record, with null song and artist ids if unmatched."""
    return select_fact_columns(match_plays(events, records))


def repairable_songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build ``songplays`` with the hidden columns needed to match late-arriving song records."""
    unmatched_track_exprs = (
        f"if(title IS NULL, {column}, NULL) AS {column}" for column in TRACK_COLUMNS
    )
    match_state_expr = "if(title IS NULL, 'open', 'matched') AS match_state"
    return select_fact_columns(
        match_plays(events, records), *unmatched_track_exprs, match_state_expr
    )


def select_plays(events: DataFrame) -> DataFrame:
    """Filter to play events and select the columns needed to build the fact table."""
    passthrough_cols = ["ts", "userid", "level", "sessionid", "location", "useragent"]
    return events.where(is_play()).select("page", *TRACK_COLUMNS, *passthrough_cols)


def match_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Left join plays to song records, keeping both the reported track and the matched record."""
    catalogue = records.select(*RECORDING_COLUMNS, "song_id", "artist_id")
    join_fn = partial(match_records, how="left")
    return skew_aware_left_join(
        select_plays(events), catalogue, NAME_JOIN_KEYS, join_fn
    )


def select_fact_columns(plays: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project plays that have ``song_id`` and ``artist_id`` columns onto the fact table schema."""
    return plays.withColumn("start_time", clock.start_time()).selectExpr(
        "start_time",
        "userid AS user_id",
        "level",
        "song_id",
        "artist_id",
        "sessionid AS session_id",
        "location",
        "useragent AS user_agent",
        *extra_exprs,
    )


def users(events: DataFrame) -> DataFrame:
    """Build the user dimension from all events, not only plays."""
    return _select_distinct(events, USER_COLUMNS)


def songs(records: DataFrame) -> DataFrame:
    """Build the song dimension from all song records."""
    return _select_distinct(records, SONG_COLUMNS)


def artists(records: DataFrame) -> DataFrame:
    """Build the artist dimension from all song records."""
    return _select_distinct(records, ARTIST_COLUMNS)


def time(events: DataFrame) -> DataFrame:
    """Build the time dimension: one row per event second, with the ISO week but the calendar year.

    To reduce the shuffle, each minute is aggregated to one row with a bitmask of its seconds.
    Calendar fields are computed once per minute.
    """
    minutes = (
        events.select(clock.epoch_second().alias("second"))
        .groupBy(clock.time_bucket(60, "second").alias("minute_no"))
        .agg(expr("bit_or(shiftleft(1L, int(pmod(second, 60)))) AS seen"))
        .withColumn("minute", clock.seconds_to_timestamp("minute_no * 60"))
    )
    calendar_cols = {
        "hour": hour("minute"),
        "day": day("minute"),
        "week": weekofyear("minute"),
        "month": month("minute"),
        "year": year("minute"),
        "weekday": clock.weekday("minute"),
    }
    return (
        minutes.withColumns(calendar_cols)
        .selectExpr("*", "explode(sequence(0, 59)) AS second")
        .where("bit_get(seen, second) = 1")
        .selectExpr(
            "minute + second * INTERVAL '1' SECOND AS start_time", *calendar_cols
        )
    )


def _select_distinct(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{old} AS {new}" for old, new in column_mapping.items())
    ).distinct()
