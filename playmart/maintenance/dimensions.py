"""Maintain dimensions with one row per key to prevent fan-out when joining them to plays."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_date

from playmart.functions import clock
from playmart.functions.events import is_logged_in
from playmart.operators.merge import upsert
from playmart.operators.ranking import max_per_key
from playmart.operators.sieves import distinct_rows
from playmart.plans import star
from playmart.session import materialize
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import ARTISTS, SONGS, TIME, USERS

# The action column records the outcome of the latest merge: inserted, updated or unchanged.
CURRENT_USERS = replace(
    USERS,
    name="current_users",
    columns={**USERS.columns, "last_ts": "bigint", "action": "string"},
)
CURRENT_SONGS = replace(
    SONGS, name="current_songs", columns={**SONGS.columns, "action": "string"}
)

# Versions of a row are compared on these columns, in order, and the greatest is kept.
_USER_PRECEDENCE = ["last_ts", "level", "last_name", "first_name", "gender"]
_SONG_PRECEDENCE = ["year", "duration", "title", "artist_id"]


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return each logged-in user's attributes as of their latest event, at time ``last_ts``."""
    versions = (
        events.where(is_logged_in())
        .withColumnsRenamed(star.USER_COLUMNS)
        .groupBy(*USERS.columns)
        .agg(expr("max(ts) AS last_ts"))
    )
    return max_per_key(versions, ["user_id"], _USER_PRECEDENCE)


def get_latest_songs(records: DataFrame) -> DataFrame:
    """Return one row per song id, preferring the latest ``received_at`` if that column exists."""
    arrival_cols = ["received_at"] if "received_at" in records.columns else []
    keyed_records = records.where("song_id IS NOT NULL")
    return max_per_key(
        keyed_records, ["song_id"], arrival_cols + _SONG_PRECEDENCE
    ).select(*SONGS.columns)


def upsert_users(warehouse: Warehouse, events: DataFrame) -> Table:
    """Upsert each user's latest attributes in a single commit, ignoring stale events."""
    table = warehouse.create(CURRENT_USERS)
    table.replace(
        upsert(table.read(), get_latest_users(events), "user_id", "incoming > stored")
    )
    return table


def upsert_songs(warehouse: Warehouse, records: DataFrame) -> Table:
    """Upsert each song's latest delivered record, overwriting all columns, even with nulls.

    Records without a song id are quarantined in the same commit.
    """
    table = warehouse.create(CURRENT_SONGS)
    merged = upsert(table.read(), get_latest_songs(records), "song_id")
    null_key_records = records.where("song_id IS NULL").select(*SONGS.columns)
    table.replace(merged.unionByName(null_key_records, allowMissingColumns=True))
    return table


def build_resolved_artists(records: DataFrame) -> DataFrame:
    """Build one row per artist id from the most frequent values in its distinct records.

    Name, location and the coordinate pair are resolved independently. Null and empty values are
    ignored, and ties are broken by the smallest value. ``variants`` counts the merged versions.
    ``records`` must be cheap to re-read.
    """
    variants = (
        distinct_rows(records.where("artist_id IS NOT NULL"))
        .withColumnsRenamed(star.ARTIST_COLUMNS)
        .groupBy(*ARTISTS.columns)
        .count()
    )
    unpivoted = variants.selectExpr(
        "artist_id",
        "count",
        """stack(3, 'name', array(name),
                    'location', array(location),
                    'position', array(latitude, longitude)) AS (subject, choice)""",
    )
    value_counts = (
        unpivoted.groupBy("artist_id", "subject", "choice")
        .agg(expr("sum(count) AS votes"), expr("count(*) AS variants"))
        .withColumn("is_valid", expr("forall(choice, value -> value <> '')"))
    )

    def build_mode_expr(attribute: str) -> str:
        return f"min(if(subject = '{attribute}' AND is_valid, struct(-votes, choice), NULL)).choice"

    return value_counts.groupBy("artist_id").agg(
        expr(f"{build_mode_expr('name')}[0] AS name"),
        expr(f"{build_mode_expr('location')}[0] AS location"),
        expr(f"{build_mode_expr('position')}[0] AS latitude"),
        expr(f"{build_mode_expr('position')}[1] AS longitude"),
        expr("sum(variants) FILTER (WHERE subject = 'name') AS variants"),
    )


def resolve_artists(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the artist dimension with the resolved artists in one commit and return them."""
    resolved = materialize(build_resolved_artists(records))
    warehouse.create(ARTISTS).replace(resolved.drop("variants"))
    return resolved


def find_missing_time_rows(table: Table, events: DataFrame) -> DataFrame:
    """Return the time dimension rows missing for the events, comparing only the events' days."""
    day = clock.clamp_to_calendar_date(unix_date(col("start_time").cast("date")))
    start_times = events.select(clock.start_time().alias("start_time"))
    event_days = [
        event_day for (event_day,) in start_times.select(day).distinct().collect()
    ]
    existing = table.read_periods(event_days).where(
        day.cast("string").isin(list(map(str, event_days)))
    )
    return star.time(events).join(existing, "start_time", "left_anti")


def extend_time(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append missing event times (one row per second) to the time dimension and return them."""
    table = warehouse.create(TIME)
    return table.read(table.append(find_missing_time_rows(table, events)))
