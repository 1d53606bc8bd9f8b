"""Definitions shared by all reports: play, listener, session and listening time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

PLAY_PAGE = "NextSong"

# Composite key, since users may share a session id. The numeric id is first as it sorts faster.
SESSION_KEY = ("sessionid", "userid")


def is_play() -> Column:
    return expr(f"page = '{PLAY_PAGE}'")


def is_logged_in() -> Column:
    """Check that the user id is neither null nor empty."""
    return expr("userid <> ''")


def in_session() -> Column:
    return is_logged_in() & expr("sessionid IS NOT NULL")


def logged_in_user_id() -> Column:
    """Return the user id, or null for anonymous events so that distinct counts ignore them."""
    return expr("nullif(userid, '')")


def track_seconds() -> Column:
    """Return the track duration in seconds, or 0 if the reported length is null or negative."""
    return expr("greatest(bigint(length), 0)")


def play_totals() -> list[Column]:
    """Return aggregates for play count (``plays``) and listening time (``total_seconds``)."""
    return [expr("count(*) AS plays"), F.sum(track_seconds()).alias("total_seconds")]
