"""DuckDB batch equivalents of the streaming queries, used as references in tests."""

from playmart.plans.sql import (
    INSTANT,
    MATCH_CONDITION,
    PLAYS_CTE,
    TOTAL_SECONDS,
    STAR_CTES,
    UTC_DATE,
)

DISTINCT_EVENTS_SQL = "SELECT * FROM staging_events UNION SELECT * FROM new_events"

HOURLY_USAGE_SQL = f"""
WITH {PLAYS_CTE}
SELECT date_trunc('hour', {INSTANT}) AS hour_start, level, count(*) AS plays,
       {TOTAL_SECONDS} AS total_seconds
FROM plays GROUP BY ALL
"""

DAILY_CHART_SQL = f"""
WITH {STAR_CTES},
counted AS (
    SELECT {UTC_DATE} AS play_date, s.title, count(*) AS plays
    FROM plays p JOIN staging_songs r ON {MATCH_CONDITION} JOIN songs s USING (song_id)
    WHERE userid IS NOT NULL GROUP BY ALL)
SELECT play_date,
       row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, title)::INT AS rank,
       title, plays
FROM counted QUALIFY rank <= 5
"""

USER_ACTIVITY_SQL = """
SELECT userid AS user_id,
       first(e.level ORDER BY ts DESC, e.level DESC) FILTER (WHERE e.level IS NOT NULL) AS level,
       first(e.location ORDER BY ts DESC, e.location DESC) FILTER (WHERE e.location IS NOT NULL)
           AS location,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM staging_events e WHERE userid <> '' GROUP BY userid
"""

LISTENING_SESSIONS_SQL = f"""
WITH {PLAYS_CTE},
pauses AS (
    SELECT userid, ts, length, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM plays WHERE userid <> ''),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS run
    FROM pauses)
SELECT userid AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays,
       {TOTAL_SECONDS} AS total_seconds
FROM numbered GROUP BY userid, run
"""
