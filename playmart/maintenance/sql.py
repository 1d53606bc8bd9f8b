"""Expected results of the maintenance jobs, recomputed from scratch in plain SQL (DuckDB).

The tests compare each job's output against these reference queries.
"""

from playmart.plans.sql import (
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    LISTENER_COUNT,
    MATCH_CONDITION,
    PLAYS_CTE,
    TOTAL_SECONDS,
    TABLE_COUNTS_SQL,
    STAR_CTES,
    START_TIME,
    UTC_DATE,
    build_ranked_answers_sql,
)
from playmart.tables import STAGING_TABLES

_BOTH_DELIVERIES = """both_deliveries AS (
    SELECT 1 AS load_no, * FROM staging_events UNION ALL SELECT 2, * FROM new_events)"""

APPENDED_SONGPLAYS_SQL = f"""
WITH {_BOTH_DELIVERIES}
SELECT load_no, {FACT_COLUMNS}
FROM both_deliveries p LEFT JOIN staging_songs r ON {MATCH_CONDITION}
WHERE page = 'NextSong' AND userid IS NOT NULL
"""

_LATEST_EVENT_FILTER = """userid <> '' QUALIFY row_number() OVER (PARTITION BY userid
    ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC) = 1"""

CURRENT_USERS_SQL = f"""
WITH {_BOTH_DELIVERIES},
was AS (FROM staging_events WHERE {_LATEST_EVENT_FILTER}),
now AS (FROM both_deliveries WHERE {_LATEST_EVENT_FILTER})
SELECT n.userid AS user_id, n.firstname AS first_name, n.lastname AS last_name, n.gender, n.level,
       n.ts AS last_ts,
       CASE WHEN w.userid IS NULL THEN 'inserted'
            WHEN (n.firstname, n.lastname, n.gender, n.level, n.ts)
                 IS DISTINCT FROM (w.firstname, w.lastname, w.gender, w.level, w.ts) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM now n LEFT JOIN was w ON n.userid = w.userid
"""

_SONG_PRECEDENCE_ORDER = "year DESC, duration DESC, title DESC, artist_id DESC"

CURRENT_SONGS_SQL = f"""
WITH was AS (
    FROM staging_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY {_SONG_PRECEDENCE_ORDER}) = 1),
now AS (
    FROM (FROM staging_songs UNION ALL BY NAME FROM new_songs) WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY received_at DESC, {_SONG_PRECEDENCE_ORDER}) = 1)
SELECT n.song_id, n.title, n.artist_id, n.year, n.duration,
       CASE WHEN w.song_id IS NULL THEN 'inserted'
            WHEN (n.title, n.artist_id, n.year, n.duration)
                 IS DISTINCT FROM (w.title, w.artist_id, w.year, w.duration) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM now n LEFT JOIN was w ON n.song_id = w.song_id
"""

RESOLVED_ARTISTS_SQL = """
WITH votes AS (SELECT DISTINCT * FROM staging_songs WHERE artist_id IS NOT NULL),
names AS (
    SELECT artist_id, artist_name AS name FROM votes WHERE name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1),
locations AS (
    SELECT artist_id, artist_location AS location FROM votes WHERE location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM votes WHERE latitude <> '' AND longitude <> '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1),
versions AS (
    SELECT artist_id,
           count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
               AS variants
    FROM votes GROUP BY 1)
SELECT artist_id, name, location, latitude, longitude, variants
FROM versions LEFT JOIN names USING (artist_id) LEFT JOIN locations USING (artist_id)
LEFT JOIN positions USING (artist_id)
"""

LEVEL_HISTORY_SQL = f"""
WITH {_BOTH_DELIVERIES},
levels AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM both_deliveries WHERE userid <> '' AND level IS NOT NULL GROUP BY ALL),
changes AS (
    FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER w)::INT AS version, level, ts AS valid_from_ts,
       lead(ts) OVER w AS valid_to_ts, lead(ts) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)
"""

REPAIRED_PLAYS_SQL = f"""
WITH {PLAYS_CTE},
unmatched AS (FROM plays p ANTI JOIN staging_songs r ON {MATCH_CONDITION})
SELECT {START_TIME} AS start_time, userid AS user_id, sessionid AS session_id, song_id, artist_id
FROM unmatched p JOIN new_songs r ON {MATCH_CONDITION}
WHERE userid IS NOT NULL AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY abs(duration - length), received_at DESC, song_id, artist_id) = 1
"""

NORMALIZE_NAME = "lower(trim(nfc_normalize({}), ' '))".format

BEST_MATCH_SONGPLAYS_SQL = f"""
WITH {PLAYS_CTE}
SELECT {FACT_COLUMNS},
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN title = song AND artist_name = artist THEN 'exact'
            ELSE 'folded' END AS match_kind
FROM plays LEFT JOIN (FROM staging_songs WHERE song_id IS NOT NULL)
  ON {NORMALIZE_NAME("title")} = {NORMALIZE_NAME("song")} AND {NORMALIZE_NAME("artist_name")} = {NORMALIZE_NAME("artist")}
 AND abs(duration - length) < 2
WHERE userid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY match_kind, abs(duration - length), song_id, artist_id) = 1
"""

ADDED_SECONDS_SQL = f"""
SELECT {CALENDAR_COLUMNS} FROM (
    SELECT {START_TIME} AS start_time FROM new_events
    EXCEPT SELECT {START_TIME} FROM staging_events)
WHERE start_time IS NOT NULL
"""

MERGED_EVENTS_SQL = f"""
WITH {_BOTH_DELIVERIES}
SELECT {UTC_DATE} AS event_date,
       count(*) FILTER (WHERE load_no = 1) AS rows_before,
       count(*) FILTER (WHERE load_no = 2) AS delivered,
       count(*) FILTER (WHERE load_no = 3) AS inserted,
       count(*) FILTER (WHERE load_no <> 2) AS rows_after
FROM (FROM both_deliveries UNION ALL SELECT 3, * FROM (FROM new_events EXCEPT FROM staging_events))
GROUP BY ALL
"""

DAILY_TOTALS_SQL = f"""
SELECT *, play_date IN (SELECT {UTC_DATE} FROM new_events WHERE page = 'NextSong') AS refreshed
FROM (SELECT {UTC_DATE} AS play_date, level, count(*) AS plays, {TOTAL_SECONDS} AS total_seconds,
             {LISTENER_COUNT} AS listeners
      FROM (FROM staging_events UNION FROM new_events) WHERE page = 'NextSong' GROUP BY ALL)
"""

_EVENT_FITS, _RECORD_FITS = (
    " AND ".join(
        f"coalesce(strlen({column}), 0) <= 200" for column in spec.text_columns
    )
    for spec in STAGING_TABLES
)
_AFTER_DELIVERY = f"""added_events AS (
    FROM new_events WHERE {_EVENT_FITS} EXCEPT FROM staging_events),
all_events AS (FROM staging_events UNION ALL FROM added_events),
all_records AS (
    FROM staging_songs UNION ALL (
        SELECT * EXCLUDE (received_at) FROM new_songs WHERE {_RECORD_FITS}
        EXCEPT FROM staging_songs))"""

DELIVERY_GROWTH_SQL = f"""
WITH before AS (WITH {STAR_CTES} {TABLE_COUNTS_SQL}),
{_AFTER_DELIVERY},
rebuilt AS (
    WITH staging_events AS (FROM all_events), staging_songs AS (FROM all_records), {STAR_CTES}
    {TABLE_COUNTS_SQL}),
added_plays AS (
    FROM added_events p LEFT JOIN all_records r ON {MATCH_CONDITION}
    WHERE page = 'NextSong' AND userid IS NOT NULL)
SELECT *, rows_before + inserted AS rows_after FROM (
    SELECT table_name, b.row_count AS rows_before,
           CASE table_name WHEN 'songplays' THEN (SELECT count(*) FROM added_plays)
                           ELSE r.row_count - b.row_count END AS inserted
    FROM before b JOIN rebuilt r USING (table_name))
"""

SONGPLAYS_AFTER_CYCLE_SQL = f"""
WITH {PLAYS_CTE}, {_AFTER_DELIVERY},
unmatched AS (FROM plays p ANTI JOIN staging_songs r ON {MATCH_CONDITION})
FROM (
    SELECT {FACT_COLUMNS}, 'kept' AS origin FROM plays p JOIN staging_songs r ON {MATCH_CONDITION}
    UNION ALL
    SELECT {FACT_COLUMNS}, if(song_id IS NULL, 'kept', 'repaired')
    FROM unmatched p
    LEFT JOIN (FROM new_songs WHERE song_id IS NOT NULL AND {_RECORD_FITS}) r ON {MATCH_CONDITION}
    QUALIFY row_number() OVER (
        PARTITION BY play_no ORDER BY abs(duration - length), received_at DESC, song_id, artist_id
    ) = 1
    UNION ALL
    SELECT {FACT_COLUMNS}, 'delivered'
    FROM added_events p LEFT JOIN all_records r ON {MATCH_CONDITION} WHERE page = 'NextSong')
WHERE user_id IS NOT NULL
"""

ERASED_ROWS_SQL = f"""
WITH leaving AS (
    SELECT DISTINCT userid FROM staging_events WHERE page = 'Unsubscribe' AND userid <> ''),
remaining AS (FROM staging_events ANTI JOIN leaving USING (userid)),
erased AS (FROM staging_events SEMI JOIN leaving USING (userid)),
before AS (WITH {STAR_CTES} {TABLE_COUNTS_SQL}),
rebuilt AS (WITH staging_events AS (FROM remaining), {STAR_CTES} {TABLE_COUNTS_SQL})
SELECT table_name, b.row_count AS rows_before, b.row_count - r.row_count AS erased_rows,
       (SELECT count(DISTINCT userid) FROM erased
        WHERE table_name IN ('staging_events', 'users')
           OR table_name = 'songplays' AND page = 'NextSong') AS erased_users,
       r.row_count AS rows_after
FROM before b JOIN rebuilt r USING (table_name)
"""

ANSWERS_WITHOUT_FANOUT_SQL = build_ranked_answers_sql(
    f"""songplays AS ({BEST_MATCH_SONGPLAYS_SQL}),
    users AS (SELECT DISTINCT userid AS user_id FROM staging_events WHERE userid <> ''),
    songs AS (
        FROM staging_songs
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY {_SONG_PRECEDENCE_ORDER}) = 1),
    artists AS ({RESOLVED_ARTISTS_SQL}),
    seconds AS (SELECT DISTINCT {CALENDAR_COLUMNS} FROM songplays)"""
)
