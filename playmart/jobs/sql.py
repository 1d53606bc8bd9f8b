"""Reference SQL (DuckDB) that the tests use to verify the output of the warehouse jobs."""

from playmart.plans.sql import (
    MATCH_CONDITION,
    TABLE_COUNTS_SQL,
    SONGPLAYS_SQL,
    STAR_CTES,
)

SONGPLAYS_FOR_PERIOD_SQL = f"""
{SONGPLAYS_SQL} WHERE start_time >= '2021-03-08' AND start_time < '2021-03-15'
"""

SONGPLAYS_IN_SEQUENCE_SQL = f"""
SELECT row_number() OVER (
           ORDER BY start_time, user_id, level NULLS FIRST, song_id NULLS FIRST,
                    artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
                    user_agent NULLS FIRST) AS songplay_id, *
FROM ({SONGPLAYS_SQL})
"""

USAGE_BY_GENDER_LEVEL_SQL = f"""
WITH {STAR_CTES}
SELECT gender, level, count(*) AS plays, count(song_id) AS matched_plays,
       count(DISTINCT user_id) AS user_count
FROM songplays JOIN users USING (user_id, level) GROUP BY ALL
"""

ARTIST_DISCOGRAPHY_SQL = f"""
WITH {STAR_CTES},
longest AS (SELECT artist_id, song_id, max(duration) AS duration FROM songs GROUP BY ALL)
SELECT artist_id,
       (SELECT min(artist_name) FROM staging_songs WHERE artist_id = s.artist_id) AS name,
       count(DISTINCT song_id) AS song_count,
       (SELECT sum(duration)::BIGINT FROM longest WHERE artist_id = s.artist_id) AS total_duration,
       min(year) FILTER (WHERE year > 0) AS first_year,
       max(year) FILTER (WHERE year > 0) AS last_year
FROM songs s WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

RESUMED_BUILD_SQL = f"""
WITH {STAR_CTES}
SELECT 'songplays' AS table_name, 1 AS finished_in, count(*) AS row_count FROM songplays
UNION ALL SELECT 'users', 1, count(*) FROM users
UNION ALL SELECT 'songs', 2, count(*) FROM songs
UNION ALL SELECT 'artists', 2, count(*) FROM artists
UNION ALL SELECT 'time', 2, count(*) FROM seconds
"""

COUNTS_AFTER_TWO_RUNS_SQL = f"""
WITH {STAR_CTES},
once AS ({TABLE_COUNTS_SQL})
SELECT 1 AS run_no, table_name, row_count FROM once
UNION ALL SELECT 2, table_name, 2 * row_count FROM once WHERE table_name <> 'songplays'
UNION ALL SELECT 2, 'songplays', count(*) + (SELECT count(*) FROM songplays)
FROM (FROM plays UNION ALL FROM plays) p
LEFT JOIN (FROM staging_songs UNION ALL FROM staging_songs) r ON {MATCH_CONDITION}
WHERE userid IS NOT NULL
"""
