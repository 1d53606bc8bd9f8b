"""Unoptimized reference implementation of the star schema and its queries in DuckDB SQL.

The tests compare the results of the Spark plans against these statements.
"""

EPOCH = "TIMESTAMP '1970-01-01'"
START_TIME = f"""CASE WHEN ts // 1000 >= -9e12 AND ts // 1000 < 9e12
    THEN {EPOCH} + to_seconds(ts // 1000) END"""
INSTANT = f"({EPOCH} + to_microseconds(ts * 1000))"
UTC_DATE = f"{INSTANT}::DATE"
WEEK_START = f"date_trunc('week', {INSTANT})::DATE"
TOTAL_SECONDS = "coalesce(sum(length) FILTER (WHERE length > 0), 0)::BIGINT"
LISTENER_COUNT = "count(DISTINCT nullif(userid, ''))"
MATCH_CONDITION = (
    "r.title = p.song AND r.artist_name = p.artist AND abs(r.duration - p.length) < 2"
)
FACT_COLUMNS = f"""{START_TIME} AS start_time, userid AS user_id, level, song_id, artist_id,
    sessionid AS session_id, location, useragent AS user_agent"""
CALENDAR_COLUMNS = """start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
    weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
    year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday"""

PLAYS_CTE = """plays AS MATERIALIZED (
    SELECT row_number() OVER () AS play_no, * FROM staging_events WHERE page = 'NextSong')"""

STAR_CTES = f"""{PLAYS_CTE},
all_songplays AS (
    SELECT play_no, {FACT_COLUMNS} FROM plays p LEFT JOIN staging_songs r ON {MATCH_CONDITION}),
all_users (user_id, first_name, last_name, gender, level) AS (
    SELECT DISTINCT userid, firstname, lastname, gender, level FROM staging_events),
all_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs),
all_artists (artist_id, name, location, latitude, longitude) AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staging_songs),
all_seconds AS (SELECT DISTINCT ts // 1000, {START_TIME} AS start_time FROM staging_events),
songplays AS (FROM all_songplays WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
users AS (FROM all_users WHERE user_id IS NOT NULL),
songs AS (FROM all_songs WHERE song_id IS NOT NULL),
artists AS (FROM all_artists WHERE artist_id IS NOT NULL),
seconds AS (SELECT {CALENDAR_COLUMNS} FROM all_seconds WHERE start_time IS NOT NULL)
"""

SONGPLAYS_SQL = f"WITH {STAR_CTES} SELECT * EXCLUDE (play_no) FROM songplays"
USERS_SQL = f"WITH {STAR_CTES} SELECT * FROM users"
SONGS_SQL = f"WITH {STAR_CTES} SELECT * FROM songs"
ARTISTS_SQL = f"WITH {STAR_CTES} SELECT * FROM artists"
TIME_SQL = f"WITH {STAR_CTES} SELECT * FROM seconds"

TABLE_COUNTS_SQL = """SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
    UNION ALL SELECT 'songplays', count(*) FROM songplays
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'songs', count(*) FROM songs
    UNION ALL SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'time', count(*) FROM seconds"""

_TOP_FIVE = "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5"

_TOP_SONGS_SELECT = f"SELECT title, count(*) AS count FROM songplays JOIN songs USING (song_id) {_TOP_FIVE}"
_TOP_HOURS_SELECT = f"""SELECT hour, sum(duration)::BIGINT AS total_usage
    FROM songplays JOIN songs USING (song_id) JOIN seconds USING (start_time) {_TOP_FIVE}"""
_TOP_ARTISTS_SELECT = f"""SELECT name, sum(duration)::BIGINT AS total_duration
    FROM songs JOIN artists USING (artist_id) JOIN songplays USING (song_id) {_TOP_FIVE}"""
_TOP_USERS_SELECT = f"SELECT user_id, count(*) AS total FROM songplays JOIN users USING (user_id) {_TOP_FIVE}"

TOP_SONGS_SQL = f"WITH {STAR_CTES} {_TOP_SONGS_SELECT}"
TOP_USAGE_HOURS_SQL = f"WITH {STAR_CTES} {_TOP_HOURS_SELECT}"
TOP_ARTISTS_SQL = f"WITH {STAR_CTES} {_TOP_ARTISTS_SELECT}"
TOP_USERS_SQL = f"WITH {STAR_CTES} {_TOP_USERS_SELECT}"


def build_ranked_answers_sql(star_ctes: str) -> str:
    """Build one query for all four answers, from CTEs named like those in ``STAR_CTES``."""
    return f"WITH {star_ctes} " + " UNION ALL ".join(
        f"""SELECT {number} AS question,
                   row_number() OVER (ORDER BY total DESC NULLS FIRST, item)::INT AS rank,
                   item::VARCHAR AS label, total
            FROM ({subquery}) answer (item, total)"""
        for number, subquery in enumerate(
            [
                _TOP_SONGS_SELECT,
                _TOP_HOURS_SELECT,
                _TOP_ARTISTS_SELECT,
                _TOP_USERS_SELECT,
            ],
            start=1,
        )
    )


ALL_ANSWERS_SQL = build_ranked_answers_sql(STAR_CTES)

RECONCILE_COUNTS_SQL = f"WITH {STAR_CTES}" + " UNION ALL ".join(
    f"""SELECT {ordinal} AS ordinal, '{name}' AS table_name,
               (SELECT count(*) FROM {source}) AS source_rows,
               (SELECT count(*) FROM {built}) AS built_rows,
               (SELECT count(*) FROM {built}) - count(*) AS rejected_rows,
               count(*) AS row_count
        FROM {stored}"""
    for ordinal, name, source, built, stored in [
        (1, "staging_events", "staging_events", "staging_events", "staging_events"),
        (2, "staging_songs", "staging_songs", "staging_songs", "staging_songs"),
        (3, "songplays", "plays", "all_songplays", "songplays"),
        (4, "users", "staging_events", "all_users", "users"),
        (5, "songs", "staging_songs", "all_songs", "songs"),
        (6, "artists", "staging_songs", "all_artists", "artists"),
        (7, "time", "staging_events", "all_seconds", "seconds"),
    ]
)
