"""DuckDB reference SQL for the data quality reports, used in tests to verify the Spark results."""

from playmart.maintenance.sql import NORMALIZE_NAME
from playmart.plans.sql import (
    LISTENER_COUNT,
    MATCH_CONDITION,
    PLAYS_CTE,
    STAR_CTES,
    UTC_DATE,
)
from playmart.plans.star import ARTIST_COLUMNS, SONG_COLUMNS, USER_COLUMNS
from playmart.sources.inputs import NEW_EVENTS, NEW_SONGS
from playmart.tables import STAGING_TABLES

FOLDER_INVENTORY_SQL = """
WITH files AS (
    SELECT 'log_lines' AS source, file_path, sum(strlen(body) + 1) AS bytes
    FROM log_lines GROUP BY ALL
    UNION ALL SELECT 'song_files', file_path, strlen(body) FROM song_files),
pieces AS (SELECT *, left(file_path, unnest(range(length(file_path) + 1))) AS folder FROM files)
SELECT source, folder, count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes,
       max(bytes)::BIGINT AS largest_bytes, count(*) FILTER (WHERE bytes = 0) AS empty_files
FROM pieces WHERE folder = '' OR folder LIKE '%/' GROUP BY ALL
"""

STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               count(*) FILTER (WHERE {column}::VARCHAR = '') AS empty_count,
               min({size})::BIGINT AS min_value, max({size})::BIGINT AS max_value
        FROM {spec.name}"""
    for spec in STAGING_TABLES
    for column in spec.columns
    for size in [f"strlen({column})" if column in spec.text_columns else column]
)

_RULES = {
    spec.name: [
        (column, "too_long", f"strlen({column}) > 200") for column in spec.text_columns
    ]
    + [(column, "not_null", f"{column} IS NULL") for column in required]
    for spec, required in [
        (NEW_EVENTS, ["ts", "userid"]),
        (NEW_SONGS, ["song_id", "artist_id"]),
    ]
}

RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) FILTER (WHERE {violation}) AS violations,
               count(*) FILTER (WHERE ({any_violation}) IS NOT TRUE) AS rows_passed,
               count(*) FILTER (WHERE {any_violation}) AS rows_rejected
        FROM {table}"""
    for table, rules in _RULES.items()
    for any_violation in [" OR ".join(violation for _, _, violation in rules)]
    for column, rule, violation in rules
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count,
               concat_ws(',', {diff_exprs}) AS differing
        FROM (SELECT DISTINCT {key}, {", ".join(attributes)} FROM {source})
        WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for name, source, (key, *attributes) in [
        ("users", "staging_events", USER_COLUMNS),
        ("songs", "staging_songs", SONG_COLUMNS),
        ("artists", "staging_songs", ARTIST_COLUMNS),
    ]
    for diff_exprs in [
        ", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in attributes)
    ]
)

ORPHAN_KEYS_SQL = f"""
WITH facts AS (
    SELECT userid, ts, song_id, artist_id
    FROM new_events p
    LEFT JOIN (FROM staging_songs UNION ALL BY NAME FROM new_songs) r ON {MATCH_CONDITION}
    WHERE page = 'NextSong')
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, count(*) AS fact_rows, count(*) - count(item) AS null_keys,
               count(item) FILTER (WHERE known IS NULL) AS orphan_rows,
               count(DISTINCT item) FILTER (WHERE known IS NULL) AS orphan_keys
        FROM (SELECT {key} AS item FROM facts)
        LEFT JOIN (SELECT DISTINCT {key} AS known FROM {source}) ON item = known"""
    for name, key, source in [
        ("users", "userid", "staging_events"),
        ("time", "ts // 1000", "staging_events"),
        ("songs", "song_id", "staging_songs"),
        ("artists", "artist_id", "staging_songs"),
    ]
)

FANOUT_INFLATION_SQL = f"""
WITH {STAR_CTES},
joined AS (
    SELECT 'title' AS kind, title AS label, play_no FROM songplays JOIN songs USING (song_id)
    UNION ALL SELECT 'user', user_id, play_no FROM songplays JOIN users USING (user_id))
SELECT kind, label, count(*) AS reported_plays, count(DISTINCT play_no) AS true_plays
FROM joined GROUP BY ALL HAVING reported_plays > true_plays
"""

MATCH_RATE_BY_DAY_SQL = f"""
WITH {PLAYS_CTE},
judged AS (
    SELECT {UTC_DATE} AS play_date, song IS NULL OR artist IS NULL OR length IS NULL AS has_gaps,
           (SELECT count(*) FROM staging_songs r WHERE {MATCH_CONDITION}) AS found,
           EXISTS (FROM staging_songs WHERE title = song AND artist_name = artist) AS listed
    FROM plays p)
SELECT play_date, count(*) AS plays,
       count(*) FILTER (WHERE has_gaps) AS incomplete,
       count(*) FILTER (WHERE found = 1) AS matched_once,
       count(*) FILTER (WHERE found > 1) AS matched_many,
       count(*) FILTER (WHERE NOT has_gaps AND found = 0 AND listed) AS wrong_length,
       count(*) FILTER (WHERE NOT has_gaps AND NOT listed) AS unknown_track,
       count(*) FILTER (WHERE found > 0) / count(*) AS match_rate
FROM judged GROUP BY ALL
"""

UNMATCHED_TRACKS_SQL = f"""
WITH {PLAYS_CTE},
tracks AS (
    SELECT artist, song, count(*) AS plays, {LISTENER_COUNT} AS listeners
    FROM plays p ANTI JOIN staging_songs r ON {MATCH_CONDITION}
    WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (FROM staging_songs WHERE title = song AND artist_name = artist) THEN 'length'
    WHEN EXISTS (FROM staging_songs WHERE {NORMALIZE_NAME("title")} = {NORMALIZE_NAME("song")}
                                      AND {NORMALIZE_NAME("artist_name")} = {NORMALIZE_NAME("artist")}) THEN 'spelling'
    WHEN EXISTS (FROM staging_songs WHERE {NORMALIZE_NAME("artist_name")} = {NORMALIZE_NAME("artist")})
        THEN 'song_missing'
    ELSE 'artist_missing' END AS cause
FROM tracks
"""

CONFUSABLE_SONGS_SQL = f"""
WITH {PLAYS_CTE},
matched AS (SELECT DISTINCT play_no, song_id FROM plays p JOIN staging_songs r ON {MATCH_CONDITION}),
counted AS (SELECT *, count(*) OVER (PARTITION BY song_id) AS plays FROM matched)
SELECT a.song_id AS song_id_a, b.song_id AS song_id_b, count(*) AS shared_plays,
       a.plays AS plays_a, b.plays AS plays_b
FROM counted a JOIN counted b ON a.play_no = b.play_no AND a.song_id < b.song_id GROUP BY ALL
"""

MATCH_TOLERANCE_SWEEP_SQL = f"WITH {PLAYS_CTE}" + " UNION ALL ".join(
    f"""SELECT {tolerance} AS tolerance_seconds, count(*) AS plays,
               count(*) FILTER (WHERE found > 0) AS matched_plays,
               count(*) FILTER (WHERE found > 1) AS ambiguous_plays,
               coalesce(sum(greatest(found, 1)), 0)::BIGINT AS fact_rows
        FROM (SELECT count(title) AS found
              FROM plays LEFT JOIN staging_songs
                ON title = song AND artist_name = artist AND abs(duration - length) < {tolerance}
              WHERE userid IS NOT NULL GROUP BY play_no)"""
    for tolerance in (1, 2, 3, 5, 10)
)

STAR_AUDIT_SQL = f"""
WITH {STAR_CTES}
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 'unique' AS rule,
       count(*) AS checked_rows, 0::BIGINT AS violations
FROM songplays
UNION ALL SELECT 'users', 'user_id', 'unique', count(*), count(*) - count(DISTINCT user_id)
FROM users
UNION ALL SELECT 'songs', 'song_id', 'unique', count(*), count(*) - count(DISTINCT song_id)
FROM songs
UNION ALL SELECT 'artists', 'artist_id', 'unique', count(*), count(*) - count(DISTINCT artist_id)
FROM artists
UNION ALL SELECT 'time', 'start_time', 'unique', count(*), count(*) - count(DISTINCT start_time)
FROM seconds
""" + "".join(
    f""" UNION ALL SELECT '{table}', '{key}', 'resolves', count(*),
                count({key}) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {dimension}))
         FROM {table}"""
    for table, key, dimension in [
        ("songplays", "user_id", "users"),
        ("songplays", "song_id", "songs"),
        ("songplays", "artist_id", "artists"),
        ("songplays", "start_time", "seconds"),
        ("songs", "artist_id", "artists"),
    ]
)
