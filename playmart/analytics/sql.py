"""Reference SQL (DuckDB) for the listening reports, used by the tests to verify Spark results."""

from playmart.plans.sql import (
    INSTANT,
    LISTENER_COUNT,
    MATCH_CONDITION,
    PLAYS_CTE,
    TOTAL_SECONDS,
    UTC_DATE,
    WEEK_START,
)

CATALOG_COVERAGE_SQL = f"""
WITH {PLAYS_CTE},
songs AS (
    SELECT (max(year) FILTER (WHERE year > 0) // 10 * 10)::INT AS decade,
           count(DISTINCT play_no) AS plays
    FROM staging_songs r LEFT JOIN plays p ON {MATCH_CONDITION} WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT decade, count(*) AS song_count, count(*) FILTER (WHERE plays > 0) AS played_songs,
       count(*) FILTER (WHERE plays = 0) AS unplayed_songs, sum(plays)::BIGINT AS plays
FROM songs GROUP BY ALL
"""

USAGE_BY_WEEKDAY_HOUR_SQL = f"""
WITH {PLAYS_CTE}
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(play_no) AS plays,
       {TOTAL_SECONDS} AS total_seconds, {LISTENER_COUNT} AS listeners,
       count(play_no) / (SELECT greatest(count(*), 1) FROM plays) AS play_share
FROM range(168) week (slot) LEFT JOIN plays ON slot = dayofweek({INSTANT}) * 24 + hour({INSTANT})
GROUP BY slot
"""

USAGE_ROLLUP_SQL = f"""
WITH {PLAYS_CTE},
periods AS (
    SELECT 'all' AS grain, NULL::DATE AS period_start, * FROM plays
    UNION ALL SELECT 'day', {UTC_DATE}, * FROM plays
    UNION ALL SELECT 'week', {WEEK_START}, * FROM plays
    UNION ALL SELECT 'month', date_trunc('month', {INSTANT})::DATE, * FROM plays
    UNION ALL SELECT 'year', date_trunc('year', {INSTANT})::DATE, * FROM plays)
SELECT grain, period_start, grouping(level) = 1 AS all_levels, level, count(*) AS plays,
       {TOTAL_SECONDS} AS total_seconds, {LISTENER_COUNT} AS listeners
FROM periods GROUP BY grain, period_start, ROLLUP (level)
"""

USAGE_BY_DEVICE_SQL = f"""
WITH opened AS (
    SELECT *, replace(substr(useragent, nullif(strpos(useragent, '('), 0) + 1), ')', ';') AS rest
    FROM staging_events)
SELECT coalesce(nullif(trim(left(rest, nullif(strpos(rest, ';'), 0) - 1), ' '), ''), 'unknown')
           AS device,
       count(*) AS event_count, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE status >= 400) AS errors, errors / event_count AS error_rate,
       {LISTENER_COUNT} AS user_count
FROM opened GROUP BY 1
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH {PLAYS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)::INT AS rank
    FROM (SELECT {WEEK_START} AS week_start, song_id, count(DISTINCT play_no) AS plays
          FROM plays p JOIN staging_songs r ON {MATCH_CONDITION} WHERE song_id IS NOT NULL GROUP BY ALL))
SELECT c.week_start, c.rank, c.song_id,
       (SELECT min(title) FROM staging_songs WHERE song_id = c.song_id) AS title,
       c.plays, b.rank AS previous_rank
FROM ranked c LEFT JOIN ranked b ON b.song_id = c.song_id AND b.week_start = c.week_start - 7
WHERE c.rank <= 10
"""

TOP_ARTISTS_BY_LOCATION_SQL = f"""
WITH {PLAYS_CTE},
counted AS (
    SELECT location, artist_id, count(DISTINCT play_no) AS plays
    FROM plays p JOIN staging_songs r ON {MATCH_CONDITION}
    WHERE location IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL)
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id)::INT AS rank,
       artist_id,
       (SELECT min(artist_name) FROM staging_songs WHERE artist_id = c.artist_id) AS name,
       plays, plays / (SELECT count(*) FROM plays WHERE location = c.location) AS play_share
FROM counted c QUALIFY rank <= 5
"""

_SESSION_EVENTS = """session_events AS (
    SELECT DISTINCT * FROM staging_events WHERE userid <> '' AND sessionid IS NOT NULL)"""

SESSION_SUMMARY_SQL = f"""
WITH {_SESSION_EVENTS}
SELECT userid AS user_id, sessionid AS session_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS event_count, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong' AND length > 0), 0)::BIGINT
           AS total_seconds,
       count(DISTINCT artist) FILTER (WHERE page = 'NextSong') AS artist_count,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM session_events GROUP BY ALL
"""

USER_LISTENING_PROFILE_SQL = f"""
WITH {PLAYS_CTE},
days AS (SELECT DISTINCT userid, {UTC_DATE} AS day FROM plays),
streaks AS (
    SELECT userid, count(*) AS days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY userid ORDER BY day)::INT AS run
          FROM days)
    GROUP BY userid, run),
favourites AS (
    SELECT userid, artist FROM plays WHERE artist IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, artist) = 1)
SELECT userid AS user_id, count(*) AS plays, {TOTAL_SECONDS} AS total_seconds,
       count(DISTINCT {UTC_DATE})::INT AS active_days,
       (SELECT max(days)::INT FROM streaks WHERE userid = p.userid) AS longest_streak,
       count(DISTINCT artist) AS artist_count,
       (SELECT artist FROM favourites WHERE userid = p.userid) AS top_artist,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM plays p WHERE userid <> '' GROUP BY userid
"""

MONTHLY_USER_STATEMENTS_SQL = f"""
WITH {PLAYS_CTE},
latest AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, level
    FROM staging_events WHERE userid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC) = 1),
months AS (
    SELECT userid AS user_id, date_trunc('month', {INSTANT})::DATE AS month, count(*) AS plays,
           {TOTAL_SECONDS} AS total_seconds
    FROM plays GROUP BY ALL)
SELECT *, sum(plays) OVER (PARTITION BY user_id ORDER BY month)::BIGINT AS plays_to_date
FROM latest JOIN months USING (user_id)
"""

ACTIVE_USERS_SQL = f"""
WITH {PLAYS_CTE},
days AS (
    SELECT *, min(day) OVER (PARTITION BY userid) AS first_day
    FROM (SELECT DISTINCT userid, {UTC_DATE} AS day FROM plays WHERE userid <> '')),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM days)
SELECT activity_date,
       count(DISTINCT userid) FILTER (WHERE day = activity_date) AS daily_users,
       count(DISTINCT userid) FILTER (WHERE day >= activity_date - 6) AS users_7d,
       count(DISTINCT userid) AS users_28d,
       count(DISTINCT userid) FILTER (WHERE first_day = activity_date) AS new_users
FROM calendar LEFT JOIN days ON day BETWEEN activity_date - 27 AND activity_date GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH {PLAYS_CTE},
weeks AS (
    SELECT *, min(week) OVER (PARTITION BY userid) AS cohort_week, max(week) OVER () AS last_week
    FROM (SELECT DISTINCT userid, {WEEK_START} AS week FROM plays WHERE userid <> '')),
grid AS (
    SELECT cohort_week, unnest(generate_series((last_week - cohort_week) // 7))::INT AS week_no,
           count(DISTINCT userid) AS cohort_size
    FROM weeks GROUP BY cohort_week, last_week)
SELECT g.*, count(userid) AS retained_users, count(userid) / cohort_size AS retention
FROM grid g LEFT JOIN weeks w
  ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * week_no
GROUP BY 1, 2, 3
"""

UPGRADE_FUNNEL_SQL = """
WITH free_play AS (
    SELECT userid, min(ts) AS began, min(ts) AS reached FROM staging_events
    WHERE userid <> '' AND page = 'NextSong' AND level = 'free' GROUP BY ALL),
plans AS (
    SELECT userid, began, min(ts) AS reached FROM free_play f JOIN staging_events USING (userid)
    WHERE ts >= f.reached AND page = 'Plans' GROUP BY ALL),
subscribe AS (
    SELECT userid, began, min(ts) AS reached FROM plans f JOIN staging_events USING (userid)
    WHERE ts >= f.reached AND page = 'Subscribe' GROUP BY ALL),
paid_play AS (
    SELECT userid, began, min(ts) AS reached FROM subscribe f JOIN staging_events USING (userid)
    WHERE ts >= f.reached AND page = 'NextSong' AND level = 'paid' GROUP BY ALL),
steps (step_no, step_name, user_count, mean_ms) AS (
    SELECT 1, 'free_play', count(*), avg(reached - began) FROM free_play
    UNION ALL SELECT 2, 'plans', count(*), avg(reached - began) FROM plans
    UNION ALL SELECT 3, 'subscribe', count(*), avg(reached - began) FROM subscribe
    UNION ALL SELECT 4, 'paid_play', count(*), avg(reached - began) FROM paid_play)
SELECT step_no, step_name, user_count,
       user_count / nullif(lag(user_count) OVER (ORDER BY step_no), 0) AS conversion,
       mean_ms / 1000 AS mean_seconds
FROM steps
"""

_PLAY_ORDER = """WINDOW w AS (PARTITION BY userid, sessionid
    ORDER BY ts, iteminsession NULLS FIRST, artist NULLS FIRST, song NULLS FIRST,
             length NULLS FIRST)"""

TRACK_SKIP_RATES_SQL = f"""
WITH {_SESSION_EVENTS},
followed AS (
    SELECT artist, song, length, lead(ts) OVER w - ts AS gap
    FROM session_events WHERE page = 'NextSong' {_PLAY_ORDER})
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (WHERE gap < 500 * length) AS skips,
       skips / judged_plays AS skip_rate, avg(least(gap / 1000 / length, 1)) AS mean_heard
FROM followed WHERE gap IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0
GROUP BY artist, song
"""

NEXT_TRACK_TRANSITIONS_SQL = f"""
WITH {_SESSION_EVENTS},
followed AS (
    SELECT artist, song, lead(artist) OVER w AS next_artist, lead(song) OVER w AS next_song
    FROM session_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    {_PLAY_ORDER}),
counted AS (
    SELECT *, count(*) AS transitions FROM followed WHERE next_song IS NOT NULL GROUP BY ALL)
SELECT artist, song,
       row_number() OVER (
           PARTITION BY artist, song
           ORDER BY transitions DESC, next_artist, next_song)::INT AS rank,
       next_artist, next_song, transitions,
       transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM counted QUALIFY rank <= 5
"""

RELATED_ARTISTS_SQL = f"""
WITH {_SESSION_EVENTS},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT userid, sessionid, artist FROM session_events WHERE page = 'NextSong')),
pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (min(a.sessions + b.sessions) - count(*)) AS overlap
    FROM heard a JOIN heard b USING (userid, sessionid) WHERE a.artist <> b.artist GROUP BY ALL)
SELECT artist,
       row_number() OVER (
           PARTITION BY artist ORDER BY shared_sessions DESC, related_artist)::INT AS rank,
       related_artist, shared_sessions, overlap
FROM pairs QUALIFY rank <= 5
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH spans AS (
    SELECT ts, ts + length::BIGINT * 1000 AS end_ts
    FROM (SELECT DISTINCT * FROM staging_events WHERE page = 'NextSong' AND length > 0)),
steps AS (
    SELECT ts, 1 AS step FROM spans
    UNION ALL SELECT end_ts, -1 FROM spans
    UNION ALL
    SELECT unnest(generate_series(min(ts) // 86400000, max(end_ts) // 86400000)) * 86400000, 0
    FROM spans),
totals AS (SELECT ts, sum(sum(step)) OVER (ORDER BY ts) AS playing FROM steps GROUP BY ts)
SELECT {UTC_DATE} AS play_date, playing::BIGINT AS peak_plays, ts AS peak_ts
FROM totals WHERE playing > 0
QUALIFY row_number() OVER (PARTITION BY play_date ORDER BY playing DESC, ts) = 1
"""

ARTIST_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL),
reached (artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reached r JOIN credits a ON a.artist_id = r.other JOIN credits b ON b.name = a.name)
SELECT r.artist_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS name_count
FROM reached r JOIN credits c ON c.artist_id = r.other GROUP BY ALL
"""
