"""Test that every query expressible in SQL returns the same rows and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from playmart.analytics import queries as analytics
from playmart.analytics import sql as analytics_sql
from playmart.jobs import queries as jobs
from playmart.jobs import sql as jobs_sql
from playmart.maintenance import queries as maintenance
from playmart.maintenance import sql as maintenance_sql
from playmart.plans import queries as plans
from playmart.plans import sql as plans_sql
from playmart.quality import queries as quality
from playmart.quality import sql as quality_sql
from playmart.streaming import queries as streaming
from playmart.streaming import sql as streaming_sql
from tests.support.compare import assert_same_table, run_sql

SQL_BY_QUERY = {
    plans.top_songs: plans_sql.TOP_SONGS_SQL,
    plans.top_usage_hours: plans_sql.TOP_USAGE_HOURS_SQL,
    plans.top_artists: plans_sql.TOP_ARTISTS_SQL,
    plans.top_users: plans_sql.TOP_USERS_SQL,
    plans.reconcile_counts: plans_sql.RECONCILE_COUNTS_SQL,
    jobs.resume_etl_after_stop: jobs_sql.RESUMED_BUILD_SQL,
    jobs.rerun_without_reset: jobs_sql.COUNTS_AFTER_TWO_RUNS_SQL,
    jobs.run_analysis: plans_sql.ALL_ANSWERS_SQL,
    jobs.build_users: plans_sql.USERS_SQL,
    jobs.build_songs: plans_sql.SONGS_SQL,
    jobs.build_artists: plans_sql.ARTISTS_SQL,
    jobs.build_time: plans_sql.TIME_SQL,
    jobs.songplays_in_sequence: jobs_sql.SONGPLAYS_IN_SEQUENCE_SQL,
    jobs.songplays_for_period: jobs_sql.SONGPLAYS_FOR_PERIOD_SQL,
    jobs.usage_by_gender_level: jobs_sql.USAGE_BY_GENDER_LEVEL_SQL,
    jobs.artist_discography: jobs_sql.ARTIST_DISCOGRAPHY_SQL,
    maintenance.upsert_users: maintenance_sql.CURRENT_USERS_SQL,
    maintenance.upsert_songs: maintenance_sql.CURRENT_SONGS_SQL,
    maintenance.resolve_artists: maintenance_sql.RESOLVED_ARTISTS_SQL,
    maintenance.user_level_history: maintenance_sql.LEVEL_HISTORY_SQL,
    maintenance.backfill_song_ids: maintenance_sql.REPAIRED_PLAYS_SQL,
    maintenance.songplays_best_match: maintenance_sql.BEST_MATCH_SONGPLAYS_SQL,
    maintenance.extend_time_dimension: maintenance_sql.ADDED_SECONDS_SQL,
    maintenance.merge_new_events: maintenance_sql.MERGED_EVENTS_SQL,
    maintenance.refresh_daily_totals: maintenance_sql.DAILY_TOTALS_SQL,
    maintenance.apply_delivery: maintenance_sql.DELIVERY_GROWTH_SQL,
    maintenance.erase_users: maintenance_sql.ERASED_ROWS_SQL,
    maintenance.answers_without_fanout: maintenance_sql.ANSWERS_WITHOUT_FANOUT_SQL,
    quality.source_folder_inventory: quality_sql.FOLDER_INVENTORY_SQL,
    quality.staging_profile: quality_sql.STAGING_PROFILE_SQL,
    quality.enforce_constraints: quality_sql.RULE_VIOLATIONS_SQL,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS_SQL,
    quality.audit_star: quality_sql.STAR_AUDIT_SQL,
    quality.orphan_key_report: quality_sql.ORPHAN_KEYS_SQL,
    quality.fanout_inflation: quality_sql.FANOUT_INFLATION_SQL,
    quality.match_rate_by_day: quality_sql.MATCH_RATE_BY_DAY_SQL,
    quality.unmatched_tracks: quality_sql.UNMATCHED_TRACKS_SQL,
    quality.confusable_songs: quality_sql.CONFUSABLE_SONGS_SQL,
    quality.match_tolerance_sweep: quality_sql.MATCH_TOLERANCE_SWEEP_SQL,
    analytics.catalog_coverage: analytics_sql.CATALOG_COVERAGE_SQL,
    analytics.weekly_song_chart: analytics_sql.WEEKLY_SONG_CHART_SQL,
    analytics.top_artists_by_location: analytics_sql.TOP_ARTISTS_BY_LOCATION_SQL,
    analytics.usage_by_weekday_hour: analytics_sql.USAGE_BY_WEEKDAY_HOUR_SQL,
    analytics.usage_rollup: analytics_sql.USAGE_ROLLUP_SQL,
    analytics.usage_by_device: analytics_sql.USAGE_BY_DEVICE_SQL,
    analytics.peak_concurrent_plays: analytics_sql.PEAK_CONCURRENT_PLAYS_SQL,
    analytics.user_listening_profile: analytics_sql.USER_LISTENING_PROFILE_SQL,
    analytics.monthly_user_statements: analytics_sql.MONTHLY_USER_STATEMENTS_SQL,
    analytics.active_users: analytics_sql.ACTIVE_USERS_SQL,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION_SQL,
    analytics.upgrade_funnel: analytics_sql.UPGRADE_FUNNEL_SQL,
    analytics.session_summary: analytics_sql.SESSION_SUMMARY_SQL,
    analytics.track_skip_rates: analytics_sql.TRACK_SKIP_RATES_SQL,
    analytics.next_track_transitions: analytics_sql.NEXT_TRACK_TRANSITIONS_SQL,
    analytics.related_artists: analytics_sql.RELATED_ARTISTS_SQL,
    analytics.artist_identity_groups: analytics_sql.ARTIST_IDENTITY_GROUPS_SQL,
    streaming.stream_songplays: plans_sql.SONGPLAYS_SQL,
    streaming.stream_dedup_events: streaming_sql.DISTINCT_EVENTS_SQL,
    streaming.stream_hourly_usage: streaming_sql.HOURLY_USAGE_SQL,
    streaming.stream_top_songs: streaming_sql.DAILY_CHART_SQL,
    streaming.stream_current_users: streaming_sql.USER_ACTIVITY_SQL,
    streaming.stream_listening_sessions: streaming_sql.LISTENING_SESSIONS_SQL,
}

SKEW_HANDLING_QUERIES = [
    analytics.session_summary,
    analytics.track_skip_rates,
    analytics.next_track_transitions,
    analytics.related_artists,
    maintenance.user_level_history,
]
CASES = [
    *product(["awkward_dir", "small_dir", "empty_dir"], SQL_BY_QUERY),
    *product(["crowded_dir"], SKEW_HANDLING_QUERIES),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Cases run concurrently, as one alone leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "query"), CASES)
def test_query_matches_reference_sql(request, results, folder, query):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(folder))
    assert_same_table(results[query, folder].result(), expected)
