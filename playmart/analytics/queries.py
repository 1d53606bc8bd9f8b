"""Entry points that run the listening reports on a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    artists,
    charts,
    funnel,
    listeners,
    sessions,
    sketches,
    statements,
    usage,
)
from playmart.maintenance.dimensions import get_latest_users
from playmart.session import (
    run_concurrently,
    new_scratch_location,
    get_shuffle_partitions,
)
from playmart.sources import inputs
from playmart.sources.buckets import save_bucketed
from playmart.sources.warehouse import Warehouse


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count played and unplayed catalogue songs by release decade."""
    return charts.compute_catalog_coverage(*inputs.read_staging(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per week, with their rank in the previous week."""
    return charts.build_weekly_song_chart(*inputs.read_staging(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per listener location."""
    return charts.rank_artists_by_location(*inputs.read_staging(spark, data_dir))


def usage_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage for each of the 168 hours of the week."""
    return usage.aggregate_usage_by_weekday_hour(inputs.events(spark, data_dir))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listening time and listeners by day, week, month, year and overall."""
    return usage.build_usage_rollup(inputs.events(spark, data_dir))


def usage_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and error rates by device."""
    return usage.aggregate_usage_by_device(inputs.events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return usage.compute_peak_concurrent_plays(inputs.events(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play totals, active days, longest streak, top artist and paid share."""
    return listeners.build_listening_profiles(inputs.events(spark, data_dir))


def monthly_user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly totals and cumulative plays, joining tables bucketed by user."""
    events = inputs.events(spark, data_dir)
    num_buckets = get_shuffle_partitions(spark)

    def bucket_by_user(df: DataFrame) -> DataFrame:
        table_name = f"playmart_{uuid.uuid4().hex}"
        bucketed = save_bucketed(
            df, table_name, new_scratch_location(spark), "user_id", num_buckets
        )
        # Dropping an external table only frees its name; the DataFrame keeps its files and bucketing.
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed

    tables = [statements.compute_monthly_user_totals(events), get_latest_users(events)]
    return statements.build_monthly_statements(
        *run_concurrently(spark, bucket_by_user, tables)
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users."""
    return listeners.count_active_users(inputs.events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    return listeners.compute_cohort_retention(inputs.events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upgrade funnel: free play, plans page view, subscription, paid play."""
    return funnel.compute_funnel(inputs.events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, play and artist counts, and entry and exit pages."""
    return sessions.summarise_sessions(inputs.events(spark, data_dir))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate of each track."""
    return sessions.compute_track_skip_rates(inputs.events(spark, data_dir))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return sessions.rank_next_tracks(inputs.events(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by session co-occurrence."""
    return artists.find_related_artists(inputs.events(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are linked by shared names."""
    return artists.group_artist_ids_by_name(inputs.records(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions."""
    return artists.compute_artist_pagerank(inputs.events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per week."""
    return sketches.estimate_session_quantiles(inputs.events(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.1% of all plays, using fixed memory."""
    return sketches.find_frequent_tracks(inputs.events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners from stored daily sketches."""
    daily_sketches = sketches.build_artist_day_sketches(inputs.events(spark, data_dir))
    sketch_table = Warehouse.scratch(spark).store(
        sketches.ARTIST_DAY_SKETCHES, daily_sketches
    )
    return sketches.estimate_artist_listeners(sketch_table.read())
