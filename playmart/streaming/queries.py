"""Queries that run a stream to completion over a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.streaming import loads, runner, summaries
from playmart.tables import SONGPLAYS, STAGING_EVENTS, TableSpec


def stream_load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON logs into the event staging table and return per-file load statistics."""
    settings = inputs.scratch_settings(spark, data_dir)
    loads.load_event_logs(spark, settings).awaitTermination()
    return loads.read_loaded_log_files(Warehouse(spark, settings.warehouse))


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table incrementally from the event stream."""
    warehouse = Warehouse.scratch(spark)
    records = inputs.records(spark, data_dir)
    loads.append_songplays(
        warehouse, _read_event_stream(spark, data_dir), records
    ).awaitTermination()
    return _read_without_storage_columns(warehouse, SONGPLAYS)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across two deliveries, stopping the stream between them."""
    warehouse = Warehouse.scratch(spark)
    for source_spec in (STAGING_EVENTS, inputs.NEW_EVENTS):
        events = _read_event_stream(spark, data_dir, source_spec)
        loads.dedup_events(warehouse, events, feed=source_spec.name).awaitTermination()
    return _read_without_storage_columns(warehouse, loads.DISTINCT_EVENTS)


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts and listening time per hour and level."""
    warehouse = Warehouse.scratch(spark)
    summaries.hourly_usage(
        warehouse, _read_event_stream(spark, data_dir)
    ).awaitTermination()
    return _read_without_storage_columns(warehouse, summaries.HOURLY_USAGE)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played titles for each day."""
    warehouse = Warehouse.scratch(spark)
    records = inputs.records(spark, data_dir)
    summaries.daily_chart(
        warehouse, _read_event_stream(spark, data_dir), records
    ).awaitTermination()
    return _read_without_storage_columns(warehouse, summaries.DAILY_CHART)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest level and location, with their activity metrics."""
    warehouse = Warehouse.scratch(spark)
    summaries.user_activity(
        warehouse, _read_event_stream(spark, data_dir)
    ).awaitTermination()
    return _read_without_storage_columns(warehouse, summaries.USER_ACTIVITY)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, split on inactivity gaps longer than 30 minutes."""
    warehouse = Warehouse.scratch(spark)
    summaries.listening_sessions(
        warehouse, _read_event_stream(spark, data_dir)
    ).awaitTermination()
    return _read_without_storage_columns(warehouse, summaries.LISTENING_SESSIONS)


def _read_event_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec = STAGING_EVENTS
) -> DataFrame:
    return runner.read_parquet(spark, inputs.location(data_dir, spec.name), spec.ddl)


def _read_without_storage_columns(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a table without its identity and partition columns."""
    return (
        warehouse.table(spec.name)
        .read()
        .drop(*filter(None, [spec.identity, spec.partition_by]))
    )
