"""Append-only streams for raw event logs, deduplicated events and songplays."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from playmart.config import Settings
from playmart.jobs.staging import load_event_json_paths, get_line_locator
from playmart.maintenance.deliveries import insert_unseen_events
from playmart.maintenance.dimensions import extend_time
from playmart.operators.constraints import VIOLATIONS
from playmart.plans import star
from playmart.session import cached
from playmart.sources import json_records, raw
from playmart.sources.commits import ProgressMarker
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.streaming import runner
from playmart.tables import SONGPLAYS, STAGING_EVENTS, TableSpec

DISTINCT_EVENTS = replace(STAGING_EVENTS, name="distinct_events")

# One row per micro-batch and log file.
LOADED_LOG_FILES = TableSpec(
    "loaded_log_files",
    {
        "file_path": "string",
        "line_count": "bigint",
        "malformed_lines": "bigint",
        "faulty_objects": "bigint",
        "rows_loaded": "bigint",
    },
)


def load_event_logs(
    spark: SparkSession, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Stream JSON logs into the event staging table, using the same rules as the bulk load."""
    settings.require("log_data")
    json_paths = load_event_json_paths(spark, settings)
    location = settings.log_data
    warehouse = Warehouse(spark, settings.warehouse)
    line_locator = get_line_locator(settings)
    if raw.is_packed(location):
        stream_df = runner.read_parquet(spark, location, raw.BODIES_DDL)
    else:
        copies_location = warehouse.create(STAGING_EVENTS).progress_location(
            "hidden-logs"
        )
        stream_df = raw.as_bodies(runner.read_text(spark, location, copies_location))

    def write_batch(table: Table, batch_df: DataFrame, marker: ProgressMarker) -> None:
        lines_df = raw.repartition_packed_source(batch_df, location)
        with cached(
            json_records.parse_and_validate_bodies(lines_df, table.spec, json_paths)
        ) as parsed_df:
            stats_table = runner.open_companion_table(
                warehouse, LOADED_LOG_FILES, marker
            )
            stats_table.append(_aggregate_file_stats(parsed_df), mark=marker)
            table.append(
                json_records.drop_blank_bodies(parsed_df),
                mark=marker,
                locate=line_locator,
            )

    return runner.start_table_stream(
        warehouse, STAGING_EVENTS, stream_df, write_batch, "logs", every
    )


def read_loaded_log_files(warehouse: Warehouse) -> DataFrame:
    """Return cumulative load statistics for each log file."""
    _, *count_columns = LOADED_LOG_FILES.columns
    stats_df = warehouse.create(LOADED_LOG_FILES).read()
    return stats_df.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _aggregate_file_stats(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_path").agg(
        json_records.count_bodies().alias("line_count"),
        expr("count_if(object_no = 0) AS malformed_lines"),
        expr(f"count_if(object_no > 0 AND {VIOLATIONS} IS NOT NULL) AS faulty_objects"),
        expr(f"count_if(object_no > 0 AND {VIOLATIONS} IS NULL) AS rows_loaded"),
    )


def dedup_events(
    warehouse: Warehouse,
    events: DataFrame,
    feed: str = "main",
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each event, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep every event in the state store indefinitely. Instead, each batch
    is deduplicated against the target table, reading only the days present in the batch. All feeds
    share that table, so duplicates are also removed across feeds.
    """
    return runner.start_table_stream(
        warehouse, DISTINCT_EVENTS, events, insert_unseen_events, feed, every
    )


def append_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Match incoming plays to song records and append them to the fact table.

    The time dimension is updated first, so every stored play has a matching dimension row.
    """

    def write_batch(table: Table, batch_df: DataFrame, marker: ProgressMarker) -> None:
        extend_time(warehouse, batch_df)
        table.append(star.repairable_songplays(batch_df, records), mark=marker)

    return runner.start_table_stream(
        warehouse, SONGPLAYS, star.select_plays(events), write_batch, every=every
    )
