"""Bulk loads of raw JSON into the two staging tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, regexp_extract, struct, when

from playmart.config import Settings
from playmart.operators.constraints import VIOLATIONS, explode_first_violation
from playmart.session import delete_spill_files, spill
from playmart.sources import json_records, raw
from playmart.sources.json_records import JsonPath, drop_blank_bodies
from playmart.sources.table import Locator, Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec

log = logging.getLogger(__name__)

LOAD_REJECTS = TableSpec(
    "load_rejects",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "object_no": "int",
        "reason": "string",
        "column_name": "string",
        "raw_text": "string",
    },
    key=("source", "file_path", "line_no", "object_no"),
)

FOLDER_LOADS = TableSpec(
    "folder_loads",
    {
        "folder": "string",
        "line_count": "bigint",
        "bad_lines": "bigint",
        "status": "string",
        "rows_loaded": "bigint",
        "bad_file": "string",
        "bad_line_no": "bigint",
    },
)


def load_event_json_paths(
    spark: SparkSession, settings: Settings
) -> dict[str, JsonPath]:
    """Load the configured JSON paths. There must be exactly one path per event column."""
    settings.require("log_paths")
    path_list = raw.read_path_list(spark, settings.log_paths)
    return json_records.paths_by_position(STAGING_EVENTS, path_list)


def checked_logs(spark: SparkSession, settings: Settings) -> DataFrame:
    """Parse the logs using the configured JSON paths and return events with their violations."""
    settings.require("log_data")
    return _validate_lines(raw.read_log_lines(spark, settings.log_data), settings)


def _validate_lines(lines_df: DataFrame, settings: Settings) -> DataFrame:
    json_paths = load_event_json_paths(lines_df.sparkSession, settings)
    return json_records.parse_and_validate_bodies(
        raw.repartition_packed_source(lines_df, settings.log_data),
        STAGING_EVENTS,
        json_paths,
    )


def get_line_locator(settings: Settings) -> Locator | None:
    """Return a callback that adds line numbers to rejected rows, or None for packed sources.

    Packed sources already include line numbers. Text files are not numbered during a load because
    an input split may start mid-file. Only files with rejected lines are re-read for numbering,
    so valid logs still need just one pass.
    """
    return (
        None
        if raw.is_packed(settings.log_data)
        else partial(_add_line_numbers, settings=settings)
    )


def _add_line_numbers(refused: DataFrame, settings: Settings) -> DataFrame:
    reject_counts_by_file = dict(refused.groupBy("file_path").count().collect())
    lines_df = raw.read_traceable_lines(
        refused.sparkSession, settings.log_data, list(reject_counts_by_file)
    )
    details = struct(*refused.drop("file_path", "line_no").columns)
    rejected_record = when(isnotnull(VIOLATIONS), details).alias("record")
    locations_df = spill(
        _validate_lines(lines_df, settings).select(
            "file_path", "line_no", rejected_record
        )
    )
    numbered_df = raw.with_line_numbers(
        locations_df.where("record IS NOT NULL"), among=locations_df
    )
    rejects_df = spill(numbered_df.select("file_path", "line_no", "record.*"))
    delete_spill_files(locations_df)
    if rejects_df.count() == sum(reject_counts_by_file.values()):
        return rejects_df
    log.warning("logs changed during the load, so their refused lines get no numbers")
    delete_spill_files(rejects_df)
    return refused


def checked_songs(spark: SparkSession, settings: Settings) -> DataFrame:
    """Parse the song files by JSON key name and return song records with their violations."""
    settings.require("song_data")
    files_df = raw.repartition_packed_source(
        raw.read_song_files(spark, settings.song_data), settings.song_data
    )
    json_paths = json_records.paths_by_name(STAGING_SONGS)
    return json_records.parse_and_validate_bodies(files_df, STAGING_SONGS, json_paths)


def load_event_logs(
    spark: SparkSession, settings: Settings, strict: bool = False
) -> Table:
    """Append the logs to the event staging table in one commit and quarantine rejects."""
    events_df = drop_blank_bodies(checked_logs(spark, settings))
    table = Warehouse(spark, settings.warehouse).create(STAGING_EVENTS)
    table.append(events_df, strict, locate=get_line_locator(settings))
    return table


def load_song_files(
    spark: SparkSession, settings: Settings, strict: bool = False
) -> Table:
    """Append the song files to the song staging table in one commit and quarantine rejects."""
    song_records_df = drop_blank_bodies(checked_songs(spark, settings))
    return Warehouse(spark, settings.warehouse).store(
        STAGING_SONGS, song_records_df, strict
    )


def load_log_folders(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load each log folder atomically: an invalid line fails only its own folder.

    Writes and returns a report with one row per folder. Failed folders report their first invalid
    line, and all their invalid records are quarantined. Regardless of the number of folders, the
    logs are parsed once and all valid folders are written in a single commit.
    """
    settings.require("log_data")
    warehouse = Warehouse(spark, settings.warehouse)
    lines_df = raw.read_traceable_lines(spark, settings.log_data)
    folder = regexp_extract("file_path", "(?s)^(.*)/", 1)
    parsed_df = spill(_validate_lines(lines_df, settings).withColumn("folder", folder))
    valid_df = parsed_df.where(f"{VIOLATIONS} IS NULL").withColumn(
        "line_no", expr("bigint(NULL)")
    )
    invalid_df = raw.with_line_numbers(
        parsed_df.where(f"{VIOLATIONS} IS NOT NULL"), among=parsed_df
    )

    report_df = spill(_summarise_folder_validation(valid_df.unionByName(invalid_df)))
    accepted_df = drop_blank_bodies(valid_df).join(
        report_df.where("status = 'failed'"), "folder", "left_anti"
    )
    warehouse.store(STAGING_EVENTS, accepted_df.unionByName(invalid_df).drop("folder"))
    warehouse.store(FOLDER_LOADS, report_df)
    delete_spill_files(parsed_df)
    return report_df


def _summarise_folder_validation(parsed_df: DataFrame) -> DataFrame:
    # Group by invalid line so that each counts once, even if it contains several invalid objects.
    bad_line = expr(
        f"if({VIOLATIONS} IS NULL, NULL, struct(file_path, line_no)) AS bad_line"
    )
    return (
        parsed_df.groupBy("folder", bad_line)
        .agg(
            json_records.count_bodies().alias("lines"),
            expr("count(object_no) AS objects"),
        )
        .groupBy("folder")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("count(bad_line) AS bad_lines"),
            expr("if(count(bad_line) = 0, 'ok', 'failed') AS status"),
            expr("if(count(bad_line) = 0, sum(objects), 0) AS rows_loaded"),
            expr("min(bad_line).file_path AS bad_file"),
            expr("min(bad_line).line_no AS bad_line_no"),
        )
    )


def report_rejects(spark: SparkSession, settings: Settings) -> Table:
    """Dry-run both loads and write each rejected record's source location, reason and raw text."""
    settings.require("log_data", "song_data")
    parsed_df = _validate_lines(
        raw.read_traceable_lines(spark, settings.log_data), settings
    )
    locations_df = spill(
        parsed_df.select(*json_records.SOURCE_LOCATION_COLUMNS, VIOLATIONS, "raw_text")
    )
    log_rejects_df = raw.with_line_numbers(
        _select_rejects("log_lines", locations_df), among=locations_df
    )
    song_rejects_df = _select_rejects("song_files", checked_songs(spark, settings))
    table = Warehouse(spark, settings.warehouse).create(LOAD_REJECTS)
    table.replace(log_rejects_df.unionByName(song_rejects_df))
    delete_spill_files(locations_df)
    return table


def _select_rejects(source: str, parsed_df: DataFrame) -> DataFrame:
    source_col = lit(source).alias("source")
    return parsed_df.select(
        source_col,
        *json_records.SOURCE_LOCATION_COLUMNS,
        explode_first_violation(),
        "raw_text",
    )
