"""Read inputs from a data directory: one ``NAME.parquet`` per input, or warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Settings
from playmart.operators.frames import literal_frame
from playmart.session import delete_spill_files, new_scratch_location, spill
from playmart.sources import raw
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec

# In incremental batches, the columns used as keys in the star schema must be non-null.
NEW_EVENTS = replace(STAGING_EVENTS, name="new_events", required=("ts", "userid"))
NEW_SONGS = replace(
    STAGING_SONGS,
    name="new_songs",
    columns={**STAGING_SONGS.columns, "received_at": "timestamp_ntz"},
    required=("song_id", "artist_id"),
)


def location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input with its declared schema, without schema inference."""
    if table := Warehouse(spark, str(data_dir)).find(spec.name):
        return table.read()
    return spark.read.schema(spec.ddl).parquet(location(data_dir, spec.name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged activity log, which has one row per request."""
    return read(spark, data_dir, STAGING_EVENTS)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged song records from suppliers."""
    return read(spark, data_dir, STAGING_SONGS)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return events(spark, data_dir), records(spark, data_dir)


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch of events, including late-arriving and redelivered rows."""
    return read(spark, data_dir, NEW_EVENTS)


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch of song records, including inserts and updates."""
    return read(spark, data_dir, NEW_SONGS)


def read_delivery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return new_events(spark, data_dir), new_records(spark, data_dir)


def pack_sources(spark: SparkSession, settings: Settings, data_dir: str) -> None:
    """Pack the raw JSON sources, unchanged, into new Parquet tables in a data directory.

    Listing millions of small files takes longer than parsing them. Packing pays that cost once.
    """
    settings.require("log_data", "song_data", "log_paths")
    lines_df = spill(raw.read_traceable_lines(spark, settings.log_data))
    json_path_rows = [
        {"ordinal": ordinal, "json_path": path}
        for ordinal, path in enumerate(
            raw.read_path_list(spark, settings.log_paths), start=1
        )
    ]
    tables = {
        "log_lines": raw.with_line_numbers(lines_df, among=lines_df),
        "song_files": raw.read_song_files(spark, settings.song_data).drop("line_no"),
        "log_paths": literal_frame(spark, json_path_rows, raw.PATH_LIST_DDL),
    }
    for name, df in tables.items():
        df.hint("rebalance").write.parquet(location(data_dir, name))
    delete_spill_files(lines_df)


def scratch_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Build settings that load a data directory's packed JSON into a new scratch warehouse."""
    return Settings(
        warehouse=new_scratch_location(spark),
        log_data=location(data_dir, "log_lines"),
        song_data=location(data_dir, "song_files"),
        log_paths=location(data_dir, "log_paths"),
    )
