"""Entry points for the warehouse jobs. Each run uses a new warehouse in the shared directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import analysis, etl, marts, reset, resume, staging
from playmart.jobs.counts import build_row_count_report
from playmart.operators.frames import union_all
from playmart.operators.keys import with_dense_ids
from playmart.plans import star
from playmart.session import new_scratch_location
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    TableSpec,
)

REPORTING_PERIOD = (datetime(2021, 3, 8), datetime(2021, 3, 15))


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the staging tables, reset the warehouse, and list the recreated columns."""
    settings = inputs.scratch_settings(spark, data_dir)
    _copy_staging(Warehouse(spark, settings.warehouse), data_dir)
    return reset.reset_warehouse(spark, settings)


def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs using the configured JSON paths and return the event staging table."""
    return staging.load_event_logs(
        spark, inputs.scratch_settings(spark, data_dir)
    ).read()


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song files, mapping JSON keys to columns, and return the song staging table."""
    return staging.load_song_files(
        spark, inputs.scratch_settings(spark, data_dir)
    ).read()


def load_logs_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily log folder only if all its lines are valid, and report per-folder status."""
    report_df = staging.load_log_folders(
        spark, inputs.scratch_settings(spark, data_dir)
    )
    return report_df.drop("bad_file", "bad_line_no")


def load_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source location and reason for every JSON record the loads would reject."""
    rejects_table = staging.report_rejects(
        spark, inputs.scratch_settings(spark, data_dir)
    )
    return rejects_table.read().drop("raw_text")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven tables from the JSON sources and count loaded and rejected rows."""
    report_df = etl.run_etl(spark, inputs.scratch_settings(spark, data_dir))
    return report_df.select("ordinal", "table_name", "row_count", "rejected_rows")


def run_etl_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL over prepopulated staging tables; any invalid row fails its table's load."""
    settings = inputs.scratch_settings(spark, data_dir)
    _copy_staging(Warehouse(spark, settings.warehouse), data_dir)
    return etl.run_etl(spark, settings, strict=True).selectExpr(
        "ordinal", "table_name", "status", "rejected_rows AS bad_rows", "row_count"
    )


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build between writing ``songs`` and recording it in the ledger, then resume."""
    location = new_scratch_location(spark)
    staging_dfs = inputs.read_staging(spark, data_dir)
    for table_name in resume.run_build_steps(
        Warehouse(spark, location), "initial", *staging_dfs
    ):
        if table_name == SONGS.name:
            break
    return resume.finish_build(Warehouse(spark, location), "initial", *staging_dfs)


def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and build twice, reporting row counts after each run. Appends do not deduplicate."""
    warehouse = Warehouse.scratch(spark)
    count_dfs = []
    for run_no in (1, 2):
        _copy_staging(warehouse, data_dir)
        etl.append_star_tables(warehouse, *etl.read_staging_tables(warehouse))
        count_dfs.append(
            build_row_count_report(warehouse).selectExpr(f"{run_no} AS run_no", "*")
        )
    return union_all(count_dfs)


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and run the four standard analytical queries against it."""
    settings = inputs.scratch_settings(spark, data_dir)
    etl.append_star_tables(
        Warehouse(spark, settings.warehouse), *inputs.read_staging(spark, data_dir)
    )
    return analysis.run_analysis(spark, settings).drop("wording")


def files_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse, load the raw JSON, and run the four standard analytical queries."""
    _, answers_df = analysis.files_to_answers(
        spark, inputs.scratch_settings(spark, data_dir)
    )
    return answers_df.drop("wording")


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of play events joined to song records."""
    return _write_and_read_back(
        SONGPLAYS, star.repairable_songplays(*inputs.read_staging(spark, data_dir))
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension."""
    return _write_and_read_back(USERS, star.users(inputs.events(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension."""
    return _write_and_read_back(SONGS, star.songs(inputs.records(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension."""
    return _write_and_read_back(ARTISTS, star.artists(inputs.records(spark, data_dir)))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension."""
    return _write_and_read_back(TIME, star.time(inputs.events(spark, data_dir)))


def songplays_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with deterministic surrogate keys 1, 2, 3, ... in time order."""
    songplays_df = star.songplays(*inputs.read_staging(spark, data_dir)).where(
        "user_id IS NOT NULL"
    )
    return with_dense_ids(
        songplays_df, SONGPLAYS.identity, songplays_df.columns
    ).select(*SONGPLAYS.columns)


def songplays_for_period(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = REPORTING_PERIOD,
) -> DataFrame:
    """Write the fact table sorted by time and return the plays in a reporting period."""
    warehouse = _build_warehouse(spark, data_dir, [SONGPLAYS])
    return marts.read_songplays_for_period(warehouse, *period).drop(SONGPLAYS.identity)


def usage_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplays and users tables and aggregate plays by gender and level."""
    return marts.aggregate_usage_by_gender_level(
        _build_warehouse(spark, data_dir, [SONGPLAYS, USERS])
    )


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs and artists tables and summarise each artist's catalogue."""
    warehouse = Warehouse.scratch(spark)
    song_records_df = inputs.records(spark, data_dir)
    warehouse.store_all(
        [(SONGS, star.songs(song_records_df)), (ARTISTS, star.artists(song_records_df))]
    )
    return marts.build_artist_discography(warehouse)


def _copy_staging(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.store_all(
        zip(STAGING_TABLES, inputs.read_staging(warehouse.spark, data_dir))
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    etl.append_star_tables(warehouse, *inputs.read_staging(spark, data_dir), specs)
    return warehouse


def _write_and_read_back(spec: TableSpec, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).store(spec, df).read()
