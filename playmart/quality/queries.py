"""Entry points for running the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.etl import append_star_tables
from playmart.operators.frames import union_all
from playmart.quality import audit, keys, matches, sources, staged
from playmart.session import run_concurrently
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAGING_TABLES, TableSpec


def source_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and sizes for every folder in the two JSON sources."""
    return sources.folder_inventory(spark, inputs.scratch_settings(spark, data_dir))


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys that loads ignore and expected keys that are missing from records."""
    return sources.key_drift_report(spark, inputs.scratch_settings(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values and ranges for every staging column."""
    return union_all(
        map(staged.profile, inputs.read_staging(spark, data_dir), STAGING_TABLES)
    )


def enforce_constraints(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enforce not-null and byte-limit constraints on the incoming batch and count violations."""
    warehouse = Warehouse.scratch(spark)

    def validate_table(spec: TableSpec) -> DataFrame:
        df = inputs.read(spark, data_dir, spec)
        return staged.enforce_constraints(warehouse, spec, df, strict)

    return union_all(
        run_concurrently(spark, validate_table, [inputs.NEW_EVENTS, inputs.NEW_SONGS])
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dimension keys and the columns in which their rows differ."""
    return keys.duplicate_key_report(*inputs.read_staging(spark, data_dir))


def audit_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and count duplicate keys and foreign key violations."""
    warehouse = Warehouse.scratch(spark)
    append_star_tables(warehouse, *inputs.read_staging(spark, data_dir))
    return audit.audit_star(warehouse)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys in incoming plays that are missing from the current dimensions."""
    new_batch = inputs.new_events(spark, data_dir), inputs.new_records(spark, data_dir)
    return keys.orphan_key_report(*inputs.read_staging(spark, data_dir), *new_batch)


def fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much join fan-out in the star schema inflates play counts per title and user."""
    return keys.fanout_inflation(*inputs.read_staging(spark, data_dir))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily play-to-song match rate, with unmatched plays broken down by cause."""
    return matches.match_rate_by_day(*inputs.read_staging(spark, data_dir))


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracks whose plays match no song record, with the likely cause."""
    return matches.unmatched_tracks(*inputs.read_staging(spark, data_dir))


def confusable_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of song IDs that match the same plays."""
    return matches.confusable_songs(*inputs.read_staging(spark, data_dir))


def match_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched plays against duplicated fact rows for five length tolerances."""
    return matches.match_tolerance_sweep(*inputs.read_staging(spark, data_dir))
