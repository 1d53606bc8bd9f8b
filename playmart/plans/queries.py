"""Standard queries and row count reconciliation over the staging tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import questions, reconcile
from playmart.sources import inputs


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played titles."""
    return questions.top_songs(_load_staged_star(spark, data_dir))


def top_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most listening time."""
    return questions.top_usage_hours(_load_staged_star(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artist names with the most listening time."""
    return questions.top_artists(_load_staged_star(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the most listening records."""
    return questions.top_users(_load_staged_star(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's row count against the staging tables."""
    return reconcile.reconcile_counts(*inputs.read_staging(spark, data_dir))


def _load_staged_star(spark: SparkSession, data_dir: str) -> questions.StagedStar:
    return questions.StagedStar(*inputs.read_staging(spark, data_dir))
