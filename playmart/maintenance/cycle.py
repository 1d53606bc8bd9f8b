"""The recurring warehouse cycle: incremental load, backfill, audit and reporting."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from playmart.config import Settings
from playmart.jobs.analysis import run_analysis
from playmart.maintenance.facts import backfill_song_ids
from playmart.maintenance.incremental import apply_delivery
from playmart.operators import constraints
from playmart.quality.audit import audit_star
from playmart.session import run_concurrently, materialize
from playmart.sources.warehouse import Warehouse
from playmart.tables import SONGPLAYS, STAGING_SONGS


class CycleReports(NamedTuple):
    """Per-table row count changes, audit findings and results of the standard analysis queries."""

    growth: DataFrame
    audit: DataFrame
    answers: DataFrame


def run_delivery_cycle(
    spark: SparkSession,
    settings: Settings,
    delivery_name: str,
    events: DataFrame,
    records: DataFrame,
) -> CycleReports:
    """Apply a delivery, backfill song ids from its records, then audit and analyse the star schema.

    Rerunning with the same ``delivery_name`` resumes an interrupted cycle and is otherwise a no-op.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    growth = apply_delivery(warehouse, delivery_name, events, records)
    backfill_song_ids(warehouse, filter_valid_records(records), delivery_name)
    reports = audit_star(warehouse), run_analysis(spark, settings)
    return CycleReports(growth, *run_concurrently(spark, materialize, reports))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that pass staging validation, to avoid orphaned song ids in plays."""
    return records.where(
        constraints.evaluate_rules(constraints.get_table_rules(STAGING_SONGS)).isNull()
    )


def read_songplays_with_origin(warehouse: Warehouse, delivery_name: str) -> DataFrame:
    """Read all fact rows with an ``origin``: delivered or repaired by this delivery, else kept."""
    change_type = expr("if(match_state = 'repaired', 'repaired', 'delivered')")
    origin = when(col("delivery") == delivery_name, change_type).otherwise("kept")
    plays = warehouse.table(SONGPLAYS.name).read(with_hidden=True)
    return plays.select(*SONGPLAYS.columns, origin.alias("origin"))
