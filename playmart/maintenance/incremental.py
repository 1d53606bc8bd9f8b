"""Idempotent incremental load of a delivery into all seven warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from playmart.jobs.counts import count_table_rows
from playmart.maintenance.deliveries import find_new_events
from playmart.maintenance.dimensions import find_missing_time_rows
from playmart.operators import constraints
from playmart.operators.constraints import VIOLATIONS
from playmart.operators.frames import literal_frame
from playmart.operators.merge import build_key_filter, find_new_rows
from playmart.plans.star import build_star_table
from playmart.session import run_concurrently, delete_spill_files, spill
from playmart.sources.commits import ProgressMarker
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import (
    SONGPLAYS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    TableSpec,
)

_REPORT_DDL = (
    "table_name string, rows_before bigint, inserted bigint, rows_after bigint"
)


def apply_delivery(
    warehouse: Warehouse, delivery_name: str, events: DataFrame, records: DataFrame
) -> DataFrame:
    """Stage a delivery's new events and records, and load them incrementally into the star schema.

    Rows that violate a staging constraint, such as the byte limit, are quarantined and not loaded
    downstream. New plays are matched against both existing and new records. Dimensions receive only
    their missing rows. Only stored rows with the delivery's days and keys are compared.
    Returns the row count changes for each table.

    To resume an interrupted job, rerun it with the same ``delivery_name``. Staging is written last,
    so the same rows are detected as new, and tables that already have the marker are skipped.
    """
    counts_before = count_table_rows(warehouse)
    marker = ProgressMarker(f"delivery {delivery_name}")
    staged_events, staged_records = (
        warehouse.table(spec.name) for spec in STAGING_TABLES
    )
    new_rows = {
        staged_events: find_new_events(staged_events, events),
        staged_records: _find_new_rows(
            staged_records, records.select(*STAGING_SONGS.columns), "song_id"
        ),
    }
    validated_dfs = run_concurrently(
        warehouse.spark, lambda table: _validate_rows(table, new_rows[table]), new_rows
    )
    new_events, new_records = (
        df.where(isnull(VIOLATIONS)).drop(VIOLATIONS) for df in validated_dfs
    )

    def load_star_table(spec: TableSpec) -> None:
        table = warehouse.table(spec.name)
        if spec is SONGPLAYS:
            track_keys = new_events.selectExpr(
                "song AS title", "artist AS artist_name"
            ).distinct()
            existing_records = staged_records.read(
                narrow=build_key_filter(track_keys, track_keys.columns)
            )
            df = build_star_table(
                spec, new_events, existing_records.unionByName(new_records)
            )
            df = df.withColumn("delivery", lit(delivery_name))
        elif spec is TIME:
            df = find_missing_time_rows(table, new_events)
        else:
            df = _find_new_rows(
                table, build_star_table(spec, new_events, new_records), *spec.key
            )
        table.append(df, mark=marker)

    run_concurrently(warehouse.spark, load_star_table, STAR_TABLES)
    for table, df in reversed(list(zip(new_rows, validated_dfs))):
        table.append(df, mark=marker)
    delete_spill_files(*validated_dfs)

    growth = [
        {
            "table_name": table,
            "rows_before": counts_before[table],
            "inserted": count - counts_before[table],
            "rows_after": count,
        }
        for table, count in count_table_rows(warehouse).items()
    ]
    return literal_frame(warehouse.spark, growth, _REPORT_DDL)


def _find_new_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    return find_new_rows(df, table.read(narrow=build_key_filter(df, [key])))


def _validate_rows(table: Table, df: DataFrame) -> DataFrame:
    return spill(
        constraints.with_violations(df, constraints.get_table_rules(table.spec))
    )
