"""Drop and recreate the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Settings
from playmart.jobs.counts import count_table_rows
from playmart.operators.frames import literal_frame
from playmart.sources.warehouse import Warehouse
from playmart.tables import WAREHOUSE_TABLES

_REPORT_DDL = (
    "table_name string, column_name string, ordinal int, data_type string, required boolean, "
    "rows_before bigint, rows_after bigint"
)


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create any of the seven warehouse tables that do not exist."""
    for spec in WAREHOUSE_TABLES:
        warehouse.create(spec)


def reset_warehouse(spark: SparkSession, settings: Settings) -> DataFrame:
    """Drop and recreate the seven tables, leaving others untouched. Any error aborts the job.

    Returns one row per column of the recreated schemas, with the table's row count before
    the reset (null if it did not exist) and after.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    existing_specs = [spec for spec in WAREHOUSE_TABLES if warehouse.find(spec.name)]
    counts_before = count_table_rows(warehouse, existing_specs)
    for spec in WAREHOUSE_TABLES:
        warehouse.drop(spec.name)
    create_missing_tables(warehouse)
    counts_after = count_table_rows(warehouse)

    report_rows = [
        {
            "table_name": spec.name,
            "column_name": column,
            "ordinal": ordinal,
            "data_type": data_type,
            "required": column in spec.required,
            "rows_before": counts_before.get(spec.name),
            "rows_after": counts_after[spec.name],
        }
        for spec in (warehouse.table(name).spec for name in counts_after)
        for ordinal, (column, data_type) in enumerate(spec.columns.items(), start=1)
    ]
    return literal_frame(spark, report_rows, _REPORT_DDL)
