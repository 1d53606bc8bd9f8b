"""Warehouse storage maintenance: small-file compaction and cleanup of unreferenced files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.frames import count_rows, literal_frame
from playmart.operators.sieves import distinct_rows
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse
from playmart.tables import WAREHOUSE_TABLES

WAREHOUSE_TABLE_NAMES = tuple(spec.name for spec in WAREHOUSE_TABLES)

_COMPACTED_DDL = (
    "table_name string, row_count bigint, distinct_rows bigint, files_before bigint, "
    "files_after bigint"
)
_RECLAIMED_DDL = "table_name string, bytes_freed bigint, left_to_delete array<string>"


def compact_tables(
    warehouse: Warehouse, names: Sequence[str] = WAREHOUSE_TABLE_NAMES
) -> DataFrame:
    """Compact each table to the file layout of a single load, with one commit per table.

    The data is unchanged. Returns a report of file, row and distinct row counts. The distinct
    count ignores surrogate keys.
    """

    def compact_table(name: str) -> dict:
        table = warehouse.table(name)
        files_before = len(table.files())
        table.compact()
        df = table.read().drop(table.spec.identity or "")
        row_count, distinct_count = count_rows([df, distinct_rows(df)])
        return {
            "table_name": name,
            "row_count": row_count,
            "distinct_rows": distinct_count,
            "files_before": files_before,
            "files_after": len(table.files()),
        }

    reports = run_concurrently(warehouse.spark, compact_table, names)
    return literal_frame(warehouse.spark, reports, _COMPACTED_DDL)


def reclaim_storage(warehouse: Warehouse) -> DataFrame:
    """Delete the files of dropped, replaced and failed loads, leaving in-progress loads intact.

    This library only deletes files written by the current run. Unreferenced directories from
    earlier runs are listed in ``left_to_delete`` for the warehouse owner to remove. Safe to rerun.
    """
    names = [entry.split("/")[0] for entry in warehouse.folder.glob("*/commits")]
    reports = [
        {
            "table_name": name,
            "bytes_freed": warehouse.free_own_folders(name),
            "left_to_delete": warehouse.unused_folders(name),
        }
        for name in names
    ]
    return literal_frame(warehouse.spark, reports, _RECLAIMED_DDL)


def count_physical_rows(warehouse: Warehouse, name: str) -> int:
    """Count the rows in all of a table's files, referenced or not, excluding quarantined rows."""
    pattern = f"{name}/data/*/*/rejected=false"
    if not warehouse.folder.glob(pattern):
        return 0
    reader = warehouse.spark.read.option("recursiveFileLookup", True)
    return reader.parquet(f"{warehouse.folder.location}/{pattern}").count()
