"""Table row counts, reported at the end of every job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.frames import count_rows, literal_frame
from playmart.sources.warehouse import Warehouse
from playmart.tables import WAREHOUSE_TABLES, TableSpec


def count_table_rows(
    warehouse: Warehouse, specs: Sequence[TableSpec] = WAREHOUSE_TABLES
) -> dict[str, int]:
    """Return row counts keyed by table name. Raises if a table is missing."""
    tables = [warehouse.table(spec.name) for spec in specs]
    non_empty_dfs = {
        table.spec.name: table.read() for table in tables if not table.is_empty
    }
    row_counts = dict(zip(non_empty_dfs, count_rows(list(non_empty_dfs.values()))))
    return {spec.name: row_counts.get(spec.name, 0) for spec in specs}


def build_row_count_report(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the seven tables in load order."""
    rows = [
        {"table_name": name, "row_count": n}
        for name, n in count_table_rows(warehouse).items()
    ]
    return literal_frame(warehouse.spark, rows, "table_name string, row_count bigint")
