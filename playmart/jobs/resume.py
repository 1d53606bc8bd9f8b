"""A star schema build that can resume after an interruption at any point."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from playmart.jobs.counts import count_table_rows
from playmart.operators.frames import literal_frame
from playmart.plans.star import build_star_table
from playmart.sources.commits import ProgressMarker
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAR_TABLES, TableSpec

# A null table name marks the start of an attempt. The ledger survives a reset, so ``created_in``
# holds the table's creation version to distinguish it from a recreated table of the same name.
BUILD_LEDGER = TableSpec(
    "build_ledger",
    {"run_id": "string", "attempt": "int", "table_name": "string", "created_in": "int"},
    required=("run_id", "attempt"),
)

_REPORT_DDL = "table_name string, finished_in int, row_count bigint"


def run_build_steps(
    warehouse: Warehouse, run_id: str, events_df: DataFrame, song_records_df: DataFrame
) -> Iterator[str]:
    """Run one build attempt, yielding each table's name between its write and its ledger entry.

    Tables already in the ledger for this run are skipped unless they have since been dropped.
    Writes are idempotent even without a ledger entry, because the run's progress marker is
    committed atomically with the rows.
    """
    ledger = warehouse.create(BUILD_LEDGER)
    attempts_by_table = _get_attempts_by_table(warehouse, run_id)
    pending_specs = [spec for spec in STAR_TABLES if spec.name not in attempts_by_table]
    if not pending_specs:
        return
    attempt = max(attempts_by_table.values(), default=0) + 1

    def append_ledger_entry(table_name: str | None) -> None:
        entry = {"run_id": run_id, "attempt": attempt, "table_name": table_name}
        entry["created_in"] = _get_creation_version(warehouse, table_name)
        ledger.append(literal_frame(warehouse.spark, [entry], BUILD_LEDGER.ddl))

    append_ledger_entry(None)
    for spec in pending_specs:
        table_df = build_star_table(spec, events_df, song_records_df)
        warehouse.create(spec).append(table_df, mark=ProgressMarker(f"build {run_id}"))
        yield spec.name
        append_ledger_entry(spec.name)


def finish_build(
    warehouse: Warehouse, run_id: str, events_df: DataFrame, song_records_df: DataFrame
) -> DataFrame:
    """Start or resume a run; report each table's row count and the attempt that completed it."""
    for _ in run_build_steps(warehouse, run_id, events_df, song_records_df):
        pass
    attempts_by_table = _get_attempts_by_table(warehouse, run_id)
    report_rows = [
        {"table_name": name, "finished_in": attempts_by_table[name], "row_count": count}
        for name, count in count_table_rows(warehouse, STAR_TABLES).items()
    ]
    return literal_frame(warehouse.spark, report_rows, _REPORT_DDL)


def _get_attempts_by_table(warehouse: Warehouse, run_id: str) -> dict[str | None, int]:
    ledger_df = warehouse.read(BUILD_LEDGER)
    run_entries_df = ledger_df.where(ledger_df.run_id == run_id)
    latest_attempts = (
        run_entries_df.groupBy("table_name", "created_in").max("attempt").collect()
    )
    return {
        name: attempt
        for name, version, attempt in latest_attempts
        if version == _get_creation_version(warehouse, name)
    }


def _get_creation_version(warehouse: Warehouse, table_name: str | None) -> int:
    """Return a table's creation version. ``None`` (an attempt start) uses the first star table."""
    spec = next(spec for spec in STAR_TABLES if table_name in (spec.name, None))
    return warehouse.create(spec).created_in
