"""Full ETL job: stage both JSON sources, load the star schema and report row counts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Settings
from playmart.jobs import staging
from playmart.jobs.counts import count_table_rows
from playmart.jobs.reset import create_missing_tables
from playmart.operators.frames import literal_frame
from playmart.plans.star import build_star_table
from playmart.session import run_concurrently
from playmart.sources.json_records import drop_blank_bodies
from playmart.sources.table import ConstraintViolation, Locator
from playmart.sources.warehouse import Warehouse
from playmart.tables import (
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TableSpec,
)

log = logging.getLogger(__name__)

_REPORT_DDL = (
    "ordinal int, table_name string, status string, row_count bigint, rejected_rows bigint, "
    "error string"
)


@dataclass(frozen=True)
class StepResult:
    """The result of loading one table."""

    table_name: str
    status: str
    rejected_rows: int = 0
    error: str | None = None


def run_etl(spark: SparkSession, settings: Settings, strict: bool = False) -> DataFrame:
    """Append to all seven tables in separate commits and return a per-table load report.

    Invalid rows are quarantined; with ``strict``, any invalid row fails its table's load. A table
    that fails for any reason is left unchanged while the other loads continue. The job is not
    idempotent: the star schema is built from all staged rows, so rerunning without a reset appends
    everything again.
    """
    settings.require("log_data", "song_data", "log_paths")
    warehouse = Warehouse(spark, settings.warehouse)
    create_missing_tables(warehouse)
    readers = {
        STAGING_EVENTS.name: staging.checked_logs,
        STAGING_SONGS.name: staging.checked_songs,
    }

    def read_source(spec: TableSpec) -> DataFrame:
        return drop_blank_bodies(readers[spec.name](spark, settings))

    locators = {STAGING_EVENTS.name: staging.get_line_locator(settings)}
    staging_results = _load_tables(
        warehouse, STAGING_TABLES, read_source, strict, locators.get
    )
    return build_load_report(
        warehouse, staging_results + load_star_from_staging(warehouse, strict)
    )


def read_staging_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the staged events and song records from the warehouse."""
    return warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)


def load_star_from_staging(
    warehouse: Warehouse, strict: bool = False
) -> list[StepResult]:
    """Append to the fact table and the four dimensions from the stored staging tables."""
    events, song_records = read_staging_tables(warehouse)
    return _load_tables(
        warehouse,
        STAR_TABLES,
        lambda spec: build_star_table(spec, events, song_records),
        strict,
    )


def append_star_tables(
    warehouse: Warehouse,
    events: DataFrame,
    song_records: DataFrame,
    specs: Sequence[TableSpec] = STAR_TABLES,
) -> None:
    """Append to star schema tables from externally staged events and songs. Errors propagate."""
    warehouse.store_all(
        [(spec, build_star_table(spec, events, song_records)) for spec in specs]
    )


def build_load_report(
    warehouse: Warehouse, step_results: Sequence[StepResult]
) -> DataFrame:
    """Report step results with current row counts. Unlike step errors, errors here fail the job."""
    row_counts = count_table_rows(warehouse)
    log.info("stored rows: %s", row_counts)
    rows = [
        {
            "ordinal": ordinal,
            "row_count": row_counts[result.table_name],
            **asdict(result),
        }
        for ordinal, result in enumerate(step_results, start=1)
    ]
    return literal_frame(warehouse.spark, rows, _REPORT_DDL)


def _load_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    build_df: Callable[[TableSpec], DataFrame],
    strict: bool,
    get_locator: Callable[[str], Locator | None] = lambda name: None,
) -> list[StepResult]:
    def load_table(spec: TableSpec) -> StepResult:
        try:
            table = warehouse.table(spec.name)
            load = table.append(build_df(spec), strict, locate=get_locator(spec.name))
        except Exception as error:
            log.error("%s keeps its earlier content: %s", spec.name, error)
            rejected_count = (
                error.bad_rows if isinstance(error, ConstraintViolation) else 0
            )
            return StepResult(spec.name, "failed", rejected_count, str(error))
        return StepResult(
            spec.name, "ok", table.quarantine(load).count() if load.rejected else 0
        )

    return run_concurrently(warehouse.spark, load_table, specs)
