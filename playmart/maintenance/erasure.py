"""Erase user data from a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from playmart.jobs.counts import count_table_rows
from playmart.operators.frames import literal_frame
from playmart.plans import star
from playmart.session import run_concurrently, delete_spill_files, spill
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import STAGING_EVENTS, TIME

_USER_COLUMNS = ("user_id", "userid")
_REPORT_DDL = (
    "table_name string, rows_before bigint, erased_rows bigint, erased_users bigint, "
    "rows_after bigint, left_to_delete array<string>"
)


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Delete the users in a single-column DataFrame from every table, including quarantine.

    Each table is updated in a single commit that rewrites only the affected folders. Time dimension
    rows that no event references any more are also deleted. Unknown and duplicate ids are allowed,
    and null and empty ids are ignored. Rerunning resumes an interrupted run or is a no-op.

    Superseded files still contain the erased rows. Those written by this run are deleted. The rest
    are listed in ``left_to_delete``, and the erasure is incomplete until their owner removes them.
    """
    ids_to_erase = spill(user_ids.toDF("user_id").where("user_id <> ''").distinct())
    tables = warehouse.tables()
    specs = [table.spec for table in tables]
    counts_before = count_table_rows(warehouse, specs)
    user_counts = run_concurrently(
        warehouse.spark, lambda table: _erase_from(table, ids_to_erase), tables
    )

    time_table = warehouse.table(TIME.name)
    event_times = star.time(warehouse.read(STAGING_EVENTS))
    unused_times = spill(
        time_table.read()
        .select("start_time")
        .join(event_times, "start_time", "left_anti")
    )
    time_table.delete(unused_times)
    delete_spill_files(ids_to_erase, unused_times)
    warehouse.free_own_folders()

    report = [
        {
            "table_name": name,
            "rows_before": counts_before[name],
            "erased_rows": counts_before[name] - count,
            "erased_users": erased_users,
            "rows_after": count,
            "left_to_delete": warehouse.unused_folders(name),
        }
        for (name, count), erased_users in zip(
            count_table_rows(warehouse, specs).items(), user_counts
        )
    ]
    return literal_frame(warehouse.spark, report, _REPORT_DDL)


def _erase_from(table: Table, user_ids: DataFrame) -> int:
    """Delete the given users' rows and return how many users had rows outside quarantine."""
    for column in table.spec.columns.keys() & _USER_COLUMNS:
        matched_rows = table.read().join(user_ids.toDF(column), column, "left_semi")
        user_count = matched_rows.select(count_distinct(column)).first()[0]
        table.delete(user_ids.toDF(column))
        return user_count
    return 0
