"""A file-based catalog of the tables under one warehouse folder."""

import re
from collections.abc import Iterable
from contextlib import ExitStack
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from playmart.session import run_concurrently, new_scratch_location
from playmart.sources.commits import Commit, CommitLog
from playmart.sources.files import Folder
from playmart.sources.table import Table
from playmart.tables import TableSpec


class Warehouse:
    """Creates, finds and drops the tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_location(spark))

    def find(self, name: str) -> Table | None:
        """Return the table as of its latest commit, or None if it does not exist."""
        log = CommitLog(self.folder, name)
        state = log.latest()
        return Table(self.spark, self.folder, log, state) if state else None

    def table(self, name: str) -> Table:
        """Like ``find``, but raise ``LookupError`` if the table does not exist."""
        table = self.find(name)
        if table is None:
            raise LookupError(f"there is no table {name} in {self.folder.location}")
        return table

    def tables(self) -> list[Table]:
        """List all tables, ordered by name."""
        names = (entry.split("/")[0] for entry in self.folder.glob("*/commits"))
        return [table for table in map(self.find, names) if table]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, which must already exist."""
        return self.table(spec.name).read()

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table if it does not exist. An existing table is returned unchanged."""
        log = CommitLog(self.folder, spec.name)
        state = log.latest()
        if state is None:
            state = Commit(spec, created_in=log.version + 1)
            log.publish(state)
        return Table(self.spark, self.folder, log, state)

    def store(self, spec: TableSpec, df: DataFrame, strict: bool = False) -> Table:
        """Append rows to a table, creating it if it does not exist."""
        table = self.create(spec)
        table.append(df, strict)
        return table

    def store_all(self, loads: Iterable[tuple[TableSpec, DataFrame]]) -> list[Table]:
        """Append to several tables concurrently, each in its own commit."""
        return run_concurrently(self.spark, lambda load: self.store(*load), loads)

    def drop(self, name: str) -> None:
        """Drop a table, if it exists, along with its quarantine and progress markers."""
        log = CommitLog(self.folder, name)
        if log.latest():
            log.publish(None)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with each table registered as a temp view for the duration of the call."""
        with ExitStack() as stack:
            for table in self.tables():
                table.read().createTempView(table.spec.name)
                stack.callback(self.spark.catalog.dropTempView, table.spec.name)
            return self.spark.sql(statement)

    def unused_folders(self, table_pattern: str = "*") -> list[str]:
        """List orphaned folders left by replaced, dropped and failed loads.

        Loads that may still commit are excluded. A killed job counts as one until its table's next
        commit. A reader that started before the last commit may still be reading these folders.
        """
        names = (
            entry.split("/")[0]
            for entry in self.folder.glob(f"{table_pattern}/commits")
        )
        unused = (
            f"{name}/data/{folder}" for name in names for folder in self._unused(name)
        )
        return [f"{self.folder.location}/{folder}" for folder in unused]

    def free_own_folders(self, table_pattern: str = "*") -> int:
        """Delete the ``unused_folders`` written by this run and return the bytes freed."""
        freed_bytes = 0
        for location in self.unused_folders(table_pattern):
            relative_path = location.removeprefix(f"{self.folder.location}/")
            size = self.folder.size(relative_path)
            freed_bytes += size if self.folder.remove_own(relative_path) else 0
        return freed_bytes

    def _unused(self, name: str) -> list[str]:
        """List the topmost unreferenced folders of writes whose target version already exists."""
        log = CommitLog(self.folder, name)
        referenced = (
            {*state.accepted, *state.rejected} if (state := log.latest()) else set()
        )
        in_use = referenced | {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }
        pattern = "load_no=*/write=*/{rejected=*,_temporary}"
        unused = []
        while matches := self.folder.glob(f"{name}/data/{pattern}"):
            for folder in (entry.split("/", 2)[2] for entry in matches):
                is_topmost = (
                    folder.count("/") == 2 or folder.rpartition("/")[0] in in_use
                )
                if (
                    is_topmost
                    and folder not in in_use
                    and _target_version(folder) <= log.version
                ):
                    unused.append(folder)
            pattern += "/*=*"
        return unused


def _target_version(folder: str) -> int:
    match = re.search(r"/write=(\d+)-", folder)
    return int(match[1]) if match else 0
