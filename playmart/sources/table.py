"""A Parquet table with atomic commits, following the write-audit-publish pattern."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from playmart.operators import constraints, layout, versions
from playmart.operators.constraints import VIOLATIONS
from playmart.operators.frames import empty_frame
from playmart.operators.keys import generate_unique_ids
from playmart.operators.layout import PERIOD
from playmart.session import run_concurrently, delete_spill_files, clone_session
from playmart.sources.commits import Commit, CommitLog, ProgressMarker
from playmart.sources.files import Folder, generate_run_token
from playmart.tables import to_ddl

# Maximum Parquet size of a table to broadcast. Its in-memory size is roughly ten times larger.
REPLICATE_LIMIT_BYTES = 16 * 2**20
COMPACTED_FILE_BYTES = 128 * 2**20
# Number of rows that one task can sort in memory, assuming a few hundred bytes per row.
SORTED_ROWS_PER_TASK = 1_000_000
# A partition of a versioned table is compacted once this many loads have written to it.
MAX_VERSION_LOADS = 32

# Rejection reasons for a quarantined row and, for JSON input, its source location and raw text.
QUARANTINE_COLUMNS = {
    VIOLATIONS: "string",
    "file_path": "string",
    "line_no": "bigint",
    "object_no": "int",
    "raw_text": "string",
}
_PARTITION_COLUMNS = {
    "load_no": "int",
    "write": "string",
    "rejected": "string",
    PERIOD: "string",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = date | str
# Takes the rejected rows of a load and returns them with their exact source locations.
Locator = Callable[[DataFrame], DataFrame]


class SchemaMismatch(ValueError):
    """The DataFrame's columns and types do not exactly match the table schema."""


class ConstraintViolation(ValueError):
    """A strict load contained invalid rows. They are quarantined, and the table is unchanged."""

    def __init__(self, table: str, bad_rows: int, example: str):
        super().__init__(f"{table}: {bad_rows} bad rows, such as {example}")
        self.bad_rows = bad_rows


@dataclass(frozen=True)
class Load:
    """Folders of accepted and quarantined rows, such as those produced by one write."""

    accepted: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, folders: Sequence[str]) -> "Load":
        return cls(
            *(
                [f for f in folders if _named(f, "rejected") == x]
                for x in ("false", "true")
            )
        )


class Table:
    """A table snapshot as of one commit. Writes fail if another job has committed since."""

    def __init__(
        self, spark: SparkSession, root: Folder, log: CommitLog, state: Commit
    ):
        self.spec = state.spec
        self._spark = spark
        self._root = root
        self._data = f"{state.spec.name}/data"
        self._log = log
        self._state = state

    @property
    def folders(self) -> list[str]:
        """All data and quarantine folders in this snapshot."""
        return self._state.accepted + self._state.rejected

    @property
    def partitions(self) -> list[Partition]:
        """The sorted values of the non-empty partitions."""
        return sorted({self._partition(folder) for folder in self._state.accepted})

    @property
    def is_empty(self) -> bool:
        return not self._state.accepted

    @property
    def created_in(self) -> int:
        """The version that created the table. Distinguishes a recreated table from the old one."""
        return self._state.created_in

    def holds(self, mark: ProgressMarker | None) -> bool:
        """Return whether the write with this progress marker has already been committed."""
        return (
            mark is not None and self._state.marks.get(mark.writer, -1) >= mark.sequence
        )

    def progress_location(self, feed: str) -> str:
        """Return a stream's checkpoint location for this table. Recreating the table resets it."""
        return (
            f"{self._root.location}/{self.spec.name}/streams/{self.created_in}/{feed}"
        )

    def files(self, load: Load | None = None) -> dict[str, int]:
        """Map each data file's path to its size in bytes, for the whole table or the given load."""
        patterns = (
            f"{self._data}/{folder}/*.parquet"
            for folder in (load or self._state).accepted
        )
        return {
            path: size
            for glob in patterns
            for path, size in self._root.files(glob).items()
        }

    def read(
        self,
        load: Load | None = None,
        with_load_no: bool = False,
        with_hidden: bool = False,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the whole table or the given load, optionally including each row's load number.

        ``narrow`` filters rows by key before they are deduplicated to the latest version per key.
        """
        folders = (load or self._state).accepted
        columns = [*self.spec.columns, *(self.spec.hidden if with_hidden else ())]
        if (
            self.spec.versioned
            and len({_named(name, "load_no") for name in folders}) > 1
        ):
            versions_df = narrow(
                self._scan(folders, [*columns, "load_no", versions.DELETED])
            )
            latest_df = versions.get_latest_versions(
                versions_df, [*self.spec.key, *self._partition_columns]
            )
            return latest_df.select(*columns, *["load_no"] * with_load_no)
        return narrow(self._scan(folders, columns + ["load_no"] * with_load_no))

    def read_partitions(
        self, partitions: Collection[Partition], **options
    ) -> DataFrame:
        """Read the given partitions. All others are pruned before file listing."""
        folders = [
            name for name in self._state.accepted if self._partition(name) in partitions
        ]
        return self.read(Load(folders), **options)

    def read_periods(self, days: Iterable[date], **options) -> DataFrame:
        """Read the periods containing the given UTC dates, or all rows if the table has none."""
        if not self.spec.period:
            return self.read(**options)
        periods = {layout.get_period_name(self.spec, day) for day in days}
        folders = [
            name for name in self._state.accepted if _named(name, PERIOD) in periods
        ]
        return self.read(Load(folders), **options)

    def read_between(
        self, start_date: date, end_date: date = date.max, **options
    ) -> DataFrame:
        """Like ``read_periods``, for all dates from ``start_date`` to ``end_date`` inclusive."""
        period_starts = (
            _named(name, PERIOD) for name in self._state.accepted if self.spec.period
        )
        days = [
            day
            for day in map(date.fromisoformat, period_starts)
            if start_date <= day <= end_date
        ]
        return self.read_periods([start_date, *days], **options)

    def read_for_join(self) -> DataFrame:
        """Read the table, with a broadcast hint if it is declared replicated and small enough."""
        if self.spec.replicated:
            size = sum(
                self._root.size(f"{self._data}/{name}") for name in self._state.accepted
            )
            if size <= REPLICATE_LIMIT_BYTES:
                return broadcast(self.read())
        return self.read()

    def quarantine(self, load: Load | None = None) -> DataFrame:
        """Read the quarantined rows of all loads, or of the given load."""
        return self._scan(
            (load or self._state).rejected, self.spec.columns | QUARANTINE_COLUMNS
        )

    def append(
        self,
        df: DataFrame,
        strict: bool = False,
        mark: ProgressMarker | None = None,
        locate: Locator | None = None,
    ) -> Load:
        """Append rows in one commit, unless ``mark`` has already been committed.

        Rows with ``faults`` or a missing required value are quarantined. If ``strict``, any invalid
        row fails the whole load. ``locate`` is called only if there are invalid rows.
        """
        if self.holds(mark):
            return Load()
        with self.appending(df, strict, mark, locate) as load:
            return load

    @contextmanager
    def appending(
        self,
        df: DataFrame,
        strict: bool = False,
        mark: ProgressMarker | None = None,
        locate: Locator | None = None,
    ) -> Iterator[Load]:
        """Write rows as ``append`` does, but commit them only if the block exits without error."""
        highest_id = self._highest_id()
        prepared_df = self._arrange(df, generated=self.spec.identity)
        if self.spec.identity:
            ids = when(~col("rejected"), generate_unique_ids(after=highest_id))
            prepared_df = prepared_df.withColumn(self.spec.identity, ids)
        precheck_load = self._refused_ahead(df) if strict else Load()
        load = precheck_load if precheck_load.rejected else self._write(prepared_df)
        if locate and load.rejected:
            load = self._located(load, locate)
        if strict and load.rejected:
            self._commit(Load(rejected=load.rejected), highest_id)
            raise self._violation(load)
        yield load
        self._commit(load, highest_id, mark)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        mark: ProgressMarker | None = None,
    ) -> Load:
        """Overwrite the whole table, or only the given partitions, in one commit.

        ``df`` may be derived from the table itself. It must supply its own identity values.
        """
        if self.holds(mark):
            return Load()
        replaced = [
            folder
            for folder in self._state.accepted
            if partitions is None or self._partition(folder) in partitions
        ]
        return self._swap(replaced, self._arrange(df), mark)

    def upsert(
        self,
        df: DataFrame,
        instead_of: DataFrame | None = None,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Upsert rows into a versioned table as the latest version of their keys, in one commit.

        ``instead_of`` holds the existing rows to diff against: those missing from ``df`` are
        deleted, and unchanged ones are not rewritten. The files of all other rows stay untouched
        until a partition accumulates enough versions to be compacted.
        """
        if not self.spec.versioned:
            raise ValueError(f"{self.spec.name} keeps no versions")
        skip_diff = instead_of is None or self.is_empty
        self.append(
            df if skip_diff else versions.diff_snapshots(instead_of, df), mark=mark
        )
        load_counts = Counter(map(_get_partition_path, self._state.accepted))
        if to_compact := [
            f
            for f in self._state.accepted
            if load_counts[_get_partition_path(f)] >= MAX_VERSION_LOADS
        ]:
            self._swap(to_compact, self._arrange(self.read(Load(to_compact))))

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` on all of its columns, including quarantined rows.

        Makes one commit, or none if no rows match. Only folders with a match are rewritten.
        If the key columns are the table's distribution key, repartitioning is skipped: rows with
        the same key end up in the same task whether or not the join shuffles them.
        """
        path_cols = ["load_no", "write", *self._folder_columns]
        matched_df = self._scan(self.folders, keys_df.columns + path_cols).join(
            keys_df, keys_df.columns, "left_semi"
        )
        path_exprs = (
            f"'{name}=' || nvl(string({name}), '{_NULL_PARTITION}')"
            for name in path_cols
        )
        to_rewrite = [
            "/".join(row)
            for row in matched_df.selectExpr(*path_exprs).distinct().collect()
        ]
        if not to_rewrite:
            return
        if self.spec.versioned:
            to_rewrite = self.folders
        in_place = (
            set(keys_df.columns) == set(self.spec.distribute_by)
            and not self.spec.versioned
        )
        source = self._in_small_tasks() if in_place else self
        df = source.read(Load.of(to_rewrite), with_hidden=True)
        df = df.unionByName(
            source.quarantine(Load.of(to_rewrite)), allowMissingColumns=True
        )
        remaining_df = df.join(keys_df, keys_df.columns, "left_anti")
        self._swap(to_rewrite, self._arrange(remaining_df, in_place=in_place))

    def compact(self) -> None:
        """Compact all loads into one in the declared layout, never increasing the file count."""
        if self.is_empty:
            return
        spec = self.spec
        if spec.distribute_by or spec.order_by or spec.partition_by or spec.versioned:
            self._rearrange()
        else:
            self._join_files()

    def _in_small_tasks(self) -> "Table":
        """Return this table with input partitions capped so that each task can sort in memory."""
        spark_conf = {"spark.sql.files.maxPartitionBytes": str(layout.SMALL_LOAD_BYTES)}
        return Table(
            clone_session(self._spark, spark_conf), self._root, self._log, self._state
        )

    def _rearrange(self) -> None:
        sizes = self.files()
        df = self.read(with_hidden=True)
        row_count = self._scan(self._state.accepted, ["load_no"]).count()
        target_tasks = max(
            sum(sizes.values()) / COMPACTED_FILE_BYTES, row_count / SORTED_ROWS_PER_TASK
        )
        # Range partitioning writes one file per task, plus one per folder boundary within a task.
        max_tasks = (
            len(sizes) - len(set(map(_get_partition_path, self._state.accepted))) + 1
        )
        self._swap(
            self._state.accepted,
            self._arrange(df, tasks=min(math.ceil(target_tasks), max_tasks)),
        )

    def _join_files(self) -> None:
        """Compact an unsorted table by coalescing its files, which avoids a shuffle."""

        def compact_batch(batch: tuple[list[str], int]) -> Load:
            folders, num_tasks = batch
            df = self.read(Load(folders), with_hidden=True)
            return self._write(self._arrange(df.coalesce(num_tasks)))

        highest_id = self._highest_id()
        loads = run_concurrently(self._spark, compact_batch, self._batches())
        compacted = Load.of(
            [folder for load in loads for folder in load.accepted + load.rejected]
        )
        self._commit(compacted, highest_id, replaced=set(self._state.accepted))

    def _batches(self) -> Iterator[tuple[list[str], int]]:
        """Yield ``(folders, num_tasks)``. Small periods share a task; large ones get several."""
        folders_by_partition = defaultdict(list)
        for folder in self._state.accepted:
            folders_by_partition[_get_partition_path(folder)].append(folder)
        sizes = {
            partition: self.files(Load(folders)).values()
            for partition, folders in folders_by_partition.items()
        }
        bytes_per_core = (
            sum(map(sum, sizes.values())) / self._spark.sparkContext.defaultParallelism
        )
        batch, batch_bytes = [], 0
        for partition, folders in folders_by_partition.items():
            size = sum(sizes[partition])
            if size > COMPACTED_FILE_BYTES:
                yield folders, min(
                    math.ceil(size / COMPACTED_FILE_BYTES), len(sizes[partition])
                )
                continue
            batch = batch + folders
            batch_bytes = batch_bytes + size
            if batch_bytes >= min(bytes_per_core, COMPACTED_FILE_BYTES):
                yield batch, 1
                batch, batch_bytes = [], 0
        if batch:
            yield batch, 1

    @property
    def _optional_columns(self) -> dict[str, str]:
        return self.spec.hidden | (
            {versions.DELETED: "boolean"} if self.spec.versioned else {}
        )

    @property
    def _folder_columns(self) -> list[str]:
        return layout.get_partition_columns(self.spec)

    @property
    def _partition_columns(self) -> list[str]:
        return [
            name
            for name in [self.spec.partition_by]
            if name and name not in self.spec.key
        ]

    def _scan(self, folders: Sequence[str], columns: Iterable[str]) -> DataFrame:
        schema = (
            QUARANTINE_COLUMNS
            | self.spec.columns
            | self._optional_columns
            | _PARTITION_COLUMNS
        )
        if not folders:
            return empty_frame(self._spark, {name: schema[name] for name in columns})
        base_path = f"{self._root.location}/{self._data}"
        reader = self._spark.read.schema(to_ddl(schema)).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in folders)).selectExpr(
            *columns
        )

    def _arrange(
        self,
        df: DataFrame,
        generated: str | None = None,
        tasks: int | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Flag invalid rows as ``rejected`` and partition all rows for writing."""
        return layout.partition_for_write(
            self._flag(df, generated), self.spec, tasks, in_place
        )

    def _flag(self, df: DataFrame, generated: str | None) -> DataFrame:
        """Validate the schema and add a ``rejected`` flag to each row."""
        spec, optional = self.spec, self._optional_columns
        expected = {
            name: dtype for name, dtype in spec.columns.items() if name != generated
        }
        metadata_cols = [
            name for name in QUARANTINE_COLUMNS if name not in spec.columns
        ]
        actual = {name: dtype for name, dtype in df.dtypes if name not in metadata_cols}
        if optional | actual != optional | expected:
            raise SchemaMismatch(
                f"{spec.name} takes the columns {expected}, not {actual}"
            )

        rules = [
            constraints.not_null(name) for name in spec.required if name in expected
        ]
        if spec.columns.get(spec.partition_by) == "date":
            rules.append(constraints.invalid_date(spec.partition_by))
        present_metadata_cols = [
            name for name in metadata_cols if name == VIOLATIONS or name in df.columns
        ]
        return constraints.with_violations(df, rules).selectExpr(
            *expected,
            *(
                c if c in actual else f"CAST(NULL AS {dtype}) AS {c}"
                for c, dtype in optional.items()
            ),
            *(
                f"if({VIOLATIONS} IS NULL, NULL, {name}) AS {name}"
                for name in present_metadata_cols
            ),
            f"{VIOLATIONS} IS NOT NULL AS rejected",
        )

    def _refused_ahead(self, df: DataFrame) -> Load:
        """Write only the invalid rows of a strict load, to fail before shuffling the valid ones.

        Tables without a distribution key detect invalid rows during the write instead, since a
        second pass would cost more than it saves.
        """
        invalid_df = self._flag(df, self.spec.identity).where("rejected")
        if not self.spec.distribute_by or invalid_df.isEmpty():
            return Load()
        return self._write(layout.partition_for_write(invalid_df, self.spec))

    def _write(self, prepared_df: DataFrame) -> Load:
        """Write accepted and rejected rows to separate, uncommitted folders in one pass."""
        write_folder = f"write={self._log.version + 1}-{generate_run_token()}"
        target = f"{self._data}/load_no={self._state.loads + 1}/{write_folder}"
        layout.write(prepared_df, self.spec, f"{self._root.location}/{target}")
        pattern = "/".join(
            [target, *(f"{column}=*" for column in self._folder_columns)]
        )
        return Load.of(
            [name.removeprefix(f"{self._data}/") for name in self._root.glob(pattern)]
        )

    def _located(self, load: Load, locate: Locator) -> Load:
        """Rewrite the quarantined rows of an uncommitted load with their source locations."""
        rejected_df = locate(self.quarantine(load))
        rewritten = self._write(self._arrange(rejected_df))
        delete_spill_files(rejected_df)
        original_write_path = load.rejected[0].partition("/rejected=")[0]
        self._root.remove_own(f"{self._data}/{original_write_path}/rejected=true")
        return Load(load.accepted, rewritten.rejected)

    def _swap(
        self,
        folders: Sequence[str],
        prepared_df: DataFrame,
        mark: ProgressMarker | None = None,
    ) -> Load:
        highest_id = self._highest_id()
        load = self._write(prepared_df)
        self._commit(load, highest_id, mark, replaced=set(folders))
        return load

    def _violation(self, load: Load) -> ConstraintViolation:
        example_expr = (
            f"min(concat_ws(' at ', {VIOLATIONS}, concat(file_path, ':', line_no)))"
        )
        summary = self.quarantine(load).selectExpr("count(*)", example_expr).first()
        return ConstraintViolation(self.spec.name, *summary)

    def _highest_id(self) -> int:
        """Return the identity column's high-water mark, scanning only the latest load."""
        prefix = f"load_no={self._state.loads}/"
        latest_folders = [
            folder for folder in self._state.accepted if folder.startswith(prefix)
        ]
        if not (self.spec.identity and latest_folders):
            return self._state.highest_id
        latest_max_id = (
            self.read(Load(latest_folders)).agg(F.max(self.spec.identity)).first()[0]
        )
        return max(self._state.highest_id, latest_max_id)

    def _commit(
        self,
        load: Load,
        highest_id: int,
        mark: ProgressMarker | None = None,
        replaced: Collection[str] = (),
    ) -> None:
        retained = Load.of(
            [folder for folder in self.folders if folder not in replaced]
        )
        state = replace(
            self._state,
            accepted=retained.accepted + load.accepted,
            rejected=retained.rejected + load.rejected,
            loads=self._state.loads + 1,
            highest_id=highest_id,
            marks=self._state.marks | ({mark.writer: mark.sequence} if mark else {}),
        )
        self._log.publish(state)
        self._state = state

    def _partition(self, folder: str) -> Partition:
        value = _named(folder, self.spec.partition_by)
        is_date = self.spec.columns.get(self.spec.partition_by) == "date"
        return date.fromisoformat(value) if is_date else value


def _named(folder: str, column: str) -> str:
    """Extract a partition column's value from a Hive-style folder path."""
    return dict(part.split("=", 1) for part in folder.split("/"))[column]


def _get_partition_path(folder: str) -> str:
    """Return a folder's path without the load-specific ``load_no`` and ``write`` segments."""
    return folder.split("/", 2)[2]
