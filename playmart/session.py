"""Spark session setup and shared storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import Folder, generate_run_token

T = TypeVar("T")
R = TypeVar("R")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting plays when all song catalog partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load or micro-batch exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Song files are tiny. Pack 128 per task instead of 32; this also splits small tables.
    "spark.sql.files.openCostInBytes": "1m",
    # Let Spark clean up checkpoints from completed iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPILL_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode, when no checkpoint directory is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playmart-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_location(spark: SparkSession) -> str:
    """Generate a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark)}/playmart-{generate_run_token()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss.

    The checkpoint retains the plan's size estimate, and joins multiply those estimates. Iterative
    self-joins must use ``spill`` instead, or query planning becomes prohibitively slow.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet for column pruning and accurate size statistics.

    This lets Spark broadcast a small result without first shuffling the other side of a join.
    """
    location = new_scratch_location(rows.sparkSession)
    rows.write.parquet(location)
    spilled_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    _SPILL_PATHS[spilled_df] = location
    return spilled_df


def delete_spill_files(*dfs: DataFrame) -> None:
    """Delete the files of ``spill`` results that are no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if location := _SPILL_PATHS.pop(df, None):
            Folder(df.sparkSession, location).remove_own()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. No files remain, and lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the same configuration, overridden by ``settings``."""
    session = spark.newSession()
    # With artifact isolation, the new session would recompile all generated code.
    target_conf = {
        **spark.conf.getAll,
        "spark.sql.artifact.isolation.enabled": "false",
        **settings,
    }
    for name, value in target_conf.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in a cloned session so that ``settings`` do not affect other jobs."""
    spark = rows.sparkSession
    view = f"playmart_{uuid4().hex}"
    session = clone_session(spark, settings)
    rows.createGlobalTempView(view)
    try:
        yield session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to independent items concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
