"""Streaming file readers and exactly-once micro-batch writes to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart.operators.frames import union_all
from playmart.sources.commits import ProgressMarker
from playmart.sources.files import as_pattern
from playmart.sources.table import Table
from playmart.sources.trees import SourceTree
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

# A backlog is processed in micro-batches of this size, so a failure replays at most one of them.
MAX_BATCH_BYTES = 256 * 2**30

BatchWriter = Callable[[Table, DataFrame, ProgressMarker], object]


def file_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a recursive stream reader that does not skip files with old modification times."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def read_parquet(
    spark: SparkSession, location: str, ddl: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or directory with an explicit schema."""
    # The file source accepts a single file only if its path is a glob pattern.
    parent, _, name = location.rstrip("/").rpartition("/")
    return (
        file_reader(spark, max_batch_bytes)
        .schema(ddl)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def read_text(spark: SparkSession, location: str, copies_location: str) -> DataFrame:
    """Stream text files as one row per line, with ``file_path`` and ``value`` columns.

    Spark's file source ignores names that start with ``_`` or ``.``. On each stream start, hidden
    directories are listed explicitly and hidden files are copied to ``copies_location``, a
    persistent location that the stream also monitors.
    """
    source_tree = SourceTree(spark, location)
    pattern, copies = source_tree.prepare_stream(copies_location)
    return union_all(
        file_reader(spark)
        .text(path)
        .select(source_tree.original_path(copies).alias("file_path"), "value")
        for path in (pattern, as_pattern(copies.location))
    )


def open_companion_table(
    warehouse: Warehouse, spec: TableSpec, marker: ProgressMarker
) -> Table:
    """Open a secondary table that each batch appends to before committing to its target table.

    The table is reset when the stream starts from batch 0, e.g. after the target table is dropped.
    """
    if marker.sequence == 0:
        warehouse.drop(spec.name)
    return warehouse.create(spec)


def start_table_stream(
    warehouse: Warehouse,
    spec: TableSpec,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    feed: str = "main",
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode stream that writes each micro-batch with ``batch_writer``.

    The writer receives the table, the new and changed rows, and a progress marker. It must commit
    with that marker so that replaying a batch after a restart is idempotent. Checkpoints are stored
    with the table, one per ``feed``. The stream processes the available data and stops, unless
    ``every`` sets a trigger interval such as '1 minute'.
    """
    table = warehouse.create(spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table = warehouse.table(spec.name)
        marker = ProgressMarker(f"stream {feed}", batch_id)
        if current_table.holds(marker):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_writer(current_table, batch_df, marker)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", table.progress_location(feed))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
