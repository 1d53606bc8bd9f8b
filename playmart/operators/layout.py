"""Physical table layout: how rows are distributed across partition directories and files."""

from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, trunc, unix_date

from playmart.functions import clock
from playmart.session import get_shuffle_partitions, with_settings
from playmart.sources.files import Folder
from playmart.tables import TableSpec

PERIOD = "period"
# Inputs up to this total file size can be sorted in memory, even by a single task.
SMALL_LOAD_BYTES = 8 * 2**20

_TASKS_PER_BUCKET = 4
_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# With that many writers open, each can buffer only a few megabytes.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.dictionary.page.size": 2**16,
    "parquet.page.row.count.limit": 4000,
    "parquet.page.size": 2**16,
}


def get_partition_columns(spec: TableSpec) -> list[str]:
    """Return the partition columns for a write, outermost first."""
    return ["rejected", *filter(None, [spec.partition_by, spec.period and PERIOD])]


def get_period_name(spec: TableSpec, day: date) -> str:
    """Return the period partition value for a UTC date."""
    return str(day.replace(day=1) if spec.period[1] == "month" else day)


def partition_for_write(
    df: DataFrame, spec: TableSpec, tasks: int | None = None, in_place: bool = False
) -> DataFrame:
    """Repartition and sort ``df`` for writing, with at most one shuffle.

    ``df`` must have a ``rejected`` column.

    Key skew cannot overload a writer. Tables with ``distribute_by`` or ``partition_by`` are
    rebalanced, so adaptive query execution can split hot keys. Tables with only ``order_by`` are
    range-partitioned, as is any table when ``tasks`` is given. The source partition ID breaks ties,
    so one key can span several ranges. Partitioning by period alone needs no shuffle. With
    ``in_place``, the rows are assumed to be partitioned correctly already and are only sorted.
    """
    if spec.period:
        df = df.withColumn(PERIOD, _period_column(spec))
    partition_columns = get_partition_columns(spec)
    if not in_place:
        df = _distribute_rows(df, spec, tasks)
    return (
        df.sortWithinPartitions(*partition_columns, *spec.order_by)
        if spec.order_by
        else df
    )


def write(df: DataFrame, spec: TableSpec, location: str) -> None:
    """Write the output of ``partition_for_write`` as partitioned Parquet.

    Uses Zstandard unless the session sets a codec.

    By default Spark sorts each task's rows by partition, spilling them at several times their
    stored size. Large loads into unsorted, period-partitioned tables use concurrent writers instead.
    """
    partition_columns = get_partition_columns(spec)
    codec = df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    if spec.period and not spec.order_by and _is_large_input(df):
        with with_settings(df, _CONCURRENT_WRITER_SETTINGS) as configured_df:
            writer = configured_df.write.options(**_SMALL_BUFFER_OPTIONS)
            writer.partitionBy(partition_columns).parquet(location, compression=codec)
    else:
        df.write.partitionBy(partition_columns).parquet(location, compression=codec)


def _is_large_input(df: DataFrame) -> bool:
    sizes = (Folder(df.sparkSession, unquote(path)).size() for path in df.inputFiles())
    return any(total > SMALL_LOAD_BYTES for total in accumulate(sizes))


def _period_column(spec: TableSpec) -> Column:
    column, unit = spec.period
    if spec.columns[column] == "bigint":
        day = clock.clamp_to_calendar_date(clock.time_bucket(clock.DAY_MS, column))
    else:
        day = clock.clamp_to_calendar_date(unix_date(col(column).cast("date")))
    return trunc(day, "month") if unit == "month" else day


def _distribute_rows(df: DataFrame, spec: TableSpec, tasks: int | None) -> DataFrame:
    if tasks:
        return _repartition_by_range(
            df,
            [tasks, *get_partition_columns(spec), *spec.distribute_by, *spec.order_by],
        )
    if spec.distribute_by or spec.partition_by:
        return _rebalance(df, spec)
    return _repartition_by_range(df, list(spec.order_by)) if spec.order_by else df


def _repartition_by_range(
    df: DataFrame, repartition_args: list[int | str]
) -> DataFrame:
    tagged = df.withColumn("source_task", spark_partition_id())
    return tagged.repartitionByRange(*repartition_args, "source_task").drop(
        "source_task"
    )


def _rebalance(df: DataFrame, spec: TableSpec) -> DataFrame:
    _, *partition_columns = get_partition_columns(spec)
    if not (partition_columns and spec.distribute_by):
        return df.hint("rebalance", *partition_columns, *spec.distribute_by)
    # Bucket the keys; otherwise every task would write a small file to every partition directory.
    num_buckets = max(get_shuffle_partitions(df.sparkSession) // _TASKS_PER_BUCKET, 1)
    bucketed = df.withColumn(
        "key_bucket", pmod(F.hash(*spec.distribute_by), lit(num_buckets))
    )
    return bucketed.hint("rebalance", *partition_columns, "key_bucket").drop(
        "key_bucket"
    )
