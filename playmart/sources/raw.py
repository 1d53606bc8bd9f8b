"""Read raw JSON as *bodies*: rows of ``file_path``, ``line_no`` and ``body``.

A body is one log line or one whole song file. A location is either a directory, read recursively,
or, if it ends in ``.parquet``, a table into which the source files were packed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from playmart.sources.files import Folder
from playmart.sources.trees import SourceTree

BODIES_DDL = "file_path string, line_no bigint, body string"
PATH_LIST_DDL = "ordinal bigint, json_path string"

_PACKED_BYTES_PER_CORE = 32 * 2**20


def is_packed(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read one body per line in a single pass. Large files are split across tasks."""
    if is_packed(location):
        return spark.read.schema(BODIES_DDL).parquet(location)
    return as_bodies(SourceTree(spark, location).read_text())


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one body per file, since a JSON object may span multiple lines."""
    if is_packed(location):
        files_df = spark.read.schema("file_path string, body string").parquet(location)
    else:
        files_df = as_bodies(SourceTree(spark, location).read_text(whole_files=True))
    return files_df.selectExpr("file_path", "1L AS line_no", "body")


def as_bodies(text_df: DataFrame) -> DataFrame:
    """Convert text source rows to bodies. ``line_no`` is null because a task may start mid-file."""
    return text_df.selectExpr("file_path", "bigint(NULL) AS line_no", "value AS body")


def repartition_packed_source(bodies_df: DataFrame, location: str) -> DataFrame:
    """Repartition a packed source that has too few row groups to use every core for parsing.

    Range partitioning keeps consecutive lines together, so each task writes few days of events.
    """
    spark = bodies_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        is_packed(location)
        and Folder(spark, location).size() < num_cores * _PACKED_BYTES_PER_CORE
    ):
        return bodies_df.repartitionByRange(num_cores, "file_path", "line_no")
    return bodies_df


def read_traceable_lines(
    spark: SparkSession, location: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read log lines with their source positions, from all files or only the given ones.

    For text files, ``line_no`` is initially a split offset and a row ID. ``with_line_numbers``
    resolves it to a line number for the few rows that need one, which avoids shuffling the rest.
    """
    file_filter = lit(True) if files is None else col("file_path").isin(list(files))
    if is_packed(location):
        return read_log_lines(spark, location).where(file_filter)
    lines_df = SourceTree(spark, location).read_text().where(file_filter)
    position_expr = "struct(offset, monotonically_increasing_id() AS id) AS line_no"
    return lines_df.selectExpr("file_path", position_expr, "value AS body")


def with_line_numbers(df: DataFrame, among: DataFrame) -> DataFrame:
    """Resolve ``line_no`` to a 1-based line number.

    ``df`` must be a subset of ``among``, which must be materialized with a row per traceable line.
    """
    if dict(df.dtypes)["line_no"] == "bigint":
        return df
    # A task reads the lines of a split in order, so their row IDs are consecutive.
    running_line_count = expr(
        "sum(last_id - first_id + 1) OVER (PARTITION BY file ORDER BY offset)"
    )
    splits_df = (
        among.groupBy(expr("file_path AS file"), expr("line_no.offset AS offset"))
        .agg(expr("min(line_no.id) AS first_id"), expr("max(line_no.id) AS last_id"))
        .withColumn("last_line_no", running_line_count)
    )
    return (
        df.join(splits_df, expr("file_path = file AND line_no.offset = offset"), "left")
        .withColumn("line_no", expr("last_line_no - (last_id - line_no.id)"))
        .select(df.columns)
    )


def read_path_list(spark: SparkSession, location: str) -> list[str]:
    """Read ``{"jsonpaths": [...]}`` from a file, or ``ordinal`` and ``json_path`` from a table."""
    if is_packed(location):
        paths_df = spark.read.schema(PATH_LIST_DDL).parquet(location)
        return [path for _, path in sorted(paths_df.collect())]
    return json.loads(Folder(spark, location).read_text())["jsonpaths"]
