"""File inventory and schema drift reports for the raw sources, before loading."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract

from playmart.config import Settings
from playmart.jobs.staging import load_event_json_paths
from playmart.operators.frames import literal_frame, union_all
from playmart.session import run_concurrently, materialize
from playmart.sources import raw
from playmart.sources.json_records import with_objects
from playmart.sources.trees import SourceTree
from playmart.tables import STAGING_SONGS


def folder_inventory(spark: SparkSession, settings: Settings) -> DataFrame:
    """Report the number and size of files that a load would read from each source folder.

    A file counts toward all of its ancestor folders, up to the source root (the empty path).
    Files are aggregated by parent folder first, and only those totals are rolled up.
    """
    settings.require("log_data", "song_data")
    locations = {"log_lines": settings.log_data, "song_files": settings.song_data}
    files = union_all(
        _list_file_sizes(spark, source, location).withColumn("source", lit(source))
        for source, location in locations.items()
    )
    leaf = regexp_extract("file_path", "(?s)^.*/", 0).alias("leaf")
    leaf_totals = files.groupBy("source", leaf).agg(
        expr("count(*) AS file_count"),
        expr("sum(bytes) AS total_bytes"),
        expr("max(bytes) AS largest_bytes"),
        expr("count_if(bytes = 0) AS empty_files"),
    )
    folder = expr(
        "if(depth = 0, '', concat(substring_index(leaf, '/', depth), '/')) AS folder"
    )
    return (
        leaf_totals.selectExpr(
            "*", "explode(sequence(0, regexp_count(leaf, '/'))) AS depth"
        )
        .groupBy("source", folder)
        .agg(
            expr("sum(file_count) AS file_count"),
            expr("sum(total_bytes) AS total_bytes"),
            expr("max(largest_bytes) AS largest_bytes"),
            expr("sum(empty_files) AS empty_files"),
        )
    )


def _list_file_sizes(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Return each ``file_path`` and its size in ``bytes``. Unpacked files are listed, not read."""
    if not raw.is_packed(location):
        sizes = SourceTree(spark, location).sizes
        schema = pa.schema({"file_path": pa.string(), "bytes": pa.int64()})
        return spark.createDataFrame(
            pa.table([list(sizes), list(sizes.values())], schema=schema)
        )
    if source == "song_files":
        files = raw.read_song_files(spark, location)
        return files.selectExpr("file_path", "bigint(octet_length(body)) AS bytes")
    bytes_with_newlines = expr("sum(octet_length(body) + 1) AS bytes")
    return (
        raw.read_log_lines(spark, location)
        .groupBy("file_path")
        .agg(bytes_with_newlines)
    )


def key_drift_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run ``detect_key_drift`` on logs against the JSON paths and on songs against their schema."""
    settings.require("log_data", "song_data")
    log_keys = [path.key for path in load_event_json_paths(spark, settings).values()]
    sources = {
        "log_lines": (raw.read_log_lines, settings.log_data, log_keys),
        "song_files": (raw.read_song_files, settings.song_data, STAGING_SONGS.columns),
    }

    def detect_source_drift(source: str) -> DataFrame:
        read, location, expected = sources[source]
        raw_df = raw.repartition_packed_source(read(spark, location), location)
        return detect_key_drift(raw_df, expected).selectExpr(
            f"'{source}' AS source", "*"
        )

    return union_all(run_concurrently(spark, detect_source_drift, sources))


def detect_key_drift(raw_df: DataFrame, expected_keys: Iterable[str]) -> DataFrame:
    """Count the objects with and without each expected or observed top-level JSON key.

    Loads ignore unexpected keys and read missing keys as null, so a renamed key causes silent data
    loss. The JSON is parsed once and grouped by its keys and null flags, which have low cardinality.
    """
    expected = sorted(set(expected_keys))
    # With inline instead of inline_outer, Spark adds a non-empty filter that reparses every body.
    shape_counts = materialize(
        with_objects(raw_df)
        .selectExpr("inline_outer(objects)")
        .where("object_no > 0")
        .groupBy(
            expr("map_keys(members) AS keys"),
            expr("transform(map_values(members), value -> value IS NULL) AS nulls"),
        )
        .count()
    )
    object_count = shape_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    observed_df = shape_counts.selectExpr(
        "*", "explode(array_distinct(keys)) AS json_key"
    ).selectExpr(
        "json_key",
        "count",
        "element_at(nulls, int(array_position(keys, json_key))) AS is_null",
    )
    expected_df = literal_frame(
        raw_df.sparkSession,
        [{"json_key": key, "count": 0} for key in expected],
        "json_key string, count bigint, is_null boolean",
    )
    return (
        observed_df.unionByName(expected_df)
        .groupBy("json_key")
        .agg(
            col("json_key").isin(expected).alias("expected"),
            expr("sum(count) AS with_key"),
            expr("sum(if(is_null, count, 0)) AS null_values"),
            expr(f"{object_count} - sum(count) AS without_key"),
        )
    )
