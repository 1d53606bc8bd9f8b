"""Bucketed Spark catalog tables for shuffle-free joins and aggregations on the bucket key."""

from pyspark.sql import DataFrame


def save_bucketed(
    df: DataFrame, name: str, location: str, key: str, num_buckets: int
) -> DataFrame:
    """Save a DataFrame as a new catalog table, bucketed and sorted by ``key``, and return it.

    Tables with the same key and bucket count are co-located. Each bucket is read by a single task,
    so use this for tables with a bounded number of rows per key, not for raw plays.
    """
    # Repartitioning and bucketing use the same hash, so each task writes exactly one bucket.
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(name, format="parquet", path=location)
    return df.sparkSession.table(name)
