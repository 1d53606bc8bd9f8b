"""Merge-on-read upserts and deletes for large tables, using append-only row versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

DELETED = "is_deleted"


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two deduplicated snapshots, tombstoning ``old`` rows."""
    combined = old.withColumn(DELETED, lit(True)).unionByName(
        new.withColumn(DELETED, lit(False))
    )
    agg_exprs = F.max(DELETED).alias(DELETED), expr("count(*) AS sides")
    return (
        combined.groupBy(*new.columns).agg(*agg_exprs).where("sides = 1").drop("sides")
    )


def get_latest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``load_no``, unless that load wrote only a tombstone."""
    value_cols = [
        column
        for column in versions.columns
        if column not in (*key, "load_no", DELETED)
    ]
    version = struct("load_no", expr(f"{DELETED} IS NOT TRUE AS is_alive"), *value_cols)
    latest = versions.groupBy(*key).agg(F.max(version).alias("newest_row"))
    return latest.where("newest_row.is_alive").select(*key, "newest_row.*")
