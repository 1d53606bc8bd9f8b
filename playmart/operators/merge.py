"""Deduplication and merging of incoming batches into stored data."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct, xxhash64

from playmart.functions.clock import is_calendar_date
from playmart.operators.joins import BROADCAST_ROW_LIMIT
from playmart.operators.sieves import Sieve


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, update_condition: str = "true"
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, recording each row's outcome in ``action``.

    Both inputs must have one row per key. ``update_condition`` is a SQL predicate on the structs
    ``stored`` and ``incoming``, which hold the non-key columns in the column order of ``incoming``.
    """
    values = struct(*(column for column in incoming.columns if column != key))
    joined = stored.select(key, values.alias("stored")).join(
        incoming.select(key, values.alias("incoming")), key, "full"
    )
    action = expr(f"""CASE WHEN stored IS NULL THEN 'inserted'
                 WHEN incoming <> stored AND ({update_condition}) THEN 'updated'
                 ELSE 'unchanged' END""")
    return (
        joined.withColumn("action", action)
        .withColumn("merged", expr("if(action = 'unchanged', stored, incoming)"))
        .select(key, "merged.*", "action")
    )


def upsert_rows(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored``, using null-safe equality on ``key``."""
    value_columns = [column for column in stored.columns if column not in key]
    versions = stored.withColumn("version", lit(0)).unionByName(
        updates.withColumn("version", lit(1))
    )
    latest = versions.groupBy(*key).agg(
        max_by(struct(*value_columns), "version").alias("newest")
    )
    return latest.select(*key, "newest.*")


def find_new_rows(
    delivered: DataFrame, stored: DataFrame, sifted: bool = False
) -> DataFrame:
    """Return the distinct ``delivered`` rows that are not in ``stored``, using null-safe equality.

    One aggregation replaces a distinct and an anti join. It needs a single shuffle, and rows from
    both inputs are deduplicated map-side first.

    With ``sifted``, rows are prefiltered by hash: if a row's hash is unique, only the hash is
    shuffled. This suits wide rows that are mostly new and cheap to read again.
    """
    combined = delivered.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    columns = delivered.columns
    any_stored = F.max("is_stored").alias("is_stored")
    if sifted:
        possible_duplicates, unique = Sieve.of_repeated(combined, columns).split(
            combined, columns
        )
        merged = (
            possible_duplicates.groupBy(*columns).agg(any_stored).unionByName(unique)
        )
    else:
        merged = combined.groupBy(*columns).agg(any_stored)
    return merged.where("NOT is_stored").drop("is_stored")


def build_key_filter(
    delivered: DataFrame, key: Sequence[str], count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-shuffle filter that prunes stored rows whose ``key`` is not in ``delivered``.

    Key hashes are broadcast if ``count`` is within the broadcast limit; otherwise a ``Sieve`` is
    used. The filter keeps every matching row, including null keys, but allows false positives.
    """
    if (delivered.count() if count is None else count) > BROADCAST_ROW_LIMIT:
        return lambda stored: Sieve.of(delivered, key).split(stored, key)[0]
    key_hashes = broadcast(delivered.select(xxhash64(*key).alias("wanted")))
    return lambda stored: stored.join(
        key_hashes, xxhash64(*key) == col("wanted"), "left_semi"
    )


def with_fingerprint(df: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Select the ``kept`` columns plus a 128-bit fingerprint of the rest, for deduplication.

    The fingerprint is much smaller than the columns it replaces, and only has to distinguish rows
    that match on all ``kept`` columns.
    """
    other_columns = [f"`{column}`" for column in df.columns if column not in kept]
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = " + ".join(
        f"if({column} IS NULL, {1 << i}L, 0)" for i, column in enumerate(other_columns)
    )
    hash_args = ", ".join([null_mask or "0", *other_columns])
    return df.selectExpr(
        *kept, *(f"xxhash64({i}, {hash_args}) AS fingerprint_{i}" for i in (0, 1))
    )


def deduplicate_by_fingerprint(df: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Deduplicate like ``df.distinct().select(kept)``, without shuffling the other columns."""
    return with_fingerprint(df, kept).distinct().select(*kept)


def collect_distinct_dates(df: DataFrame, day: Column) -> list[date]:
    """Collect a batch's distinct valid dates, sorted. The calendar range bounds the result size."""
    dates = df.select(day.alias("day")).where(is_calendar_date("day")).distinct()
    return sorted(row.day for row in dates.collect())
