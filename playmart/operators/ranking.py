"""Top-k selection, global and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, row_number, struct


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Order by ``measure`` descending (nulls first), then ``tiebreakers`` ascending (nulls last)."""
    return [
        desc_nulls_first(measure),
        *(asc_nulls_last(column) for column in tiebreakers),
    ]


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its own top ``k``, avoiding a global sort."""
    return df.orderBy(ranking_order(measure, tiebreaker)).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a ``rank`` starting at 1.

    Spark also applies the rank limit before the shuffle (WindowGroupLimit), so each task shuffles
    at most ``k`` rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")


def max_per_key(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``value_columns`` per key, with nulls sorting lowest.

    Uses an aggregation rather than a window, so rows are combined map-side before the shuffle.
    """
    max_values = df.groupBy(*key).agg(F.max(struct(*value_columns)).alias("greatest"))
    return max_values.select(*key, "greatest.*")
