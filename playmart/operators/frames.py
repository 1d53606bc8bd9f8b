"""DataFrame helpers for building reports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it needs no Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def count_rows(dfs: Sequence[DataFrame]) -> list[int]:
    """Count several DataFrames in one Spark job. For stored tables, only file footers are read."""
    if not dfs:
        return []
    tagged = union_all(df.selectExpr(f"{i} AS frame_no") for i, df in enumerate(dfs))
    counts = dict(tagged.groupBy("frame_no").count().collect())
    return [counts.get(i, 0) for i in range(len(dfs))]
