"""Lead/lag, row numbering, run detection and interval merging over skewed, ordered groups.

A window sorts each group in one task, which a shared account or a very long session would overload.
Only small groups use a plain window. Large groups are sorted across tasks and split into
fixed-size blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lead, row_number, struct

from playmart.operators.groups import Groups
from playmart.operators.joins import lookup_join
from playmart.operators.keys import with_dense_ids


def with_neighbours(
    groups: Groups,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    offsets: Mapping[str, int],
) -> Groups:
    """Add a struct of ``value_cols`` for each named offset (positive to lead, negative to lag).

    The struct is null if the offset falls outside the group.
    """

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(struct(*value_cols), n).over(window)
            for name, n in offsets.items()
        }

    def transform_small(df: DataFrame) -> DataFrame:
        return df.withColumns(
            build_offset_columns(Window.partitionBy(*groups.key).orderBy(*order_by))
        )

    def transform_large(df: DataFrame) -> DataFrame:
        # Replicate boundary rows into adjacent blocks so that lead/lag works across blocks.
        overlap = max(abs(n) for n in offsets.values())
        block_size = groups.limit
        blocks_expr = f"sequence((row_no - {overlap}) div {block_size}, (row_no + {overlap}) div {block_size})"
        return (
            with_dense_ids(df, "row_no", [*groups.key, *order_by])
            .withColumn("block", explode(expr(blocks_expr)))
            .withColumns(
                build_offset_columns(
                    Window.partitionBy(*groups.key, "block").orderBy("row_no")
                )
            )
            .where(f"block = row_no div {block_size}")
            .drop("row_no", "block")
        )

    return groups.transform(transform_small, transform_large)


def with_next(
    groups: Groups, order_by: Sequence[str], value_cols: Sequence[str]
) -> Groups:
    """Add ``next``: a struct of the following row's ``value_cols``, null for the last row."""
    return with_neighbours(groups, order_by, value_cols, {"next": 1})


def with_position(groups: Groups, order_by: Sequence[str], output_col: str) -> Groups:
    """Add a 1-based row number within each group."""

    def transform_small(df: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy(*groups.key).orderBy(*order_by))
        return df.withColumn(output_col, position.cast("bigint"))

    def transform_large(df: DataFrame) -> DataFrame:
        numbered = with_dense_ids(df, output_col, [*groups.key, *order_by])
        group_offsets = numbered.groupBy(groups.key).agg(
            (F.min(output_col) - 1).alias("rows_before")
        )
        position = col(output_col) - col("rows_before")
        joined = lookup_join(numbered, group_offsets, groups.key)
        return joined.withColumn(output_col, position).drop("rows_before")

    return groups.transform(transform_small, transform_large)


def find_runs(groups: Groups, order_col: str, value_col: str) -> Groups:
    """Return the first row of each run of consecutive equal values, with a 1-based ``run_no``.

    Each group must have one non-null ``value_col`` per ``order_col`` value. ``next`` holds the
    ``order_col`` value at which the following run starts.
    """
    value_changed = f"previous.{value_col} IS DISTINCT FROM {value_col}"
    run_starts = with_neighbours(
        groups, [order_col], [value_col], {"previous": -1}
    ).transform(lambda df: df.where(value_changed).drop("previous"))
    return with_position(
        with_next(run_starts, [order_col], [order_col]), [order_col], "run_no"
    )


def merge_spans(
    spans: DataFrame, group_col: str, gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's intervals (``start_ts`` to ``end_ts``) that are at most ``gap_ms`` apart.

    ``sum_cols`` are summed. Callers pre-aggregate to one interval per ``gap_ms`` time bucket, so
    the number of rows a task sorts is bounded by the time range, not by the group's event volume.
    """
    window = Window.partitionBy(group_col).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start_ts") - prev_max_end > gap_ms)
        .withColumn("span_no", count_if("opens").over(window))
        .groupBy(group_col, "span_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("span_no")
    )
