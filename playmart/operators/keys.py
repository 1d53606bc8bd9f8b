"""Surrogate key generation without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from playmart.session import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def generate_unique_ids(after: int = 0) -> Column:
    """Generate unique IDs above ``after``, with gaps. Needs no shuffle or second pass."""
    return monotonically_increasing_id() + (after + 1)


def extract_partition_id(id_column: str) -> Column:
    """Extract the partition ID from a ``monotonically_increasing_id`` value."""
    return shiftright(id_column, _POSITION_BITS).cast("int")


def with_dense_ids(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign consecutive IDs starting at 1 in the given order.

    The source partition ID breaks ties, so even identical rows are sorted across multiple tasks.
    The sorted rows are checkpointed first, so a retry cannot move a row to another partition after
    the partitions have been counted. One count per partition is collected to the driver.
    """
    ordered = df.withColumn(id_column, spark_partition_id()).orderBy(
        *order_by, id_column
    )
    indexed = materialize(ordered.withColumn(id_column, monotonically_increasing_id()))
    partition_id = extract_partition_id(id_column)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        expr(f"array({', '.join(f'{start}L' for start in offsets)})"), partition_id
    )
    return indexed.withColumn(id_column, offset + col(id_column) % 2**_POSITION_BITS)
