"""Non-equi joins and skew-tolerant joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# A million rows with a few numeric columns make a hash table of tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000

_CELL_WIDTH_IN_TOLERANCES = 16


def band_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Mapping[str, str],
    value_columns: tuple[str, str],
    tolerance: int,
    how: str = "inner",
    with_cell: bool = False,
) -> DataFrame:
    """Join rows with equal keys whose integer values differ by less than ``tolerance``.

    ``join_keys`` maps left to right column names. ``value_columns`` is a (left, right) pair.

    Values are bucketed into bins, and the bin is an additional join key. A left row is therefore
    compared only with right rows near its value, not with all rows for its key. A right row near a
    bin boundary is replicated to both bins; a left row is in only one, so no match is duplicated.

    ``with_cell`` keeps the bin as ``band_cell``. After an inner join, an aggregation whose grouping
    columns include the bin and the right keys needs no additional shuffle.
    """
    width = _CELL_WIDTH_IN_TOLERANCES * tolerance
    max_diff = tolerance - 1
    left_value, right_value = (f"bigint({column})" for column in value_columns)
    bins = f"sequence(({right_value} - {max_diff}) div {width}, ({right_value} + {max_diff}) div {width})"
    conditions = [
        *(f"{left_key} = {right_key}" for left_key, right_key in join_keys.items()),
        f"{left_value} div {width} = band_cell",
        f"abs({left_value} - {right_value}) < {tolerance}",
    ]
    binned_right = right.selectExpr("*", f"explode({bins}) AS band_cell")
    joined = left.join(binned_right, expr(" AND ".join(conditions)), how)
    return joined if with_cell else joined.drop("band_cell")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. An aggregate on the join key does not, so it is rebalanced here.

    ``at_most`` is a known upper bound on the row count of an all-numeric ``lookup``. A small lookup
    is broadcast, so iterative algorithms avoid shuffling their edges on every iteration.
    """
    use_broadcast = at_most is not None and at_most <= BROADCAST_ROW_LIMIT
    lookup = broadcast(lookup) if use_broadcast else lookup.hint("rebalance")
    return df.join(lookup, on if isinstance(on, str) else list(on), how)
