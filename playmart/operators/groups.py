"""Per-group processing of skewed data: most groups are small, one may hold a third of all rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playmart.session import spill

SMALL_GROUP_ROWS = 10_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """A DataFrame split into small and large groups by row count.

    Attributes:
        key: The grouping columns, which must not contain nulls.
        limit: Maximum number of rows in a small group.
        small: Rows of the small groups, partitioned by key. Per-group distincts, aggregations and
            windows need no further shuffle.
        large: Rows of the remaining groups, never partitioned by key; None if there are none.
    """

    key: list[str]
    limit: int
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], limit: int = SMALL_GROUP_ROWS
    ) -> "Groups":
        """Split ``df`` by group size, counted in a pass that reads only the key columns."""
        key = list(key)
        large_keys = spill(
            df.groupBy(key).count().where(f"count > {limit}").select(key)
        )
        if large_keys.isEmpty():
            return cls(key, limit, df.repartition(*key), None)
        small, large = (
            df.join(large_keys, key, how) for how in ("left_anti", "left_semi")
        )
        return cls(key, limit, small.repartition(*key), large)

    def transform(self, func: Step, for_large: Step | None = None) -> "Groups":
        """Apply ``func`` to both the small and the large groups.

        Pass ``for_large`` as an override for large groups if ``func`` would move a whole group
        into one partition.
        """
        large = None if self.large is None else (for_large or func)(self.large)
        return replace(self, small=func(self.small), large=large)

    def distinct(self) -> "Groups":
        return self.transform(lambda df: df.distinct())

    def rows(self) -> DataFrame:
        """Return the union of the small and large groups."""
        return self.small if self.large is None else self.small.unionByName(self.large)
