"""Key uniqueness and referential integrity checks for the stored star schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.operators.frames import union_all
from playmart.quality.keys import count_orphans
from playmart.sources.warehouse import Warehouse
from playmart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
)


class ForeignKey(NamedTuple):
    """A reference from a table to a dimension's key, with the same column name in both."""

    table: TableSpec
    dimension: TableSpec


FOREIGN_KEYS = (
    ForeignKey(SONGPLAYS, USERS),
    ForeignKey(SONGPLAYS, SONGS),
    ForeignKey(SONGPLAYS, ARTISTS),
    ForeignKey(SONGPLAYS, TIME),
    ForeignKey(SONGS, ARTISTS),
)


def audit_star(warehouse: Warehouse) -> DataFrame:
    """Return the number of checked rows and violations per table, column and ``rule``.

    'unique' counts rows beyond the first for each key, which cause join fan-out. 'resolves' counts
    rows whose non-null foreign key is missing from the dimension, which an inner join would drop.
    """
    uniqueness_checks = [_check_unique_key(warehouse, spec) for spec in STAR_TABLES]
    foreign_key_checks = [_check_foreign_key(warehouse, fk) for fk in FOREIGN_KEYS]
    return union_all(uniqueness_checks + foreign_key_checks)


def _check_unique_key(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    (key,) = spec.key
    return warehouse.read(spec).selectExpr(
        *_label_exprs(spec, key, "unique"),
        "count(*) AS checked_rows",
        f"count(*) - count(DISTINCT {key}) AS violations",
    )


def _check_foreign_key(warehouse: Warehouse, foreign_key: ForeignKey) -> DataFrame:
    (key,) = foreign_key.dimension.key
    df = warehouse.read(foreign_key.table).withColumn("fact_rows", lit(1))
    return count_orphans(
        df, warehouse.read(foreign_key.dimension), col(key)
    ).selectExpr(
        *_label_exprs(foreign_key.table, key, "resolves"),
        "fact_rows AS checked_rows",
        "orphan_rows AS violations",
    )


def _label_exprs(spec: TableSpec, column: str, rule: str) -> list[str]:
    return [
        f"'{spec.name}' AS table_name",
        f"'{column}' AS column_name",
        f"'{rule}' AS rule",
    ]
