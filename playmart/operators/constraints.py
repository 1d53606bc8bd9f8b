"""Row-level constraints that Parquet does not enforce: NOT NULL and string byte limits.

The ``faults`` column lists a row's violations as comma-separated ``reason:column`` entries. It is
null for valid rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from playmart.functions.clock import is_calendar_date
from playmart.tables import TableSpec

VIOLATIONS = "faults"
MALFORMED = "malformed"


class Rule(NamedTuple):
    """A column constraint, with a SQL predicate that is true for rows that violate it."""

    column: str
    reason: str
    broken_when: str

    @property
    def label(self) -> str:
        return f"{self.reason}:{self.column}"


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", f"`{column}` IS NULL")


def too_long(column: str, max_bytes: int) -> Rule:
    """Limit a column's length in UTF-8 bytes; Spark's ``varchar(n)`` would count characters."""
    return Rule(column, "too_long", f"octet_length(`{column}`) > {max_bytes}")


def invalid_date(column: str) -> Rule:
    """Require a partition date to be non-null and within the years 1 to 9999."""
    return Rule(column, "bad_date", f"({is_calendar_date(column)}) IS NOT TRUE")


def get_table_rules(spec: TableSpec) -> list[Rule]:
    not_null_rules = [not_null(column) for column in spec.required]
    return not_null_rules + [
        too_long(column, spec.text_limit) for column in spec.text_columns
    ]


def evaluate_rules(rules: Sequence[Rule]) -> Column:
    """Build the ``faults`` expression, listing violations in rule order."""
    label_exprs = "".join(
        f", if({rule.broken_when}, '{rule.label}', NULL)" for rule in rules
    )
    return expr(f"nullif(concat_ws(','{label_exprs}), '')")


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Populate ``faults`` for rows that have not already failed an earlier validation."""
    if VIOLATIONS in df.columns:
        return df.withColumn(VIOLATIONS, coalesce(VIOLATIONS, evaluate_rules(rules)))
    return df.withColumn(VIOLATIONS, evaluate_rules(rules))


def explode_first_violation() -> Column:
    """Build a generator expression for the first violation's ``reason`` and ``column_name``.

    Valid rows produce no output. This avoids a filter on ``faults``, which Spark would push below
    the validation, re-evaluating the checks for every rule.
    """
    parts = f"split(substring_index({VIOLATIONS}, ',', 1), ':')"
    violation = f"struct(get({parts}, 0) AS reason, get({parts}, 1) AS column_name)"
    return expr(f"inline(if({VIOLATIONS} IS NULL, NULL, array({violation})))")
