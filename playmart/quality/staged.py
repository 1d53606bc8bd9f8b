"""Profile and validate typed rows before loading them into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, get, lit, split

from playmart.operators import constraints
from playmart.operators.constraints import VIOLATIONS
from playmart.operators.frames import count_rows, literal_frame
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec


def profile(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute null, empty-string and exact distinct counts, plus min and max, for each column.

    For string columns, min and max are lengths in UTF-8 bytes. All columns share one scan and one
    shuffle of their distinct values and frequencies.
    """
    stack_args = ", ".join(
        (
            f"{index}, `{column}`, bigint(NULL)"
            if column in spec.text_columns
            else f"{index}, string(NULL), bigint(`{column}`)"
        )
        for index, column in enumerate(spec.columns)
    )
    value_counts = (
        rows.selectExpr(
            f"stack({len(spec.columns)}, {stack_args}) AS (column_no, text, number)"
        )
        .groupBy("column_no", "text", "number")
        .count()
        .withColumn("size", expr("coalesce(octet_length(text), number)"))
        .selectExpr("column_no", "count", "size", "text = '' AS is_empty")
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    zero_counts = rows.sparkSession.range(
        len(spec.columns), numPartitions=1
    ).selectExpr("int(id) AS column_no", "0L AS count")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            lit(spec.name).alias("table_name"),
            get(lit(list(spec.columns)), "column_no").alias("column_name"),
            expr("sum(count) AS row_count"),
            expr("sum(if(size IS NULL, count, 0)) AS null_count"),
            expr("count(size) AS distinct_count"),
            expr("sum(if(is_empty, count, 0)) AS empty_count"),
            expr("min(size) AS min_value"),
            expr("max(size) AS max_value"),
        )
        .drop("column_no")
    )


def enforce_constraints(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, strict: bool = False
) -> DataFrame:
    """Write rows that satisfy the not-null and byte-limit constraints and quarantine the rest.

    Strings are never truncated. If ``strict``, any violation raises and nothing is committed.
    Returns one row per rule with its violation count, computed from the stored data.
    """
    rules = constraints.get_table_rules(spec)
    table = warehouse.create(spec)
    load = table.append(constraints.with_violations(rows, rules), strict)
    passed_count, rejected_count = count_rows(
        [table.read(load), table.quarantine(load)]
    )
    labels = table.quarantine(load).select(
        explode(split(VIOLATIONS, ",")).alias("label")
    )
    violation_counts = dict(labels.groupBy("label").count().collect())
    report = [
        {
            "table_name": spec.name,
            "column_name": rule.column,
            "rule": rule.reason,
            "violations": violation_counts.get(rule.label, 0),
            "rows_passed": passed_count,
            "rows_rejected": rejected_count,
        }
        for rule in rules
    ]
    return literal_frame(
        warehouse.spark,
        report,
        "table_name string, column_name string, rule string, violations bigint, "
        "rows_passed bigint, rows_rejected bigint",
    )
