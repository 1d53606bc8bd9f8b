"""Column expressions and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

_HASH_RANGE = 2**53


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> Column:
    """Return a key for joining results to their source rows, even with null or duplicate IDs."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search.

    Both arguments are evaluated in a loop, so they must be columns, literals or bound by ``let``.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)
