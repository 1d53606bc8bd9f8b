"""Remove boilerplate lines that appear on many sites, detected with HyperLogLog sketches.

Distinct site count is a better signal than line frequency, since a single site may repeat its own
content any number of times. Each task builds a sketch of the sites for each line, and the sketches
are merged during aggregation, so a line on a million sites shuffles only a few kilobytes per task.
Exact distinct counts are computed only for lines near the threshold, which have few sites.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.functions.binding import let
from playmart.llm.columns import document_key, unique_column_name, with_struct_fields
from playmart.operators.joins import lookup_join
from playmart.session import delete_spill_files, spill

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6
_WHITE_SPACE = " \t\r\f\v"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each ``text``.

    Lines are split on ``\\n`` and compared by a 64-bit hash after trimming whitespace. Blank lines
    are never removed, and retained lines keep their order and content. With ``keep_first``, a line
    is retained in the document with the smallest ``doc_id`` that contains it, so widely copied
    text is not lost entirely.

    Every row is returned with ``n_lines`` and ``n_removed``, overwriting existing columns with
    those names. A null or empty text is unchanged and has zero lines; a text with every line
    removed becomes empty. Null sites are not counted, but their documents are still cleaned.
    Duplicate rows are preserved and do not affect site counts. IDs may be null or non-unique, and
    empty input yields empty output.
    """
    result_col = unique_column_name(docs, "cleaned")
    cleaned = _with_cleaned_text(
        docs, result_col, min_sites, site, keep_first, sketch_bits
    )
    return with_struct_fields(cleaned, col(result_col)).drop(result_col)


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Like ``remove_boilerplate``, but update only ``text`` and drop rows that become blank."""
    result_col = unique_column_name(docs, "cleaned")
    cleaned = _with_cleaned_text(docs, result_col, min_sites, site, keep_first)
    result = col(result_col)
    retained_docs = cleaned.where(
        (result["n_removed"] == 0) | result["text"].rlike(r"\S")
    )
    return retained_docs.withColumn("text", result["text"]).drop(result_col)


def _with_cleaned_text(
    docs: DataFrame,
    result_col: str,
    min_sites: int,
    site: Column | str,
    keep_first: bool,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    lines = spill(_explode_lines(docs, site))
    boilerplate = spill(_find_boilerplate_lines(lines, min_sites, sketch_bits))
    removed_lines = lookup_join(lines, boilerplate, "line", at_most=boilerplate.count())
    if keep_first:
        removed_lines = removed_lines.where("key.doc_id IS DISTINCT FROM first_id")
    key_col = unique_column_name(docs, "key")
    positions = spill(
        removed_lines.groupBy("key").agg(collect_set("place")).toDF(key_col, result_col)
    )
    delete_spill_files(lines, boilerplate)
    # If few enough lines are removed, broadcast their positions to avoid shuffling the text.
    n_removed = positions.agg(F.sum(size(result_col))).first()[0] or 0
    joined = lookup_join(
        docs.withColumn(key_col, document_key()),
        positions,
        key_col,
        "left",
        at_most=n_removed,
    )
    removed_positions = coalesce(result_col, array().cast("array<int>"))
    return joined.withColumn(
        result_col,
        let(
            _split_lines(),
            lambda doc_lines: _remove_lines(doc_lines, removed_positions),
        ),
    ).drop(key_col)


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line`` hashes on at least ``min_sites`` sites, with the lowest ID as ``first_id``."""
    error_margin = max(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits), 1
    )
    estimates = spill(
        lines.groupBy("line")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
            expr("min(key.doc_id) AS first_id"),
        )
        .where(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    borderline = estimates.where(~is_above_margin).drop("sites")
    exact_counts = (
        lookup_join(
            lines.select("line", "site"), borderline, "line", at_most=estimates.count()
        )
        .groupBy("line", "first_id")
        .agg(expr("count(DISTINCT site) AS sites"))
        .where(col("sites") >= min_sites)
    )
    return estimates.where(is_above_margin).unionByName(exact_counts)


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one narrow row per non-blank line, so later steps avoid rereading the text."""
    doc_lines = docs.select(document_key(), site, _split_lines()).toDF(
        "key", "site", "lines"
    )
    return (
        doc_lines.selectExpr(
            "key", "if(site IS NULL, NULL, xxhash64(site)) AS site", "lines"
        )
        .select("key", "site", posexplode("lines").alias("place", "line"))
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .where("line <> ''")
        .withColumn("line", xxhash64("line"))
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    retained_positions = array_except(
        transform(lines, lambda _, index: index), positions
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda index: lines[index]), "\n"
    )
    return struct(
        when(size(positions) == 0, col("text")).otherwise(cleaned_text).alias("text"),
        size(lines).alias("n_lines"),
        size(positions).alias("n_removed"),
    )
