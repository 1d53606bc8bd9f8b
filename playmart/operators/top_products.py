"""Exact top-k inner product search per row, without materializing the full matrix product.

Column vectors are scanned in bounded slices by descending norm. An inner product cannot exceed the
product of the two norms, so a row is settled once its k-th best score reaches that upper bound for
the remaining columns (Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015). Learned vectors have large norms only for popular items, so nearly all rows settle
in the first slice. Pending rows are cogrouped with each slice in blocks, so no vectors are
collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.operators.frames import union_all
from playmart.operators.keys import with_dense_ids
from playmart.operators.vectors import as_lists, as_matrix, l2_norm
from playmart.session import materialize, get_shuffle_partitions

FIRST_SLICE_SIZE = 2048
# A task holds one slice and one block of rows. At 64 floats per vector, each takes 32 MB.
MAX_SLICE_SIZE = BLOCK_ROWS = 131_072

_SLICE_GROWTH = 8
_SCORE_BATCH_SIZE = 2**22
_STATE_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "vector": pa.list_(pa.float32()),
        "best": pa.list_(pa.int32()),
        "scores": pa.list_(pa.float32()),
        "is_settled": pa.bool_(),
    }
)


class _Slice(NamedTuple):
    """Column vectors by descending norm; ``next_length`` is the next norm, or None at the end."""

    ids: np.ndarray
    matrix: np.ndarray
    next_length: float | None


def top_k_inner_products(
    row_vectors: DataFrame,
    column_vectors: DataFrame,
    excluded: DataFrame,
    k: int,
    first_slice: int = FIRST_SLICE_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` ``column_no`` values per ``row_no``, with their ``score`` and ``rank``.

    ``row_vectors`` and ``column_vectors`` have an int ``id`` and a ``vector`` of floats.
    ``excluded`` lists distinct (``row_no``, ``column_no``) pairs to skip.
    """
    with_norms = column_vectors.withColumn("length", l2_norm("vector"))
    ranked_columns = with_dense_ids(with_norms, "place", [desc("length"), "id"])
    excluded_positions = excluded.join(
        ranked_columns.selectExpr("id AS column_no", "place"), "column_no"
    )
    pending = row_vectors.selectExpr(
        "id AS row_no",
        "vector",
        f"array_repeat(0, {k}) AS best",
        f"array_repeat(float('-inf'), {k}) AS scores",
    )
    num_partitions = get_shuffle_partitions(row_vectors.sparkSession)
    settled = [pending.limit(0)]
    start = 1
    slice_size = first_slice
    num_columns = ranked_columns.count()
    while start <= num_columns and (num_pending := pending.count()):
        slice_exclusions = (
            excluded_positions.where(
                col("place").between(start, start + slice_size - 1)
            )
            .groupBy("row_no")
            .agg(expr(f"collect_list(place - {start}) AS skipped"))
        )
        # Rows are small but CPU-intensive, so set the partition count explicitly, not by data size.
        num_blocks = max(
            math.ceil(num_pending / block_rows), min(num_partitions, num_pending)
        )
        slice_df = ranked_columns.where(col("place").between(start, start + slice_size))
        state = materialize(
            _replicate_slice_to_blocks(
                pending.join(slice_exclusions, "row_no", "left"),
                slice_df,
                slice_size,
                num_blocks,
            )
        )
        settled.append(state.where("is_settled").drop("is_settled"))
        pending = state.where("NOT is_settled").drop("is_settled")
        if pending.isEmpty():
            break
        start = start + slice_size
        slice_size = min(slice_size * _SLICE_GROWTH, MAX_SLICE_SIZE)
    return (
        union_all(settled)
        .selectExpr("row_no", "best", "posexplode(scores) AS (position, score)")
        .where("score > float('-inf')")
        .selectExpr(
            "row_no", "position + 1 AS rank", "best[position] AS column_no", "score"
        )
    )


def _replicate_slice_to_blocks(
    rows: DataFrame, slice_df: DataFrame, slice_size: int, num_blocks: int
) -> DataFrame:
    """Replicate a slice, plus one lookahead column, to every row block and update its top k."""
    blocked_rows = rows.withColumn("block", pmod(F.hash("row_no"), lit(num_blocks)))
    replicas = slice_df.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    left, right = (
        df.repartitionById(num_blocks, "block").groupBy("block")
        for df in (blocked_rows, replicas)
    )
    output_schema = from_arrow_schema(_STATE_SCHEMA)
    return left.cogroup(right).applyInArrow(
        lambda a, b: _update_block_top_k(a, b, slice_size), output_schema
    )


def _update_block_top_k(rows: pa.Table, columns: pa.Table, slice_size: int) -> pa.Table:
    sorted_columns = columns.sort_by("place")
    next_norm = (
        sorted_columns["length"][slice_size].as_py()
        if sorted_columns.num_rows > slice_size
        else None
    )
    column_slice = _Slice(
        sorted_columns["id"][:slice_size].to_numpy(),
        as_matrix(sorted_columns["vector"][:slice_size]),
        next_norm,
    )
    batches = rows.to_batches(max(_SCORE_BATCH_SIZE // len(column_slice.ids), 1))
    updated = [
        _merge_slice(batch, column_slice).cast(_STATE_SCHEMA)
        for batch in batches
        if len(batch)
    ]
    return pa.Table.from_batches(updated, _STATE_SCHEMA)


def _merge_slice(batch: pa.RecordBatch, column_slice: _Slice) -> pa.RecordBatch:
    """Merge the slice into each row's top k and flag the rows that no later slice can improve."""
    vectors = as_matrix(batch["vector"])
    current_scores = as_matrix(batch["scores"])
    k = current_scores.shape[1]
    skipped = batch["skipped"]
    products = vectors @ column_slice.matrix.T
    skip_counts = skipped.value_lengths().fill_null(0).to_numpy()
    products[
        np.arange(len(batch)).repeat(skip_counts), skipped.flatten().to_numpy()
    ] = -np.inf

    num_candidates = min(k, len(column_slice.ids))
    top_indices = np.argpartition(products, -num_candidates, axis=1)[
        :, -num_candidates:
    ]
    ids = np.hstack([as_matrix(batch["best"]), column_slice.ids[top_indices]])
    scores = np.hstack(
        [current_scores, np.take_along_axis(products, top_indices, axis=1)]
    )
    order = np.lexsort((ids, -scores))[:, :k]
    ids, scores = (
        np.take_along_axis(values, order, axis=1) for values in (ids, scores)
    )

    upper_bound = -np.inf
    if column_slice.next_length is not None:
        upper_bound = np.linalg.norm(vectors, axis=1) * column_slice.next_length
    return pa.record_batch(
        {
            "row_no": batch["row_no"],
            "vector": batch["vector"],
            "best": as_lists(ids),
            "scores": as_lists(scores),
            "is_settled": scores[:, -1] >= upper_bound,
        }
    )
