"""Pack document pieces into training sequences with minimal padding."""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.columns import unique_column_name, with_struct_fields
from playmart.llm.complements import plan_sequences
from playmart.llm.ragged import Ragged
from playmart.llm.tokens import SEQUENCE_TOKENS
from playmart.operators.joins import lookup_join
from playmart.session import spill

# Large enough for a pool to hold many pieces of each length, so packing pools independently
# wastes less than one sequence per pool.
POOL_PIECES = 100_000

_PLACEMENTS_DDL = "row bigint, sequence_id bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Rows are hash-partitioned into pools
    of about ``pool_pieces``, so common lengths and long documents cannot cause skew. Each pool is
    packed by exact length complements, then by best fit. Only lengths are shuffled to the pools,
    not tokens.

    Pieces of equal length are ordered by the hash of their IDs, making reruns deterministic. Rows
    whose length is null, below 1 or above ``capacity`` get nulls. All other rows are placed,
    including duplicates and rows with null IDs. Empty input yields empty output, and existing
    columns with the output names are overwritten.
    """
    row_id_col = unique_column_name(pieces, "row")
    placement_col = unique_column_name(pieces, "place")
    indexed_pieces = spill(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    n_pieces = indexed_pieces.count()
    n_pools = max(math.ceil(n_pieces / pool_pieces), 1)
    valid_pieces = indexed_pieces.where(col("length").between(1, capacity)).select(
        col(row_id_col).alias("row"), "length", xxhash64("doc_id", "piece").alias("lot")
    )
    placements = (
        _assign_pools(valid_pieces, n_pools)
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLACEMENTS_DDL)
        .select(
            col("row").alias(row_id_col),
            struct("sequence_id", "offset").alias(placement_col),
        )
    )
    packed = lookup_join(
        indexed_pieces, spill(placements), row_id_col, "left", at_most=n_pieces
    )
    return with_struct_fields(packed, col(placement_col)).drop(
        row_id_col, placement_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, token ``ids`` and ``segments``.

    ``packed`` holds the packed pieces with their token ``ids``. Segments record the position of
    each piece, so attention can be masked at document boundaries.
    """
    segment = struct("offset", "length", "doc_id", "piece")
    sorted_parts = sort_array(collect_list(struct(segment.alias("segment"), "ids")))
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(expr("sum(length) AS length"), sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (head, tail) -> head || tail) AS ids",
            "parts.segment AS segments",
        )
    )


def _assign_pools(pieces: DataFrame, n_pools: int) -> DataFrame:
    """Assign a ``pool`` by hash. Rows with duplicate IDs are hashed by row ID to avoid skew."""
    if n_pools == 1:
        return pieces.withColumn("pool", lit(0).cast("bigint"))
    duplicate_keys = spill(pieces.groupBy("lot").count().where("count > 1"))
    joined = lookup_join(
        pieces, duplicate_keys, "lot", "left", at_most=duplicate_keys.count()
    )
    pool_id = expr(f"pmod(if(count IS NULL, lot, xxhash64(row)), {n_pools})")
    return joined.withColumn("pool", pool_id).drop("count")


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([(column, "ascending") for column in ("length", "lot", "row")])
    plan = plan_sequences(pool["length"].to_numpy(), capacity)
    slots = Ragged.with_lengths(
        np.fromiter(chain(*plan), np.int64), list(map(len, plan))
    )
    pool_offsets = np.cumsum(slots.values) - slots.values
    offsets = pool_offsets - pool_offsets[slots.offsets[:-1]].repeat(slots.lengths)
    # With pieces and slots both sorted by length, the n-th piece maps to the n-th slot.
    order = np.argsort(slots.values, kind="stable")
    sequence_ids = (pool["pool"][0].as_py() << 32) + slots.owners[order]
    return pa.table(
        {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets[order]}
    )
