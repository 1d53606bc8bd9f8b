"""Exact comparison of candidate documents, in tiles of bounded size regardless of data skew."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, xxhash64

from playmart.llm.ragged import Ragged
from playmart.llm.words import Words, hash_shingles
from playmart.operators.joins import lookup_join
from playmart.session import get_shuffle_partitions, spill

# A task needs about 100 bytes of memory per shingle in its current tile.
TILE_SHINGLES = 750_000

# Per-document overhead, measured in shingles, which limits the number of documents per tile.
_DOCUMENT_SHINGLES = 100
_TILE_ASSIGNMENTS_DDL = "tile bigint, node bigint, is_guest boolean, label bigint, n_shingles bigint, joined bigint"


@dataclass(frozen=True)
class Comparison:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``."""

    similarity: Fraction
    shingle_words: int
    tile_shingles: int = TILE_SHINGLES

    def sets(self, texts: pa.Array) -> Ragged:
        words = Words.as_written(pc.ascii_lower(texts))
        return hash_shingles(words.hashes(), self.shingle_words).distinct()

    def connect(self, tile: pa.Table) -> pa.Table:
        """Find a tile's connected components, replacing ``text`` with their label, ``joined``."""
        tile = tile.sort_by([("is_guest", "ascending"), ("label", "ascending")])
        sets = self.sets(tile["text"].combine_chunks())
        labels = tile["label"].to_numpy()
        _, first_rows, label_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        roots = first_rows[label_indices]
        sizes = sets.lengths
        differences = _Differences.of(sets)
        numerator, denominator = self.similarity.as_integer_ratio()
        for row in range(len(sets)):
            # Skip the first row's component: its missing edges are found from the other endpoint.
            if roots[row] == 0:
                continue
            diff_sizes = differences.from_set(row)
            union_sizes = (sizes[row] + sizes + diff_sizes) // 2
            linked_roots = roots[
                (union_sizes - diff_sizes) * denominator >= union_sizes * numerator
            ]
            is_merged = np.zeros(len(sets), bool)
            is_merged[linked_roots] = True
            roots[is_merged[roots]] = linked_roots.min()
        return tile.drop_columns("text").append_column(
            "joined", pa.array(labels[roots])
        )


def meet(
    anchors: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    comparison: Comparison,
    node_count: int,
) -> DataFrame:
    """Compare each group's candidates with its anchors, and with each other within a tile.

    ``anchors`` and ``candidates`` both have ``meeting`` (the group key), ``node`` and ``label``;
    nodes that share a label are already known to be connected. ``candidates`` also has
    ``n_shingles``. ``texts`` has the ``text`` and ``n_shingles`` of all ``node_count`` nodes. A
    group may have any number of candidates: they are hash-partitioned into tiles, and the group's
    anchors are replicated to each tile.

    Returns one row per tile assignment, with ``tile``, ``is_guest`` (true for candidates) and
    ``joined``, the label of the node's connected component within the tile. A component that
    contains an anchor takes an anchor's label.
    """
    weight = F.sum(col("n_shingles") + _DOCUMENT_SHINGLES)
    tile_count = least(ceil(weight / comparison.tile_shingles), count("*")).alias(
        "tiles"
    )
    oversized_groups = candidates.groupBy("meeting").agg(tile_count).where("tiles > 1")

    def assign_tiles(
        df: DataFrame, is_candidate: bool, partition_expr: str
    ) -> DataFrame:
        with_tile_counts = lookup_join(
            df, oversized_groups, "meeting", "left", at_most=node_count
        )
        return with_tile_counts.fillna(1, "tiles").selectExpr(
            "meeting",
            "node",
            "label",
            f"{is_candidate} AS is_guest",
            f"{partition_expr} AS part",
        )

    assignments = assign_tiles(
        anchors, False, "explode(sequence(0, tiles - 1))"
    ).unionByName(assign_tiles(candidates, True, "pmod(xxhash64(node), tiles)"))
    return spill(
        assignments.join(texts, "node")
        .withColumn("tile", xxhash64("meeting", "part"))
        .select("tile", "node", "is_guest", "label", "n_shingles", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: comparison.connect(tile), _TILE_ASSIGNMENTS_DDL)
    )


@dataclass(frozen=True)
class _Differences:
    """Shingle sets stored as deltas from the shingles present in a majority of the sets.

    The symmetric difference of two sets equals that of their deltas. Near-duplicates have small
    deltas that rarely overlap, so comparing one set with thousands scans only a few short posting
    lists. ``departures`` holds each set's delta, and ``departing`` is its inverted index.
    """

    departures: Ragged
    departing: Ragged
    counts: np.ndarray

    @classmethod
    def of(cls, sets: Ragged) -> "_Differences":
        _, shingle_ids, doc_freqs = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_common = 2 * doc_freqs > len(sets)
        row_indices = sets.owners
        common_ids = np.flatnonzero(is_common)
        is_rare = ~is_common[shingle_ids]
        is_missing = np.ones((len(sets), len(common_ids)), bool)
        is_missing[
            row_indices[~is_rare], (np.cumsum(is_common) - 1)[shingle_ids[~is_rare]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        delta_rows = np.append(row_indices[is_rare], missing_rows)
        delta_shingles = np.append(shingle_ids[is_rare], common_ids[missing_cols])
        deltas = _group_by_row(delta_shingles, delta_rows, len(sets))
        return cls(
            deltas,
            _group_by_row(delta_rows, delta_shingles, len(doc_freqs)),
            deltas.lengths,
        )

    def from_set(self, index: int) -> np.ndarray:
        """Return the size of the symmetric difference between set ``index`` and every set."""
        matching_rows = self.departing.take(self.departures.row(index)).values
        overlap_sizes = np.bincount(matching_rows, minlength=len(self.counts))
        return self.counts[index] + self.counts - 2 * overlap_sizes


def _group_by_row(
    values: np.ndarray, row_indices: np.ndarray, row_count: int
) -> Ragged:
    sorted_values = values[np.argsort(row_indices, kind="stable")]
    return Ragged.with_lengths(
        sorted_values, np.bincount(row_indices, minlength=row_count)
    )
