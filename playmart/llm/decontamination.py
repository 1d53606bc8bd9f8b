"""Benchmark contamination detection with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long
document that contains it. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al.,
2016), and each partition probes a document in blocks that are about as long as its items.

If a document contains ``c`` of an item's ``q`` shingles, at any positions, then one of its blocks of
``b`` shingles shares the item's minimum hash with probability at least ``c / (q + b - 1)``. Each
partition derives its number of hash functions from this bound. Every candidate is then verified by
computing its exact containment in the whole document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from playmart.llm import minhash
from playmart.llm.columns import document_key, unique_column_name
from playmart.llm.minhash import MISS_PROBABILITY, BandTable, Windows
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import apply_text_udf
from playmart.llm.words import SHINGLE_WORDS, Words, hash_shingles
from playmart.operators.frames import union_all
from playmart.session import spill

MIN_CONTAINMENT = 0.5
# An index of this much item text uses about 100 MB in every task.
INDEX_BYTES = 2**24

# Index overhead of one item's signature, expressed as equivalent bytes of text.
_ITEM_BYTES = 512
_BLOCK_IN_SMALLEST_ITEMS = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``item_id`` and ``containment`` of each match.

    An item of ``benchmark`` (``item_id``, ``text``) matches if the whole document contains at least
    ``min_containment`` of its distinct shingles, ignoring case and punctuation. An item with fewer
    than ``shingle_words`` words must occur in full. Matches are sorted by id.

    Null texts and texts without words never match, on either side. Duplicate items count once;
    identical texts with different ids, including null, all match. Duplicate documents are preserved,
    empty input gives empty output, an empty benchmark flags nothing, and existing columns with the
    output names are overwritten.

    Each task holds an index of about ``index_bytes`` of items. If all items fit in one index, the
    documents are scanned once without a shuffle. Otherwise they are scanned once per index and
    joined to their matches.
    """
    config = _SearchConfig(
        min_containment, shingle_words, miss_probability, index_bytes
    )
    matched = _with_matches(docs, "matches", benchmark, config)
    return matched.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the input columns unchanged."""
    matches_col = unique_column_name(docs, "matches")
    matched = _with_matches(
        docs, matches_col, benchmark, _SearchConfig(min_containment)
    )
    return matched.where(size(matches_col) == 0).drop(matches_col)


@dataclass(frozen=True)
class _SearchConfig:
    containment: float
    shingle_words: int = SHINGLE_WORDS
    miss_chance: float = MISS_PROBABILITY
    index_bytes: int = INDEX_BYTES


@dataclass(frozen=True)
class _SizePartition:
    """Items whose sets of ``width``-word shingles differ in size by less than a factor of two."""

    width: int
    block: int
    item_numbers: np.ndarray
    sets: Ragged
    needed: np.ndarray
    table: BandTable

    def search(self, shingles: Ragged) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, containment) for each match in a batch of shingled texts."""
        blocks = Windows.over(shingles, self.block, self.block)
        for text_idx, candidates in self.table.candidates(
            blocks, shingles.values, blocks.owners
        ):
            candidate_sets = self.sets.take(candidates)
            overlaps = minhash.count_shared_shingles(
                candidate_sets, np.sort(shingles.row(text_idx))
            )
            for i in np.flatnonzero(overlaps >= self.needed[candidates]):
                yield text_idx, self.item_numbers[candidates[i]], overlaps[i] / len(
                    candidate_sets.row(i)
                )


@dataclass(frozen=True)
class _Index:
    item_ids: pa.Array
    partitions: list[_SizePartition]

    @classmethod
    def of(cls, items: pa.Table, config: _SearchConfig) -> "_Index":
        words = Words.plain(items["text"].combine_chunks()).hashes()
        widths = np.minimum(words.lengths, config.shingle_words)
        sizes = hash_shingles(words, config.shingle_words).distinct().lengths
        size_buckets = 2 ** np.log2(np.maximum(sizes, 1)).astype(np.int64)
        partitions = []
        for width, min_size in np.unique(
            [widths[widths > 0], size_buckets[widths > 0]], axis=1
        ).T.tolist():
            item_indices = np.flatnonzero(
                (widths == width) & (size_buckets == min_size)
            )
            shingle_sets = hash_shingles(words.take(item_indices), width).distinct()
            min_overlaps = minhash.shingles_needed(
                shingle_sets.lengths, config.containment
            )
            block_size = _BLOCK_IN_SMALLEST_ITEMS * min_size - 1
            collision_probability = np.min(
                min_overlaps / (shingle_sets.lengths + block_size - 1)
            )
            num_bands = minhash.bands_needed(collision_probability, config.miss_chance)
            table = BandTable.of(shingle_sets, np.arange(len(shingle_sets)), num_bands)
            partitions.append(
                _SizePartition(
                    width, block_size, item_indices, shingle_sets, min_overlaps, table
                )
            )
        return cls(items["item_id"].combine_chunks(), partitions)

    def search(self, texts: pa.Array) -> pa.ListArray:
        words = Words.plain(texts).hashes()
        shingles_by_width = {
            width: hash_shingles(words, width)
            for width in {p.width for p in self.partitions}
        }
        results = sorted(
            match
            for p in self.partitions
            for match in p.search(shingles_by_width[p.width])
        )
        text_indices, item_indices, containment = np.reshape(results, (-1, 3)).T
        fields = [
            self.item_ids.take(item_indices.astype(np.int64)),
            pa.array(containment),
        ]
        offsets = text_indices.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return pa.ListArray.from_arrays(offsets, matches)


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, config: _SearchConfig
) -> DataFrame:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_shards = math.ceil(total_bytes / config.index_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id {id_type}, containment double>>"

    def search_shard(shard_id: int) -> Column:
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        return apply_text_udf(_Index.of(shard.toArrow(), config).search, return_type)

    if num_shards == 1:
        return docs.withColumn(output_col, sort_array(search_shard(0)))
    join_key = unique_column_name(docs, "key")
    keyed = docs.withColumn(join_key, document_key())
    shard_matches = (
        keyed.select(join_key, explode(search_shard(i)).alias(output_col))
        for i in range(num_shards)
    )
    matches = (
        union_all(map(spill, shard_matches))
        .groupBy(join_key)
        .agg(collect_set(output_col).alias(output_col))
    )
    joined = (
        keyed.drop(output_col).join(spill(matches), join_key, "left").drop(join_key)
    )
    return joined.withColumn(
        output_col, sort_array(coalesce(output_col, array().cast(return_type)))
    )
