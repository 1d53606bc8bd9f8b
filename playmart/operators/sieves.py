"""Bloom filter pruning to avoid shuffling wide rows that have no duplicate or join match."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    xxhash64,
    zeroifnull,
)

from playmart.session import spill

# Up to this row count, broadcasting the right side is cheaper than applying a Bloom filter.
UNSIFTED_ROWS = 100_000
# Size limit for broadcasting the hot-key rows of a larger right side.
POPULAR_BYTES = 32 * 2**20

_BLOOM_FILTER_WORDS = 2**20
_BYTES_PER_FIELD = 16
# Cap on demand (left rows per right row of a key), which bounds the size of its histogram.
_MAX_DEMAND = 10_000


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over any number of keys, stored in at most 2**20 64-bit words.

    There are no false negatives, even for null keys. False positives increase as the filter fills,
    so an exact check must follow. The key columns must have the same types on both sides.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Iterable[str]) -> "Sieve":
        return cls.of_hashes(df.select(_hash_key(key)))

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Iterable[str]) -> "Sieve":
        """Build a filter from the keys that occur more than once."""
        return cls.of_hashes(df.groupBy(_hash_key(key)).count().where("count > 1"))

    @classmethod
    def of_hashes(cls, hashes: DataFrame) -> "Sieve":
        """Build a filter from the ``xxhash64`` key hashes in the ``hash`` column."""
        word_index, mask = _bloom_word_and_mask(col("hash"))
        words = hashes.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
        return cls(broadcast(words))

    def split(self, df: DataFrame, key: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        word_index, mask = _bloom_word_and_mask(_hash_key(key))
        might_contain = (col("sieve_word") == word_index) & (
            col("sieve_bits").bitwiseAND(mask) == mask
        )
        return df.join(self.words, might_contain, "semi"), df.join(
            self.words, might_contain, "anti"
        )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``df.distinct()``, for wide, mostly unique rows that are cheap to rescan.

    For a row with a unique hash, only the hash is shuffled.
    """
    possible_duplicates, unique_rows = Sieve.of_repeated(df, df.columns).split(
        df, df.columns
    )
    return unique_rows.unionByName(possible_duplicates.distinct())


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Mapping[str, str],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply the left join ``join_fn``, shuffling only rows with cold keys present on both sides.

    Right rows with hot keys are broadcast, so left rows with a hot or unmatched key avoid the
    shuffle. Hashes are used only for routing; ``join_fn`` compares the actual keys.

    ``join_keys`` maps left to right equi-join columns. Both sides are scanned multiple times.
    """
    if right.count() <= UNSIFTED_ROWS:
        return join_fn(left, right)
    key_stats = spill(_compute_common_key_stats(left, right, join_keys))
    is_hot = col("demand") >= _find_broadcast_demand_threshold(key_stats)
    hot_hashes = broadcast(key_stats.where(is_hot).selectExpr("hash AS popular_hash"))
    hot_right = right.join(
        hot_hashes, _hash_key(join_keys.values()) == col("popular_hash"), "semi"
    )
    cold_key_filter = Sieve.of_hashes(key_stats.where(~is_hot))
    cold_left, remaining_left = cold_key_filter.split(left, join_keys)
    cold_right, _ = cold_key_filter.split(right, join_keys.values())
    return join_fn(cold_left, cold_right).unionByName(
        join_fn(remaining_left, broadcast(hot_right))
    )


def _compute_common_key_stats(
    left: DataFrame, right: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Return ``hash``, ``bytes`` and ``demand`` for each join key present on both sides.

    ``bytes`` estimates the size of the key's right rows. ``demand`` is its left rows per right row.
    """
    byte_lengths = (
        octet_length(name)
        for name, dtype in right.dtypes
        if dtype in ("string", "binary")
    )
    row_size = sum(
        map(zeroifnull, byte_lengths), lit(_BYTES_PER_FIELD * len(right.columns))
    )
    combined = left.select(_hash_key(join_keys)).unionByName(
        right.select(_hash_key(join_keys.values()), row_size.alias("size")),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "count_if(size IS NULL) AS lefts",
        "count(size) AS rights",
        "sum(size) AS bytes",
    )
    return (
        combined.groupBy("hash")
        .agg(*map(expr, agg_exprs))
        .where("lefts > 0 AND rights > 0")
        .selectExpr(
            "hash", "bytes", f"least(lefts div rights, {_MAX_DEMAND}) AS demand"
        )
    )


def _find_broadcast_demand_threshold(key_stats: DataFrame) -> int:
    """Return the lowest demand such that all right rows at or above it fit in the broadcast."""
    total_bytes = 0
    for demand, num_bytes in sorted(
        key_stats.groupBy("demand").sum("bytes").collect(), reverse=True
    ):
        total_bytes += num_bytes
        if total_bytes > POPULAR_BYTES:
            return demand + 1
    return 0


def _hash_key(key: Iterable[str]) -> Column:
    return xxhash64(*key).alias("hash")


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from a hash's low bits and three mask bits from its high bits."""
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(
        bit3
    )
