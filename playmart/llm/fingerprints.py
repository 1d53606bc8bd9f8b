"""Order MinHash document fingerprints (Marcais et al., 2019), built from native column expressions.

MinHash treats a text as a set, so it cannot distinguish a reordered or repeated text from the
original. Order MinHash tags each k-mer with its occurrence number. Each coordinate selects the few
k-mers with the smallest hashes and hashes them together in text order. Two fingerprints match in a
coordinate only if the texts share those k-mers, with the same occurrence numbers and in the same
order, so similarity decreases with edit distance.

The hash functions are rotations of a single hash ring. Each k-mer is therefore hashed once instead
of once per coordinate, and a text of ``n`` words takes ``O(n log n)`` time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    expr,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playmart.functions.binding import let
from playmart.llm.columns import count_below

COORDINATES = 64

_DIGITS = 4
# The Thai to Myanmar scripts and the CJK blocks use no spaces, so each character counts as a word.
_WORD = r"[^\s\x{0E00}-\x{109F}\x{2E80}-\x{9FFF}]+|\S"
# A k-mer is packed into a long that sorts by hash: hash in the high 32 bits, position in the low 32.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


def with_fingerprints(docs: DataFrame, **options: int) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``; see ``order_minhash`` for the options.

    Duplicate rows are preserved, empty input gives empty output, and an existing ``fingerprint``
    column is overwritten. Requires no shuffle.
    """
    return docs.withColumn("fingerprint", order_minhash("text", **options))


def order_minhash(
    text: Column | str,
    coordinates: int = COORDINATES,
    kmer_words: int = 2,
    tuple_size: int = 2,
) -> Column:
    """Return the fingerprint of a whole text, with four hexadecimal digits per coordinate.

    A k-mer is a word plus up to ``kmer_words - 1`` following words; each coordinate selects
    ``tuple_size`` k-mers. Texts that differ only in whitespace have equal fingerprints. Null texts
    and texts without words get all zeros. Hash ties are broken by position, earliest first.
    """

    def compute_signature(words: Column) -> Column:
        ranked_kmers = let(_sorted_kmers(words, kmer_words), _rehash_by_occurrence)
        signature = let(
            ranked_kmers,
            lambda ring: _compute_coordinates(ring, coordinates, tuple_size),
        )
        return when(size(words) > 0, signature).otherwise("0" * _DIGITS * coordinates)

    return let(regexp_extract_all(text, lit(_WORD), 0), compute_signature)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching coordinates in two fingerprints, or null if either is null."""
    left_coords, right_coords = (
        regexp_extract_all(col, lit("." * _DIGITS), 0) for col in (left, right)
    )
    matches = zip_with(left_coords, right_coords, lambda a, b: a == b)
    return let(matches, lambda flags: size(array_remove(flags, False)) / size(flags))


def _sorted_kmers(words: Column, kmer_words: int) -> Column:
    """Return the packed k-mers, sorted by hash and then by position."""

    def encode_kmer(word: Column, position: Column) -> Column:
        next_words = (get(words, position + offset) for offset in range(1, kmer_words))
        return xxhash64(word, *next_words).bitwiseAND(_HASH_MASK).bitwiseOR(position)

    return sort_array(transform(words, encode_kmer))


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number and sort by the resulting hashes."""

    def rehash(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = index - count_below(kmers, kmer_hash)
        rehashed = xxhash64(kmer_hash, occurrence).bitwiseAND(
            _HASH_MASK
        ) + kmer.bitwiseAND(_POSITION_MASK)
        # Most k-mers are first occurrences, which keep their hash and skip the search.
        return when(get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(kmer)

    return sort_array(transform(kmers, rehash))


def _compute_coordinates(ring: Column, count: int, tuple_size: int) -> Column:
    """For each of ``count`` points on the hash ring, hash the k-mers that follow it, in text order."""

    def select_in_text_order(start: Column) -> Column:
        selected = (ring[(start + offset) % size(ring)] for offset in range(tuple_size))
        return sort_array(transform(array(*selected), _position_sort_key))

    def compute_coordinate(origin: Column) -> Column:
        ordered = let(count_below(ring, origin), select_in_text_order)
        hashed = xxhash64(
            origin, transform(ordered, lambda kmer: kmer.bitwiseAND(_POSITION_MASK))
        )
        return lpad(F.hex(hashed.bitwiseAND(16**_DIGITS - 1)), _DIGITS, "0")

    origins = ", ".join(
        f"{(2 * i + 1) * 2**63 // count - 2**63}L" for i in range(count)
    )
    return lower(
        array_join(transform(expr(f"array({origins})"), compute_coordinate), "")
    )


def _position_sort_key(kmer: Column) -> Column:
    """Swap the high and low 32 bits so that k-mers sort by position."""
    return shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32))
