"""MinHash signatures for text windows, and an LSH index for candidate lookup by band."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from playmart.llm.ragged import Ragged, find_run_starts, generate_hash_seeds

# False negative probability for a match exactly at the threshold. It is lower for closer matches.
MISS_PROBABILITY = 1e-6

_HASH_BATCH_SIZE = 2**17
_KEY_BATCH_SIZE = 2**19
_SLOTS_PER_KEY = 16


def bands_needed(
    collision_probability: float, miss_chance: float = MISS_PROBABILITY
) -> int:
    """Return the number of bands needed for a false negative rate of at most ``miss_chance``."""
    if collision_probability >= 1:
        return 1
    return math.ceil(math.log(miss_chance) / math.log1p(-collision_probability))


def shingles_needed(set_sizes: np.ndarray, containment: float) -> np.ndarray:
    """Return the minimum number of shared shingles for each set to reach ``containment``."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    return np.maximum(np.ceil(containment * set_sizes - 1e-9), 1).astype(np.int64)


@dataclass(frozen=True)
class Windows:
    """Windows over the rows of a ``Ragged``, as ``[starts, ends)`` ranges into its values."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, rows: Ragged, size: int, stride: int) -> "Windows":
        """Create sliding windows over each non-empty row. A row's last window may be shorter."""
        tail_lengths = np.maximum(rows.lengths - size, 0)
        steps = Ragged.ranges(
            0, (rows.lengths > 0) + (tail_lengths + stride - 1) // stride
        )
        row_indices = steps.owners
        starts = rows.offsets[row_indices] + stride * steps.values
        return cls(
            row_indices,
            starts,
            np.minimum(starts + size, rows.offsets[row_indices + 1]),
        )

    @classmethod
    def whole(cls, rows: Ragged, row_indices: np.ndarray) -> "Windows":
        """Create one window spanning each selected row. The rows must be non-empty."""
        return cls(
            row_indices, rows.offsets[row_indices], rows.offsets[row_indices + 1]
        )

    def take(self, indexer: np.ndarray | slice) -> "Windows":
        return Windows(self.owners[indexer], self.starts[indexer], self.ends[indexer])

    def band_keys(
        self, shingles: np.ndarray, bands: int, rows_per_band: int = 1
    ) -> np.ndarray:
        """Compute one LSH key per band and window.

        Windows with Jaccard similarity J collide in a band with probability ``J ** rows_per_band``.
        """
        keys = generate_hash_seeds(bands)[:, None].repeat(len(self.starts), axis=1)
        if not len(self.starts):
            return keys
        # Pad short windows with their last shingle, which does not affect the minimum.
        offsets = np.arange((self.ends - self.starts).max())[:, None]
        padded = shingles.take(np.minimum(self.starts + offsets, self.ends - 1)).astype(
            np.uint32
        )
        # Shingles are already hashed, so an odd multiplier is enough to permute them.
        multipliers = (
            (generate_hash_seeds(bands * rows_per_band) | 1)
            .astype(np.uint32)
            .reshape(-1, bands, 1, 1)
        )
        batch_size = max(_HASH_BATCH_SIZE // padded.size, 1)
        for batch in (
            slice(start, start + batch_size) for start in range(0, bands, batch_size)
        ):
            for row_multipliers in multipliers:
                keys[batch] *= 0x9E3779B97F4A7C15
                keys[batch] += (padded * row_multipliers[batch]).min(axis=1)
        return keys


@dataclass(frozen=True)
class BandTable:
    """An LSH index over the band keys of a bounded number of sets.

    Attributes:
        keys: The distinct band keys, sorted.
        members: For each key, the indices of the sets with that key.
        occupied: A bitmap indexed by a key's low bits, letting most probes skip the binary search.
    """

    bands: int
    rows_per_band: int
    keys: np.ndarray
    members: Ragged
    occupied: np.ndarray

    @classmethod
    def of(
        cls, sets: Ragged, set_indices: np.ndarray, bands: int, rows_per_band: int = 1
    ) -> "BandTable":
        keys = (
            Windows.whole(sets, set_indices)
            .band_keys(sets.values, bands, rows_per_band)
            .ravel()
        )
        occupied = np.zeros(2 ** (_SLOTS_PER_KEY * len(keys)).bit_length(), bool)
        occupied[keys & (len(occupied) - 1)] = True
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        members = Ragged(
            np.tile(set_indices, bands)[order], np.append(run_starts, len(keys))
        )
        return cls(bands, rows_per_band, keys[order][run_starts], members, occupied)

    def candidates(
        self, windows: Windows, shingles: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query ID with the indexed sets that share a band key with any of its windows.

        ``query_ids`` holds the query ID of each window, in ascending order. Candidates are
        materialised one query at a time, since a key may be shared by many windows and many sets.
        """
        hits = [np.empty(0, np.int64)]
        batch_size = max(_KEY_BATCH_SIZE // self.bands, 1)
        for start in range(0, len(query_ids), batch_size):
            batch = windows.take(slice(start, start + batch_size))
            keys = batch.band_keys(shingles, self.bands, self.rows_per_band).ravel()
            slots = keys.view(np.int64) & (len(self.occupied) - 1)
            probe_indices = np.flatnonzero(self.occupied.take(slots))
            positions = self.keys.searchsorted(keys[probe_indices])
            is_hit = self.keys.take(positions, mode="clip") == keys[probe_indices]
            queries = query_ids[start + probe_indices % len(batch.starts)]
            hits.append(np.unique((queries << 32 | positions)[is_hit]))
        queries, positions = np.divmod(np.unique(np.concatenate(hits)), 2**32)
        run_starts = find_run_starts(queries)
        for query_id, key_indices in zip(
            queries[run_starts].tolist(), np.split(positions, run_starts[1:])
        ):
            yield query_id, np.unique(self.members.take(key_indices).values)


def count_shared_shingles(sets: Ragged, sorted_shingles: np.ndarray) -> np.ndarray:
    """Return each set's exact overlap count with ``sorted_shingles``, which must be non-empty."""
    is_shared = (
        sorted_shingles.take(sorted_shingles.searchsorted(sets.values), mode="clip")
        == sets.values
    )
    return sets.where(is_shared).lengths
