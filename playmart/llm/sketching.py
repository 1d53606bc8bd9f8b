"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

A sketch has ``t`` bins, each holding the minimum value assigned to it. Every round uses a new hash
function to map each element to a bin and to a value greater than any from earlier rounds, so the
sketch is final once all bins are filled. The first ``t`` rounds pick bins at random. Round
``t + i`` maps every element to bin ``i``, which ensures that even a singleton set fills all bins.

Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets,
and the number of matching bins satisfies the same Chernoff bounds as ``t`` independent MinHashes.
However, a set of ``n`` elements needs only about ``n + t log t`` hashes instead of ``n t``.
"""

import numpy as np

from playmart.llm.ragged import Ragged, mix64, generate_hash_seeds

EMPTY_BIN = np.uint64(2**64 - 1)

_VALUE_BITS = 48


def compute_similarity_sketches(sets: Ragged, bins: int) -> np.ndarray:
    """Return one sketch of ``bins`` values per set. Only empty sets yield ``EMPTY_BIN`` values."""
    sketches = np.full((len(sets), bins), EMPTY_BIN)
    round_seeds = generate_hash_seeds(2 * bins)
    pending_rows = np.flatnonzero(sets.lengths)
    next_round = 0
    while len(pending_rows):
        # Extra rounds don't affect the result, so batch more rounds as fewer sets remain.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * bins), dtype=np.uint64
        )[:, None]
        elements = sets.take(pending_rows)
        hashes = mix64(elements.values + round_seeds[rounds])
        bin_indices = np.where(
            rounds < bins, (hashes >> 32) * bins >> 32, rounds % bins
        )
        values = rounds << _VALUE_BITS | hashes & (2**_VALUE_BITS - 1)
        flat_indices = (pending_rows * bins).repeat(
            elements.lengths
        ) + bin_indices.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        pending_rows = pending_rows[sketches[pending_rows].max(axis=1) == EMPTY_BIN]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Split each sketch into equal-sized LSH bands and return one hash per band."""
    salted = mix64(sketches + generate_hash_seeds(sketches.shape[1]))
    return salted.reshape(len(sketches), bands, -1).sum(axis=2).view(np.int64)
