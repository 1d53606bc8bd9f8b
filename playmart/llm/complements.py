"""Exact-fit bin packing, planned on a histogram of piece lengths.

Each sequence starts with the longest remaining piece. Its free capacity is looked up among the sums
of one, two and three available lengths, and a pattern that fits exactly is repeated as often as the
counts allow. Pieces without an exact fit are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

PackingPlan = list[list[int]]


def plan_sequences(lengths: np.ndarray, capacity: int) -> PackingPlan:
    """Pack lengths from 1 to ``capacity`` into few sequences, each totalling at most ``capacity``."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    # Pack exact pairs first: two pieces that fill a sequence are always part of some optimal packing.
    pair_plan, counts = pack_exact_fit(counts, capacity, most_parts=1)
    exact_plan, counts = pack_exact_fit(counts, capacity, most_parts=3)
    residuals = np.arange(capacity + 1).repeat(counts).tolist()
    return pair_plan + _pack_residuals(exact_plan, residuals, capacity)


def pack_exact_fit(
    counts: np.ndarray, capacity: int, most_parts: int
) -> tuple[PackingPlan, np.ndarray]:
    """Return sequences completed exactly by up to ``most_parts`` pieces, and the residual counts."""
    inventory = _PieceInventory(counts)
    exact_plan = []
    residual_counts = np.zeros_like(counts)
    for longest in np.flatnonzero(counts)[::-1].tolist():
        while inventory.counts[longest]:
            prefix = inventory.open(longest, capacity, most_parts)
            complement = inventory.complement(capacity - sum(prefix), most_parts)
            if complement is None or most_parts == 1 < len(prefix):
                np.add.at(residual_counts, prefix, 1 + inventory.take_again(prefix))
                continue
            for length in complement:
                inventory.take(length, 1)
            exact_plan += [prefix + complement] * (
                1 + inventory.take_again(prefix + complement)
            )
    return exact_plan, residual_counts


def pack_best_fit_decreasing(lengths: list[int], capacity: int) -> PackingPlan:
    """Assign each length, longest first, to the sequence where it leaves the least free capacity."""
    sequences, free_capacities = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(free_capacities, (length, 0))
        if position < len(free_capacities):
            free_capacity, sequence_idx = free_capacities.pop(position)
        else:
            free_capacity = capacity
            sequence_idx = len(sequences)
            sequences.append([])
        sequences[sequence_idx].append(length)
        insort(free_capacities, (free_capacity - length, sequence_idx))
    return sequences


def _pack_residuals(
    exact_plan: PackingPlan, residuals: list[int], capacity: int
) -> PackingPlan:
    """Add the residuals to the plan with best-fit decreasing.

    Exact fits may have used up the short pieces and left long ones that pack poorly. While the plan
    exceeds the lower bound, a growing number of exact-fit sequences is repacked with the residuals.
    """
    lower_bound = len(exact_plan) - (-sum(residuals) // capacity)
    best_plan = exact_plan + pack_best_fit_decreasing(residuals, capacity)
    num_repacked = 0
    while len(best_plan) > lower_bound and num_repacked < len(exact_plan):
        num_repacked = 2 * num_repacked + 8
        plan = exact_plan[num_repacked:] + pack_best_fit_decreasing(
            [*residuals, *chain(*exact_plan[:num_repacked])], capacity
        )
        best_plan = min(best_plan, plan, key=len)
    return best_plan


class _PieceInventory:
    """Piece counts by length, with lookup tables of the sums that one or two pieces can form.

    A triple is found by picking one length and looking up the remainder in the pair table.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._singles = (counts > 0).astype(np.int64)
        # Count ordered pairs of available lengths by sum. Pairing a length with itself needs two pieces.
        self._pairs = np.convolve(self._singles, self._singles)
        self._pairs[::2] -= counts == 1

    def take(self, length: int, count: int) -> None:
        old_count = self.counts[length]
        self.counts[length] = new_count = old_count - count
        self._pairs[2 * length] -= old_count > 1 >= new_count
        if old_count > 0 == new_count:
            self._singles[length] = 0
            self._pairs[length : length + len(self._singles)] -= 2 * self._singles

    def take_again(self, lengths: list[int]) -> int:
        """Remove this pattern of lengths as often as the counts allow and return the repeat count."""
        pattern = Counter(lengths)
        repeats = min(self.counts[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            self.take(length, count * repeats)
        return repeats

    def open(self, longest: int, capacity: int, most_parts: int) -> list[int]:
        """Start a sequence, taking pieces longest first while the gap is too large for a complement."""
        prefix, gap = [], capacity
        while longest and (not prefix or gap > most_parts * longest):
            if self.counts[longest]:
                self.take(longest, 1)
                prefix.append(longest)
                gap -= longest
            else:
                longest -= 1
        return prefix

    def complement(self, gap: int, most_parts: int) -> list[int] | None:
        """Return the fewest, most balanced available lengths that sum to ``gap``, or None.

        Balanced lengths conserve the shortest pieces, the only ones that can fill the smallest gaps.
        """
        if not gap:
            return []
        if self._singles[gap]:
            return [gap]
        if most_parts >= 2 and self._pairs[gap]:
            return self._pair(gap)
        return self._triple(gap) if most_parts >= 3 else None

    def _pair(self, total: int) -> list[int] | None:
        candidates = np.arange(total // 2, 0, -1)
        is_available = (self.counts[candidates] > 0) & (
            self.counts[total - candidates] > (2 * candidates == total)
        )
        if not is_available.any():
            return None
        length = int(candidates[is_available.argmax()])
        return [total - length, length]

    def _triple(self, total: int) -> list[int] | None:
        candidates = np.flatnonzero(self._singles[: total // 3 + 1])
        for shortest in candidates[self._pairs[total - candidates] > 0][::-1].tolist():
            # Reserve the third piece so that the pair cannot reuse it.
            self.counts[shortest] -= 1
            pair = self._pair(total - shortest)
            self.counts[shortest] += 1
            if pair:
                return [*pair, shortest]
        return None
