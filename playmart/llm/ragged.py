"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of text batches."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> "Ragged":
        """Build one row of consecutive integers for each start and length."""
        shifts = starts + lengths - np.cumsum(lengths)
        return cls.with_lengths(
            np.arange(lengths.sum()) + shifts.repeat(lengths), lengths
        )

    @classmethod
    def of_utf8(cls, texts: pa.Array) -> "Ragged":
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self)).repeat(self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        value_indices = Ragged.ranges(starts, self.offsets[row_indices + 1] - starts)
        return Ragged(self.values[value_indices.values], value_indices.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        value_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[value_indices], np.searchsorted(value_indices, self.offsets)
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        return Ragged(values, self.offsets).where(is_run_start[:-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def generate_hash_seeds(count: int) -> np.ndarray:
    """Return deterministic pseudorandom 64-bit seeds, one per function in a hash family."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)
