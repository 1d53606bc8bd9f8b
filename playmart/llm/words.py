"""Tokenize batches of text and compute 64-bit word and shingle hashes."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.ragged import Ragged, mix64

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _make_separator_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


_WHITESPACE_TO_SPACE = _make_separator_table(string.whitespace)
_PUNCTUATION_TO_SPACE = _make_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, as UTF-8 byte offsets. A null text has no words.

    Attributes:
        text: The bytes of each text, followed by a space.
        starts: The start byte offset of each word (inclusive).
        ends: The end byte offset of each word (exclusive).
        offsets: The index of each text's first word, followed by the total word count.
    """

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, preserving case and punctuation."""
        return cls._split(texts, _WHITESPACE_TO_SPACE)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of Unicode letters, marks and digits."""
        lowercased = pc.utf8_lower(texts)
        normalized = pc.replace_substring_regex(
            lowercased, r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls._split(normalized, _PUNCTUATION_TO_SPACE)

    @classmethod
    def _split(cls, texts: pa.Array, separator_table: bytes) -> "Words":
        raw = Ragged.of_utf8(texts)
        delimited = (
            np.insert(raw.values, raw.offsets[1:], _SPACE)
            .tobytes()
            .translate(separator_table)
        )
        text = Ragged.with_lengths(np.frombuffer(delimited, np.uint8), raw.lengths + 1)
        boundaries = np.flatnonzero(np.diff(text.values != _SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(text, starts, ends, np.searchsorted(starts, text.offsets))

    def hashes(self) -> Ragged:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        padded = np.append(self.text.values, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.text.values), "<u8", padded, strides=1)
        chunks = Ragged.ranges(0, (self.ends - self.starts + 7) >> 3)
        word_indices = chunks.owners
        chunk_starts = self.starts[word_indices] + 8 * chunks.values
        remaining_bytes = (self.ends[word_indices] - chunk_starts).view(np.uint64)
        chunk_values = uint64_windows[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        sums = np.cumsum(mix64(chunk_values + remaining_bytes * _HASH_MULTIPLIER))[
            chunks.offsets[1:] - 1
        ]
        return Ragged(np.diff(sums, prepend=np.uint64(0)), self.offsets)

    def spans(
        self, text_index: int, first_words: Sequence[int], last_words: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges in one text to start and end code point offsets."""
        byte_offset = self.text.offsets[text_index]
        word_offset = self.offsets[text_index]
        continuation_offsets = np.flatnonzero(self.text.row(text_index) & 0xC0 == 0x80)
        starts = self.starts[word_offset + first_words] - byte_offset
        ends = self.ends[word_offset + last_words] - byte_offset
        return starts - continuation_offsets.searchsorted(
            starts
        ), ends - continuation_offsets.searchsorted(ends)


def hash_shingles(word_hashes: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash each ``width``-word shingle in text order. Shorter non-empty texts yield one shingle."""
    word_counts = word_hashes.lengths
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(word_hashes.values, word_hashes.offsets[1:].repeat(width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + num_windows]
    text_starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(len(word_hashes))
    shingle_starts = Ragged.ranges(
        text_starts, np.maximum(word_counts - width + 1, word_counts > 0)
    )
    return Ragged(mix64(window_hashes[shingle_starts.values]), shingle_starts.offsets)
