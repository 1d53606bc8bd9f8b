"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-document pooling.

Each term has a fixed, sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so terms used in similar contexts get similar vectors.
The sums are integers, so tasks can accumulate them in a single pass and in any order.

Each word maps to two terms: its spelling and its shape, which generalizes to unseen words. The most
frequent spellings get dedicated rows, and the rest are hashed into out-of-vocabulary (OOV) buckets.
The caller sets both sizes, so memory use does not grow with vocabulary size or word frequency.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from playmart.llm.ragged import Ragged, generate_hash_seeds
from playmart.llm.tasks import releasing, iter_text_slices
from playmart.llm.words import Words, hash_shingles
from playmart.operators.vectors import normalize_rows

DIMENSIONS = 48
FEATURES = 2 * (DIMENSIONS + 1) + 4
VOCAB_ROWS = 2**15
OOV_BUCKETS = 2**14

# Byte classes used to encode a word's shape. All other ASCII bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i + 1 for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 6, 9, 14, 24])

_NUM_SHAPES = _NUM_BYTE_CLASSES**3 * (len(_LENGTH_BIN_EDGES) + 1)
_INDEX_SIGNS = (1, -1, 1, -1)
_POOLING_BATCH_SIZE = 2**14
_COUNT_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class _Vocabulary:
    """Maps terms to row indices: ``frequent`` spelling hashes, then OOV buckets, then shapes."""

    frequent: pd.Index
    shared_rows: int

    def __len__(self) -> int:
        return len(self.frequent) + self.shared_rows + _NUM_SHAPES

    def terms(self, words: Words, hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the spelling id and shape id of each word.

        A shape encodes the word's length bin and the classes of its first, middle and last bytes.
        """
        shapes = np.searchsorted(
            _LENGTH_BIN_EDGES, words.ends - words.starts, side="right"
        )
        for positions in (
            words.starts,
            (words.starts + words.ends) // 2,
            words.ends - 1,
        ):
            shapes = shapes * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS.take(
                words.text.values.take(positions)
            )
        spellings = hashes.values.view(np.int64)
        vocab_ids = self.frequent.get_indexer(spellings)
        oov_ids = len(self.frequent) + spellings % self.shared_rows
        return (
            np.where(vocab_ids < 0, oov_ids, vocab_ids),
            len(self) - _NUM_SHAPES + shapes,
        )


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit-length vector per term."""

    table: np.ndarray
    vocabulary: _Vocabulary

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return a vector of ``FEATURES`` values per text, or zeros if the text has no words.

        The features are the mean spelling and shape vectors, their norms (higher for repetitive
        text), the log word count, and the ratios of distinct words, distinct trigrams and
        consecutively repeated words.
        """
        words = Words.as_written(texts)
        hashes = words.hashes()
        spelling_and_shape_ids = self.vocabulary.terms(words, hashes)
        means = [
            self._mean(Ragged(term_ids, words.offsets))
            for term_ids in spelling_and_shape_ids
        ]
        is_repeat = np.zeros(len(hashes.values), bool)
        is_repeat[1:] = (np.diff(hashes.values) == 0) & (np.diff(hashes.owners) == 0)
        trigrams = hash_shingles(hashes, 3)
        diversity_ratios = [
            hashes.distinct().lengths / np.maximum(hashes.lengths, 1),
            trigrams.distinct().lengths / np.maximum(trigrams.lengths, 1),
            hashes.where(is_repeat).lengths / np.maximum(hashes.lengths, 1),
        ]
        norms = [np.linalg.norm(mean, axis=1) for mean in means]
        log_word_counts = np.log1p(hashes.lengths)
        return np.column_stack(
            [*means, *norms, log_word_counts, *diversity_ratios]
        ).astype(np.float32)

    def _mean(self, term_ids: Ragged) -> np.ndarray:
        sums = np.zeros((len(term_ids), DIMENSIONS))
        for text_index, total in enumerate(sums):
            row = term_ids.row(text_index)
            for start in range(0, len(row), _POOLING_BATCH_SIZE):
                total += self.table.take(
                    row[start : start + _POOLING_BATCH_SIZE], axis=0
                ).sum(axis=0)
        return sums / np.maximum(term_ids.lengths, 1)[:, None]


def learn_word_vectors(
    docs: DataFrame, vocab_rows: int | None = VOCAB_ROWS, shared_rows: int = OOV_BUCKETS
) -> WordVectors:
    """Train word vectors on all words in the ``text`` column.

    The ``vocab_rows`` most frequent spellings get dedicated vectors. All others, including unseen
    ones, are hashed into ``shared_rows`` OOV buckets. If ``vocab_rows`` is None, every observed
    spelling gets a vector and each task holds the full vocabulary in memory. If the corpus has no
    words, terms keep their index vectors.
    """
    if shared_rows < 1:
        raise ValueError("unseen words need at least one shared row")
    vocabulary = _Vocabulary(_find_frequent_spellings(docs, vocab_rows), shared_rows)
    num_terms = len(vocabulary)
    vector_cols = [f"x{i}" for i in range(DIMENSIONS)]
    ddl = ", ".join(f"{name} bigint" for name in ["term", *vector_cols])
    partial_sums = docs.select("text").mapInArrow(
        releasing(partial(_sum_contexts, vocabulary)), ddl
    )
    totals = (
        partial_sums.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in vector_cols))
        .toArrow()
    )
    contexts = np.zeros((num_terms, DIMENSIONS))
    contexts[totals["term"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in vector_cols]
    )

    # All words share the same frequent neighbours, so remove that component to separate them.
    common_direction = normalize_rows(contexts.sum(axis=0, keepdims=True))
    contexts -= contexts @ common_direction.T * common_direction
    index_vectors = np.zeros_like(contexts)
    for axes, sign in zip(_index_vector_axes(num_terms), _INDEX_SIGNS):
        index_vectors[np.arange(num_terms), axes] += sign
    embeddings = normalize_rows(
        normalize_rows(contexts) + normalize_rows(index_vectors)
    )
    return WordVectors(embeddings.astype(np.float32), vocabulary)


def _find_frequent_spellings(docs: DataFrame, limit: int | None) -> pd.Index:
    """Return the top spelling hashes by exact corpus frequency, breaking ties by lowest hash."""
    ddl = "spelling bigint, uses bigint"
    partial_counts = docs.select("text").mapInArrow(releasing(_count_spellings), ddl)
    ranked = partial_counts.groupBy("spelling").agg(expr("sum(uses) AS uses"))
    ranked = ranked.orderBy(desc("uses"), "spelling")
    top_spellings = ranked if limit is None else ranked.limit(limit)
    return pd.Index(top_spellings.toArrow()["spelling"].to_numpy())


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        spellings, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
        return pa.record_batch({"spelling": spellings, "uses": counts})

    buffer = []
    for texts in iter_text_slices(batches):
        buffer.append(Words.as_written(texts).hashes().values.view(np.int64))
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def _index_vector_axes(num_terms: int) -> np.ndarray:
    """Return the axis of each signed index vector entry, with shape (signs, terms)."""
    return (
        (generate_hash_seeds(len(_INDEX_SIGNS) * num_terms) % DIMENSIONS)
        .astype(np.int64)
        .reshape(-1, num_terms)
    )


def _sum_contexts(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_terms = len(vocabulary)
    sums, index_axes = np.zeros(num_terms * DIMENSIONS, np.int64), _index_vector_axes(
        num_terms
    )
    for texts in iter_text_slices(batches):
        words = Words.as_written(texts)
        hashes = words.hashes()
        bigram_starts = np.flatnonzero(np.diff(hashes.owners) == 0)
        for term_ids in vocabulary.terms(words, hashes):
            left = term_ids.take(bigram_starts)
            right = term_ids.take(bigram_starts + 1)
            row_offsets = np.append(left, right) * DIMENSIONS
            neighbours = np.append(right, left)
            for axes, sign in zip(index_axes, _INDEX_SIGNS):
                np.add.at(sums, row_offsets + axes.take(neighbours), sign)
    sums = sums.reshape(num_terms, DIMENSIONS)
    nonzero_ids = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"term": nonzero_ids, **{f"x{i}": x for i, x in enumerate(sums[nonzero_ids].T)}}
    )
