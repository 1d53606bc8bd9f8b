"""Detect license notices in documents using MinHash LSH over sliding windows.

Templates of similar length share a window size. Windows overlap by 50%, so a notice fits entirely
within one window even if it is 25% longer than its template. This gives a lower bound on the
Jaccard similarity of a matching window, which determines the number of bands. Candidate templates
are then verified by computing their exact containment in the window.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    lit,
    sort_array,
    try_element_at,
)

from playmart.llm import minhash
from playmart.llm.license_templates import CATEGORIES, TEMPLATES, Template
from playmart.llm.minhash import MISS_PROBABILITY, BandTable, Windows
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import apply_text_udf
from playmart.llm.words import Words, hash_shingles

MIN_CONTAINMENT = 0.8
SHINGLE_WORDS = 3

_ROWS_PER_BAND = 2
_STRETCH_FACTOR = 1.25
_VOCABULARY_SLOTS = 2**20
_NOTICE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_NOTICE_DDL = (
    "license string, category string, start bigint, end bigint, containment double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_chance: float = MISS_PROBABILITY,
) -> DataFrame:
    """Add ``notices``, their sorted distinct ``licenses``, and the strictest ``license_category``.

    A notice is a span anywhere in ``text`` containing at least ``min_containment`` of a template's
    three-word shingles, ignoring case, punctuation and line breaks. Each notice has ``license``,
    ``category``, ``containment``, and ``start`` and ``end`` offsets in code points. Overlapping
    notices resolve to the best-matching template, with ties broken by template order.

    Null texts, empty texts and texts without a notice get empty arrays and a null category.
    Duplicate rows are preserved, empty input yields empty output, and existing columns with the
    output names are overwritten. No shuffle is required.
    """
    scanner = _Scanner.of(templates, min_containment, miss_chance)
    scanned = docs.withColumn(
        "notices", apply_text_udf(scanner.scan, f"array<struct<{_NOTICE_DDL}>>")
    )
    matched_categories = array_intersect(
        lit(list(CATEGORIES)), col("notices")["category"]
    )
    return scanned.withColumns(
        {
            "licenses": sort_array(array_distinct(col("notices")["license"])),
            "license_category": try_element_at(matched_categories, lit(-1)),
        }
    )


class _Match(NamedTuple):
    """A verified template match spanning words ``first`` to ``last``, inclusive.

    Within a text, the best match sorts first. ``doubt`` is a penalty score: twice the number of
    missing shingles minus the number of shared shingles.
    """

    text_no: int
    doubt: int
    template_no: int
    first: int
    last: int
    containment: float


@dataclass(frozen=True)
class _TemplateGroup:
    """Templates whose lengths differ by less than a factor of two."""

    reach: int
    fewest_needed: int
    table: BandTable


@dataclass(frozen=True)
class _Scanner:
    templates: Sequence[Template]
    sets: Ragged
    needed: np.ndarray
    vocabulary: np.ndarray
    families: list[_TemplateGroup]

    @classmethod
    def of(
        cls, templates: Sequence[Template], min_containment: float, miss_chance: float
    ) -> "_Scanner":
        word_hashes = Words.plain(
            pa.array([t.text for t in templates], pa.string())
        ).hashes()
        if (word_hashes.lengths < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        if unknown := {template.category for template in templates} - set(CATEGORIES):
            raise ValueError(f"unknown categories: {sorted(unknown)}")
        shingles = hash_shingles(word_hashes, SHINGLE_WORDS)
        sets = shingles.distinct()
        size_classes = np.ceil(np.log2(shingles.lengths))
        min_shared = minhash.shingles_needed(sets.lengths, min_containment)
        groups = []
        for size_class in np.unique(size_classes):
            members = np.flatnonzero(size_classes == size_class)
            stride = math.ceil(_STRETCH_FACTOR * shingles.lengths[members].max())
            min_jaccard = np.min(
                (min_shared / (2 * stride + sets.lengths - min_shared))[members]
            )
            bands = minhash.bands_needed(min_jaccard**_ROWS_PER_BAND, miss_chance)
            table = BandTable.of(sets, members, bands, _ROWS_PER_BAND)
            groups.append(_TemplateGroup(stride, min_shared[members].min(), table))
        vocabulary = np.zeros(_VOCABULARY_SLOTS, bool)
        vocabulary[sets.values % _VOCABULARY_SLOTS] = True
        return cls(templates, sets, min_shared, vocabulary, groups)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.plain(texts)
        matches = sorted(self._matches(hash_shingles(words.hashes(), SHINGLE_WORDS)))
        notices = [[] for _ in range(len(texts))]
        for text_no, text_matches in groupby(matches, lambda match: match.text_no):
            selected = sorted(
                _drop_overlapping_matches(text_matches), key=lambda match: match.first
            )
            starts, ends = words.spans(
                text_no, [m.first for m in selected], [m.last for m in selected]
            )
            for match, start, end in zip(selected, starts, ends):
                license_id, category, _ = self.templates[match.template_no]
                notices[text_no].append(
                    (license_id, category, start, end, match.containment)
                )
        return pa.array(notices, pa.list_(_NOTICE))

    def _matches(self, shingles: Ragged) -> Iterator[_Match]:
        slots = shingles.values.view(np.int64) & (_VOCABULARY_SLOTS - 1)
        cumulative_hits = np.append(0, np.cumsum(self.vocabulary.take(slots)))
        for group in self.families:
            windows = Windows.over(shingles, 2 * group.reach, group.reach)
            # Windows with too few template shingles cannot match, so skip their signatures.
            hit_counts = cumulative_hits[windows.ends] - cumulative_hits[windows.starts]
            windows = windows.take(hit_counts >= group.fewest_needed)
            window_ids = np.arange(len(windows.starts))
            for window_id, candidates in group.table.candidates(
                windows, shingles.values, window_ids
            ):
                start = windows.starts[window_id]
                text_no = windows.owners[window_id]
                window = shingles.values[start : windows.ends[window_id]]
                yield from self._verified(
                    candidates, window, text_no, start - shingles.offsets[text_no]
                )

    def _verified(
        self, candidates: np.ndarray, window: np.ndarray, text_no: int, word_offset: int
    ) -> Iterator[_Match]:
        """Yield a match and its word span for each candidate meeting the containment threshold."""
        counts = minhash.count_shared_shingles(
            self.sets.take(candidates), np.sort(window)
        )
        is_match = counts >= self.needed[candidates]
        for template_no, n_shared in zip(
            candidates[is_match].tolist(), counts[is_match].tolist()
        ):
            template_set = self.sets.row(template_no)
            first, last = word_offset + _find_shortest_span(window, template_set)
            penalty = 2 * (len(template_set) - n_shared) - n_shared
            containment = n_shared / len(template_set)
            yield _Match(
                text_no,
                penalty,
                template_no,
                first,
                last + SHINGLE_WORDS - 1,
                containment,
            )


def _find_shortest_span(window: np.ndarray, template_set: np.ndarray) -> np.ndarray:
    """Return the first and last index of the shortest span covering all shared shingles.

    Licenses have phrases in common, so a longer span could extend into an adjacent notice that
    repeats them.
    """
    positions = np.flatnonzero(np.isin(window, template_set))
    shared_shingles = window[positions].tolist()
    n_distinct = len(set(shared_shingles))
    last_seen = {}
    spans = []
    for position, shingle in zip(positions.tolist(), shared_shingles):
        last_seen[shingle] = position
        if len(last_seen) == n_distinct:
            spans.append((min(last_seen.values()), position))
    return np.array(min(spans, key=lambda span: span[1] - span[0]))


def _drop_overlapping_matches(ranked_matches: Iterator[_Match]) -> Iterator[_Match]:
    """Drop matches with at least half their words already covered by accepted matches.

    ``ranked_matches`` must come from a single text and be sorted best first.
    """
    covered_positions = set()
    for match in ranked_matches:
        span = range(match.first, match.last + 1)
        if 2 * len(covered_positions.intersection(span)) < len(span):
            covered_positions.update(span)
            yield match
