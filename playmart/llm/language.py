"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language. The AND of an n-gram's three slots is
thus a bitmask of all languages that contain it, at the cost of a single filter lookup. A text is
assigned the language with the most hits, after correcting for the expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, shiftright

from playmart.llm.columns import hash_to_unit_interval, with_struct_fields
from playmart.llm.ragged import Ragged, mix64
from playmart.llm.tasks import SLICE_BYTES, apply_text_udf, slice_by_bytes
from playmart.operators.frames import literal_frame
from playmart.session import spill

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# More distinct labels than this are treated as an input error. This many filters use 128 MB.
MAX_LANGUAGES = 512

_PROBES = 3
_PROBE_BITS = 21
_COUNT_SLICE_BYTES = 2**21
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``planes[i // 8, slot]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def popcounts(self, code_points: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit count per filter, and its total n-gram count."""
        hits = np.zeros((len(code_points), len(self.planes), 8))
        totals = np.zeros(len(code_points))
        slot_mask = self.planes.shape[1] - 1
        for ngrams in _hash_ngrams(code_points):
            totals += ngrams.lengths
            hashes, bin_offsets = ngrams.values.view(np.int64), ngrams.owners * 256
            probes = [(hashes >> (i * _PROBE_BITS)) & slot_mask for i in range(_PROBES)]
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(code_points)
                )
                hits[:, plane_idx] += (
                    mask_counts.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE
                )
        return hits.reshape(len(code_points), -1)[:, : len(self.languages)], totals

    def coverage(self, code_points: Ragged) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        A filter matches its true members plus a fraction ``fp_rate`` of all other n-grams. This
        corrects for those false positives, so that a fuller filter has no advantage.
        """
        hits, totals = self.popcounts(code_points)
        hit_rate = hits / np.maximum(totals, 1)[:, None]
        fp_rate = self.false_positive_rates
        return np.clip((hit_rate - fp_rate) / np.maximum(1 - fp_rate, 1e-9), 0, 1)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        code_points, has_letter = _normalise_texts(texts)
        # Pad with two zero columns so that the top two scores exist with fewer than two languages.
        coverage = (
            np.pad(self.coverage(code_points), [(0, 0), (0, 2)]) * has_letter[:, None]
        )
        second_best, best = np.sort(coverage, axis=1)[:, -2:].T
        best_idx = np.where(has_letter, coverage.argmax(axis=1), len(self.languages))
        margin = np.divide(
            best - second_best, best, out=np.zeros(len(best)), where=best > 0
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, margin, best], ["lang_pred", "score", "coverage"]
        )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``coverage`` to every row, based only on its full ``text``.

    ``coverage`` is the fraction of the text's n-grams found in the predicted language, and ``score``
    is its relative margin over the second-best language; both range from 0 to 1. A text that is null
    or has no letters gets ``und`` with zeros, as does every text if no language was trained. Ties go
    to the language whose name sorts first. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are overwritten. Requires no shuffle.
    """
    return_type = "struct<lang_pred: string, score: double, coverage: double>"
    return with_struct_fields(docs, apply_text_udf(filters.identify, return_type))


def train_language_filters(
    labelled: DataFrame,
    texts_per_language: int = 5_000,
    min_frequency: float = 5e-7,
    min_ratio: float = 0.25,
    slot_bits: int = _PROBE_BITS,
) -> LanguageFilters:
    """Train the filters on ``text`` and ``lang``. Rows where either is null contribute no n-grams.

    Args:
        texts_per_language: Target sample size. A language with more texts is downsampled to this
            many on average, by a hash of the text. Duplicate texts count once.
        min_frequency: Minimum relative frequency of an n-gram in a language's sample for it to be
            added to that language's filter. This bounds the filter's fill ratio.
        min_ratio: Minimum ratio of an n-gram's frequency to its highest frequency in any language.
            This excludes n-grams from foreign quotations, for example.
        slot_bits: Each filter has ``2**slot_bits`` slots. At most 21.
    """
    if not 1 <= slot_bits <= _PROBE_BITS:
        raise ValueError(f"slot_bits must be from 1 to {_PROBE_BITS}")
    labelled = labelled.select("lang", "text").where("lang IS NOT NULL")
    lang_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_rates = [
        {"lang": lang, "bit": bit, "rate": texts_per_language / count}
        for bit, (lang, count) in enumerate(lang_counts)
    ]
    sample_rates = literal_frame(
        labelled.sparkSession, sample_rates, "lang string, bit int, rate double"
    )
    sample = labelled.join(broadcast(sample_rates), "lang").where(
        hash_to_unit_interval("text") < col("rate")
    )
    ngrams = _select_distinctive_ngrams(
        sample.select("bit", "text").distinct(), min_frequency, min_ratio
    )
    planes = _build_bit_planes(ngrams, len(lang_counts), 2**slot_bits)
    fill_ratios = [
        np.mean(planes[bit // 8] >> (bit % 8) & 1) for bit in range(len(lang_counts))
    ]
    return LanguageFilters(
        tuple(lang for lang, _ in lang_counts), planes, np.array(fill_ratios) ** _PROBES
    )


def _select_distinctive_ngrams(
    sample: DataFrame, min_frequency: float, min_ratio: float
) -> DataFrame:
    """Return one row per language (``bit``) and n-gram hash (``gram``) to insert into its filter."""
    partial_counts = sample.mapInArrow(_count_ngrams, "bit int, gram bigint, n bigint")
    counts = spill(partial_counts.groupBy("bit", "gram").agg(expr("sum(n) AS n")))
    totals = counts.groupBy("bit").agg(expr("sum(n) AS total"))
    return (
        counts.join(broadcast(totals), "bit")
        .selectExpr("bit", "gram", "n / total AS frequency")
        .where(col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .where(col("frequency") >= min_ratio * col("highest"))
    )


def _build_bit_planes(
    ngrams: DataFrame, num_languages: int, num_slots: int
) -> np.ndarray:
    """Set the filter bits for each n-gram. Only the fixed-size filters are collected to the driver."""
    probes = [
        shiftright("gram", i * _PROBE_BITS).bitwiseAND(num_slots - 1)
        for i in range(_PROBES)
    ]
    masks = (
        ngrams.select("bit", explode(array(*probes)).alias("slot"))
        .groupBy(expr(f"int((bit div 8) * {num_slots} + slot) AS place"))
        .agg(expr("smallint(bit_or(shiftleft(1, bit % 8))) AS mask"))
        .toArrow()
    )
    planes = np.zeros((num_languages // 8 + 1, num_slots), np.uint8)
    planes.put(masks["place"].to_numpy(), masks["mask"].to_numpy())
    return planes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bit in batch["bit"].unique():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["bit"], bit)), _COUNT_SLICE_BYTES
            ):
                for ngrams in _hash_ngrams(
                    _normalise_texts(texts)[0], _COUNT_SLICE_BYTES
                ):
                    hashes, counts = np.unique(
                        ngrams.values.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "bit": pa.repeat(bit, len(counts)),
                            "gram": hashes,
                            "n": counts,
                        }
                    )


def _normalise_texts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text as lowercase code points with one space around words, and whether it has a letter."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *map(len, padded)])
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point, char in zip(alphabet, map(chr, alphabet)):
        if category(char)[0] in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    normalised = char_map.take(code_points)
    keep_mask = normalised != _SPACE
    keep_mask[1:] |= normalised[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    return Ragged(normalised, offsets).where(keep_mask), has_letter


def _hash_ngrams(
    code_points: Ragged, chunk_size: int = SLICE_BYTES
) -> Iterator[Ragged]:
    """Yield each text's n-gram hashes, one n-gram length and at most ``chunk_size`` positions at a time."""
    for chunk_start in range(0, len(code_points.values), chunk_size):
        chunk = code_points.values[
            chunk_start : chunk_start + chunk_size + MAX_NGRAM_LENGTH
        ].astype(np.uint64)
        rolling_hashes = chunk
        starts = np.clip(code_points.offsets[:-1] - chunk_start, 0, chunk_size)
        for offset in range(1, MAX_NGRAM_LENGTH):
            rolling_hashes = rolling_hashes[:-1] * 0x100000001B3 + chunk[offset:]
            ends = np.clip(
                code_points.offsets[1:] - offset - chunk_start, starts, chunk_size
            )
            positions = Ragged.ranges(starts, ends - starts)
            yield Ragged(
                mix64(rolling_hashes.take(positions.values)), positions.offsets
            )
