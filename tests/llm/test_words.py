"""Tests for vectorised word splitting and shingling against a pure Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.tasks import slice_by_bytes
from playmart.llm.words import Words, hash_shingles

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "abcdefgh",
    "\0",
    "\N{NO-BREAK SPACE}",
    " ",
    " ",
    "\n",
    "\v",
    "字",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes = hash_shingles(
        Words.as_written(pa.array(["", *texts], pa.string())[1:]).hashes(), width
    )
    pairs = set()
    for index, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        count = max(len(words) - width + 1, bool(words))
        shingles = [tuple(words[i : i + width]) for i in range(count)]
        pairs.update(zip(shingles, hashes.row(index).tolist(), strict=True))
        assert hashes.distinct().row(index).tolist() == sorted(
            set(hashes.row(index).tolist())
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_normalized_words_ignore_case_and_punctuation_and_preserve_spans():
    text = "“İst—ÉTÉ”, 4.0_x"
    words = Words.plain(pa.array(["ist été 4 0 x", text]))
    assert words.hashes().row(0).tolist() == words.hashes().row(1).tolist()
    starts, ends = words.spans(1, [0, 1], [0, 3])
    assert [text[start:end] for start, end in zip(starts, ends)] == ["İst", "ÉTÉ”, 4.0"]


def test_slice_by_bytes_preserves_whole_texts_and_order():
    texts = [None, "x" * 5000, *["y" * 100] * 50, ""]
    slices = list(slice_by_bytes(pa.array(texts), 2000))
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert max(map(len, slices)) <= 8
