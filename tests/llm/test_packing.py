"""Tests for tokenization against the reference tokenizer and for sequence packing round trips."""

import math
import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.complements import (
    pack_best_fit_decreasing,
    pack_exact_fit,
    plan_sequences,
)
from playmart.llm.packing import assemble_sequences, pack_pieces
from playmart.llm.queries import packed_pieces
from playmart.llm.tokens import Encoder, tokenize_documents, resolve_tokenizer_path
from tests.llm.support import make_documents_df, prose, run_sql
from tests.support.compare import to_multiset, to_tuples
from tests.support.rows import table

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'sté×ß1.<|>字😀\0",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        (actual,) = encoder.encode(pa.array(texts))
        for index, text in enumerate(texts):
            assert (
                list(actual.row(index))
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_token_ids_match()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30)))
def test_plan_assigns_each_chunk_once_within_capacity(lengths):
    plan = plan_sequences(np.array(lengths, int), 30)
    assert sorted(chain(*plan)) == sorted(lengths)
    assert all(0 < sum(sequence) <= 30 for sequence in plan)


@pytest.mark.parametrize(
    ("lengths", "is_full"),
    [
        ([70, 30], True),
        ([50], False),
        ([55, 24, 21], True),
        ([60, 20], False),
        ([40, 21, 20, 19], True),
        ([40, 20, 20, 20], True),
        ([40, 20, 20], False),
    ],
)
def test_exact_fit_fills_gap_with_up_to_three_available_chunks(lengths, is_full):
    full_sequences, remaining_counts = pack_exact_fit(
        np.bincount(lengths, minlength=101), 100, most_parts=3
    )
    assert list(map(sorted, full_sequences)) == [sorted(lengths)] * is_full
    assert remaining_counts.sum() == (0 if is_full else len(lengths))


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [51, 27, 26, 23, 23] * 60
    assert len(plan_sequences(np.array(lengths), 100)) == 90
    assert len(pack_best_fit_decreasing(lengths, 100)) == 110


@pytest.mark.parametrize("pool_pieces", [100, 100_000])
def test_documents_round_trip_through_packed_sequences(spark, ids_of, pool_pieces):
    texts = [None, "", " a" * 63, " a" * 64, prose(0, 3000)]
    texts += [prose(n, n % 40) for n in range(300)]
    chunks_df = tokenize_documents(
        make_documents_df(spark, texts), resolve_tokenizer_path(), capacity=64
    )
    packed_df = pack_pieces(chunks_df, 64, pool_pieces)
    sequences = assemble_sequences(packed_df).collect()
    restored = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for offset, length, doc_id, chunk_index in sequence.segments:
            restored[doc_id][chunk_index] = ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        first, *rest = (restored[doc_id][i] for i in range(len(restored[doc_id])))
        assert [*first, *chain(*rest)] == ids_of(text)
        assert all(len(chunk) == 64 for chunk in rest)
    assert len(sequences) <= 1.05 * sum(sequence.length for sequence in sequences) / 64
    assert to_multiset(
        pack_pieces(chunks_df.repartition(3), 64, pool_pieces)
    ) == to_multiset(packed_df)


def test_packs_corpus_contiguously_with_near_optimal_sequence_count(
    spark, medium_dir, ids_of
):
    texts = to_tuples(run_sql("SELECT doc_id, text FROM documents", medium_dir))
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    total_tokens = sum(map(len, ids.values()))
    for row in packed_pieces(spark, medium_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (sum(sequence_lengths.values()), max(sequence_lengths.values())) == (
        total_tokens,
        2048,
    )
    assert len(sequence_lengths) <= math.ceil(total_tokens / 2048) + 1


def test_packs_null_id_chunks_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(None, 0, 4)] * 300 + [(1, 0, None), (2, 0, 0), (3, 0, 9)]
    chunks_df = table(spark, "doc_id bigint, piece int, length bigint", rows)
    conflicting_df = chunks_df.selectExpr(
        "*", "'x' AS row", "'y' AS place", "'z' AS offset"
    )
    packed_rows = pack_pieces(conflicting_df, capacity=8, pool_pieces=50).collect()
    positions = {
        (row.sequence_id, row.offset) for row in packed_rows if row.length == 4
    }
    assert len(positions) == 300
    assert len({sequence_id >> 32 for sequence_id, _ in positions}) == 7
    assert [row.sequence_id for row in packed_rows if row.length != 4] == [None] * 3
    assert {(row.row, row.place) for row in packed_rows} == {("x", "y")}
