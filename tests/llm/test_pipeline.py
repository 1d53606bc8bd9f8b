"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import corpus
from playmart.llm.tokens import resolve_tokenizer_path
from playmart.session import spill
from tests.llm.support import replace_words, make_df, prose, write_corpus
from tests.support.compare import to_tuples

FOOTER = "Follow us for more"
ITEM = prose("item", 25)
CLEAN_DOCS = {n: prose(n, 150) for n in range(40)}
SPAM_DOCS = {n: f"$$$ WIN {n} NOW!!! " * n for n in range(40, 60)}
DUPLICATE_DOCS = {60: CLEAN_DOCS[20], 61: replace_words(CLEAN_DOCS[21], 1, 2)}
CONTAMINATED_DOCS = {62: f"{prose(62)} {ITEM} {prose(63)}"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | {n: f"{CLEAN_DOCS[n]}\n{FOOTER}" for n in range(10)}
        | SPAM_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "aa", f"site {n % 8}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n in CLEAN_DOCS)) for n in range(0, 60, 2)],
        benchmark=[(1, ITEM)],
    )


def test_output_sequences_contain_exactly_the_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert texts == CLEAN_DOCS | {0: f"{CLEAN_DOCS[0]}\n{FOOTER}"}


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    conflicting_columns = dict.fromkeys(
        ["score", "key", "n_lines", "kept", "matches"], lit("own")
    )
    docs = corpus.read_documents(spark, folder).withColumns(conflicting_columns)
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, [SPAM_DOCS, {}, DUPLICATE_DOCS, CONTAMINATED_DOCS]
    ):
        input_df, docs = docs, spill(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in rows
        } == {*expected_dropped}
        assert all(
            row.n_chars == len(row.text) and row[5:] == ("own",) * 5 for row in rows
        )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    unlabelled_dir = write_corpus(tmp_path)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(4, 100_000)),
    ]
    docs = make_df(spark, "documents", rows)
    for _, stage in corpus_pipeline.STAGES:
        docs = spill(stage(spark, docs, unlabelled_dir))
    packed_doc_ids = to_tuples(
        docs.where("piece = 0").orderBy("doc_id").select("doc_id")
    )
    assert packed_doc_ids == [(None,), (1,), (2,), (3,), (4,)]


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
