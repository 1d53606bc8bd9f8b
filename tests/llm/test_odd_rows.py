"""Operator edge cases: nulls, duplicates, long texts, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import col, lit

from playmart.llm.decontamination import find_contamination
from playmart.llm.fingerprints import with_fingerprints
from playmart.llm.language import identify_languages, train_language_filters
from playmart.llm.licenses import scan_licenses
from playmart.llm.lines import remove_boilerplate
from playmart.llm.main_text import default_block_tree, extract_main_text
from playmart.llm.near_duplicates import near_duplicate_classes
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import score_quality, train_quality_model
from playmart.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tests.llm.support import make_df, prose

ROWS = [
    (1, prose(1), "aa", "site", 1),
    (1, prose(1), "aa", "site", 1),
    (2, None, "bb", "site", None),
    (3, "", None, None, 0),
    (4, "x" * 1_000_000, "aa", "site", 1),
    (5, prose(5, 150_000), "bb", "other", 1),
    (None, None, None, None, None),
]
# Column names that the operators use internally and in their output.
INTERMEDIATE_COLUMNS = "key Fields cleaned blocks bit rate lines line site place node label row lot s".split()
OUTPUT_COLUMNS = "score lang_pred matches notices licenses fingerprint n_lines kept piece length".split()


def pack_first_chunks(docs):
    return pack_pieces(tokenize_documents(docs, resolve_tokenizer_path())).where(
        "piece = 0"
    )


OPERATORS = {
    "language": lambda docs: identify_languages(docs, train_language_filters(docs)),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.withColumn("quality", col("doc_id") % 2))
    ),
    "main text": lambda docs: extract_main_text(
        docs.withColumn("html", col("text")), default_block_tree(docs.sparkSession)
    ),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "lines": remove_boilerplate,
    "packing": lambda docs: pack_first_chunks(docs).drop("sequence_id", "offset"),
    "near duplicates": near_duplicate_classes,
    "fingerprints": with_fingerprints,
    "licenses": scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row_despite_column_conflicts(spark, name):
    conflicting_columns = dict.fromkeys(
        INTERMEDIATE_COLUMNS + OUTPUT_COLUMNS, lit("own")
    )
    result_df = OPERATORS[name](
        make_df(spark, "documents", ROWS).withColumns(conflicting_columns)
    )
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    assert [row["doc_id"] for row in rows] == [row[0] for row in ROWS]
    assert rows[0] == rows[1]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if "source" in result_df.columns:
        assert {row[column] for row in rows for column in INTERMEDIATE_COLUMNS} == {
            "own"
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_df(spark, "documents", [])).collect() == []
