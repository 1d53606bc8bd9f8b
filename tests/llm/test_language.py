"""Tests for language identification: held-out accuracy and language filter behavior."""

import string
import zlib
from random import Random

import numpy as np
import pytest

from playmart.llm.language import identify_languages, train_language_filters
from playmart.llm.queries import document_languages
from tests.llm.support import (
    column,
    make_documents_df,
    make_df,
    prose,
    run_sql,
    write_corpus,
)
from tests.support.compare import to_tuples

# With twelve languages, each slot's bitmask needs a second byte.
LANGUAGES = {
    f"l{lang_index:02}": [
        "".join(Random(lang_index * 99 + i).choices(alphabet, k=2)) for i in range(20)
    ]
    for lang_index, alphabet in enumerate(
        [string.ascii_lowercase] * 10 + ["абвгдеклмн", "山川田人口"]
    )
}


def make_labelled_documents(spark, docs_per_language=20):
    rows = [
        (0, prose(seed, 100, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(docs_per_language)
    ]
    return make_df(spark, "documents", [*rows, (0, None, "l00"), (0, "ka ri", None)])


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(make_labelled_documents(spark))


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = dict(
        to_tuples(run_sql("SELECT doc_id, lang FROM documents", medium_dir))
    )
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(b"%d" % n) % 4 == 2]
    rows = [
        (n, prose(n), "secret" if n in held_out_ids else "known") for n in range(40)
    ]
    result_df = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert set(column(result_df, "lang_pred")) == {"known"}


def test_classifies_short_unseen_texts_across_many_languages(spark, filters):
    texts = [prose("new", 6, syllables).upper() for syllables in LANGUAGES.values()]
    result_df = identify_languages(make_documents_df(spark, texts), filters)
    assert column(result_df, "lang_pred") == list(LANGUAGES)
    assert all(0.5 < score <= 1 for score in column(result_df, "score"))


def test_uses_full_text_and_gives_mixed_languages_a_low_score(spark, filters):
    text = prose(1, 50_000, LANGUAGES["l01"]) + " " + prose(2, 60_000, LANGUAGES["l02"])
    (row,) = identify_languages(make_documents_df(spark, [text]), filters).collect()
    assert row.lang_pred == "l02"
    assert row.score < 0.3


def test_only_texts_without_letters_are_undetermined_and_ties_pick_first_language(
    spark, filters
):
    texts = [None, "", " 12,5 %!", "\N{COMBINING ACUTE ACCENT}", "ψ"]
    result_df = identify_languages(make_documents_df(spark, texts), filters)
    assert column(result_df, "lang_pred") == ["und"] * 4 + ["l00"]
    assert column(result_df, "score") == [0] * 5


def test_corrects_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        make_labelled_documents(spark), slot_bits=14
    )
    assert saturated_filters.false_positive_rates.max() > 0.3
    unknown_language_text = prose(3, 3000, "αβγδεζηθικλμνξοπρστυφχψω")
    result_df = identify_languages(
        make_documents_df(
            spark, [unknown_language_text, prose(4, 50, LANGUAGES["l11"])]
        ),
        saturated_filters,
    )
    assert column(result_df, "coverage") == [
        pytest.approx(0, abs=0.15),
        pytest.approx(1, abs=0.15),
    ]
    assert column(result_df, "lang_pred")[1] == "l11"


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some words"])
    assert column(
        identify_languages(docs, train_language_filters(docs)), "lang_pred"
    ) == ["und"]
