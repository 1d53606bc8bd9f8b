"""Tests for the quality classifier: word vectors, network, calibration and held-out accuracy."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.network import fit_network
from playmart.llm.quality import score_quality, train_quality_model
from playmart.llm.queries import document_quality
from playmart.llm.word_vectors import DIMENSIONS, learn_word_vectors
from tests.llm.support import (
    column,
    make_documents_df,
    make_df,
    prose,
    run_sql,
    write_corpus,
)
from tests.support.compare import to_tuples


def test_held_out_predictions_meet_minimum_recall_per_class(spark, medium_dir):
    labels = dict(to_tuples(run_sql("SELECT doc_id, quality FROM labels", medium_dir)))
    rows = document_quality(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= min_recall


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [(n, 1) for n in range(40) if zlib.crc32(b"%d" % n) % 5 == 0]
    data_dir = write_corpus(
        tmp_path, documents=[(n, prose(n)) for n in range(40)], labels=labels
    )
    assert set(column(document_quality(spark, data_dir), "score")) == {0.5}


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, ["pet cat purrs", "pet dog purrs", "old tram rattles", None] * 20
    )
    vectors = learn_word_vectors(docs)
    cat, dog, tram = vectors.pool(pa.array(["cat", "dog", "tram"]))[:, :DIMENSIONS]
    assert cat @ dog > cat @ tram + 0.2
    assert np.array_equal(learn_word_vectors(docs.repartition(3)).table, vectors.table)


def get_subword_vectors(vectors, words):
    return [
        tuple(row) for row in vectors.pool(pa.array(words))[:, :DIMENSIONS].tolist()
    ]


def test_frequent_words_have_dedicated_vectors(spark):
    frequent = [f"often{n}" for n in range(50)]
    rare = [f"once{n}" for n in range(60_000)]
    vectors = learn_word_vectors(
        make_documents_df(spark, [" ".join(frequent * 2), " ".join(rare)])
    )
    frequent_vectors = set(get_subword_vectors(vectors, frequent))
    assert len(frequent_vectors) == len(frequent)
    assert frequent_vectors.isdisjoint(get_subword_vectors(vectors, rare))


@pytest.mark.parametrize(("own_rows", "distinct"), [(0, 2), (10, 12), (None, 100)])
def test_dedicated_and_shared_row_counts_are_configurable(spark, own_rows, distinct):
    words = [f"word{n}" for n in range(100)]
    vectors = learn_word_vectors(
        make_documents_df(spark, [" ".join(words)]), own_rows, shared_rows=2
    )
    assert len(set(get_subword_vectors(vectors, words))) == distinct


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2000, 2))
    labels = points.prod(axis=1) > 0
    network = fit_network(points[:1500], labels[:1500])
    assert np.mean((network.probabilities(points[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8000, 1))
    true_probs = 1 / (1 + np.exp(-2 * points[:, 0]))
    labels = rng.random(8000) < true_probs
    network = fit_network(points[:4000], labels[:4000])
    overconfident = replace(
        network,
        output_weights=4 * network.output_weights,
        output_bias=4 * network.output_bias,
    )
    calibrated = overconfident.calibrated(points[4000:], labels[4000:])
    assert calibrated.temperature == pytest.approx(4, rel=0.15)
    assert np.abs(calibrated.probabilities(points) - true_probs).mean() < 0.03


def test_ignores_invalid_labels_and_scores_null_text_as_empty(spark):
    texts = [prose(n) if n % 2 else "$$$ BUY NOW!!! " * (n + 5) for n in range(40)]
    docs = make_documents_df(spark, [*texts, None, ""])
    valid = [(n, n % 2) for n in range(30)]
    invalid = [(None, 1), (31, None), (32, 7), (33, 0), (33, 1), (999, 0), valid[0]]
    models = (
        train_quality_model(docs, make_df(spark, "labels", x))
        for x in (valid, valid + invalid)
    )
    clean_scores, noisy_scores = (
        column(score_quality(docs, model), "score") for model in models
    )
    assert clean_scores == noisy_scores
    assert [score > 0.5 for score in clean_scores[:40]] == [
        n % 2 == 1 for n in range(40)
    ]
    assert clean_scores[-2] == clean_scores[-1]
