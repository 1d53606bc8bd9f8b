"""Quality classifier using pooled random-indexing embeddings and a calibrated two-layer network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from playmart.llm.columns import hash_to_unit_interval
from playmart.llm.network import Network, fit_network
from playmart.llm.tasks import apply_text_udf
from playmart.llm.word_vectors import (
    FEATURES,
    VOCAB_ROWS,
    OOV_BUCKETS,
    WordVectors,
    learn_word_vectors,
)
from playmart.operators.joins import lookup_join
from playmart.operators.vectors import as_lists

MIN_SCORE = 0.3

_CALIBRATION_SHARE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Trained quality classifier. About 10 MB with default settings, regardless of corpus size."""

    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> pa.Array:
        # Round for reproducibility: floating-point error in matrix products varies by batch.
        return pa.array(self.network.probabilities(self.vectors.pool(texts)).round(9))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vocab_rows: int | None = VOCAB_ROWS,
    oov_buckets: int = OOV_BUCKETS,
) -> QualityModel:
    """Train word vectors on all of ``docs`` and fit the network on the labelled subset.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 or 1). Null or invalid values, ids with no
    matching document and ids with conflicting labels are ignored; duplicate labels count once. The
    ``max_examples`` remaining examples with the lowest id hashes are collected to the driver.

    20% of the sample is held out for temperature calibration, split by text hash so that duplicate
    texts land in the same split. With no examples, every text scores 0.5. ``vocab_rows`` and
    ``oov_buckets`` are passed to ``learn_word_vectors``.
    """
    vectors = learn_word_vectors(docs, vocab_rows, oov_buckets)
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(quality) AS label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    embedding = apply_text_udf(
        lambda texts: as_lists(vectors.pool(texts)), "array<float>"
    )
    examples = (
        lookup_join(
            docs.select("doc_id", "text"),
            sampled_labels,
            "doc_id",
            at_most=max_examples,
        )
        .select(
            "doc_id",
            "label",
            hash_to_unit_interval("text").alias("lot"),
            embedding.alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(expr("min(lot) AS lot"), expr("min_by(features, lot) AS features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, FEATURES)
    targets = examples["label"].to_numpy()
    is_held_out = examples["lot"].to_numpy() < _CALIBRATION_SHARE
    # If a rare label appears only in the calibration split, move its rows to the training split.
    is_held_out &= np.isin(targets, targets[~is_held_out])
    network = fit_network(features[~is_held_out], targets[~is_held_out])
    return QualityModel(
        vectors, network.calibrated(features[is_held_out], targets[is_held_out])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``min_score``, else 0).

    The score depends only on ``text``, which is never truncated, so identical texts get identical
    scores. Null is scored as an empty string. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the output names are overwritten. Requires no shuffle.
    """
    scored = docs.withColumn("score", apply_text_udf(model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that ``score_quality`` classifies as high quality, without adding columns."""
    return docs.where(apply_text_udf(model.score, "double") >= min_score)
