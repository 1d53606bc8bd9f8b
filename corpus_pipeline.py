"""From raw documents to packed training sequences.

    spark-submit --py-files playmart.zip --conf spark.checkpoint.dir=SHARED \\
        corpus_pipeline.py DATA_DIR OUTPUT

Each stage writes its output to shared storage and the next stage reads it back, so losing an
executor only requires recomputing its partitions of a single stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from playmart.llm import corpus
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.lines import drop_boilerplate
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import drop_low_quality, train_quality_model
from playmart.llm.tokens import tokenize_documents, resolve_tokenizer_path
from playmart.session import build_session, delete_spill_files, spill


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as empty, and duplicate rows score the same. Without labels, all rows are kept.
    """
    model = train_quality_model(
        corpus.read_documents(spark, sf_dir), corpus.read_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except in their first document, and update ``n_chars``.

    Documents left with no text are dropped. Those that were already null or blank are kept as is.
    """
    cleaned = drop_boilerplate(docs, keep_first=True)
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Rows with null text are kept."""
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed pieces with their token ``ids`` and sequence position. Null text counts as empty."""
    pieces = pack_pieces(tokenize_documents(docs, resolve_tokenizer_path()))
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input yields no rows at any stage."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = spill(stage(spark, docs, sf_dir))
        delete_spill_files(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder that takes the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
