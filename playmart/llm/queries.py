"""Queries that run the corpus operators on a data directory with their standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playmart.llm import corpus
from playmart.llm.decontamination import find_contamination
from playmart.llm.language import identify_languages, train_language_filters
from playmart.llm.licenses import scan_licenses
from playmart.llm.lines import remove_boilerplate
from playmart.llm.main_text import default_block_tree, extract_main_text
from playmart.llm.near_duplicates import near_duplicate_classes
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import score_quality, train_quality_model
from playmart.llm.tokens import tokenize_documents, resolve_tokenizer_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` for evaluation."""
    docs = corpus.read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    filters = train_language_filters(docs.where("NOT held_out"))
    predictions = identify_languages(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "coverage")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with 20% of documents ``held_out`` for evaluation."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, corpus.read_labels(spark, data_dir).where(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding navigation, ads, comments and markup."""
    pages = extract_main_text(
        corpus.read_pages(spark, data_dir), default_block_tree(spark)
    )
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum containment score."""
    contamination = find_contamination(
        corpus.read_documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "nvl(array_max(matches.containment), 0) AS containment",
        "matches.item_id AS item_ids",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(corpus.read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at similarity >= 0.85 and flag each cluster's representative."""
    return near_duplicate_classes(
        corpus.read_documents(spark, data_dir), min_similarity=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_documents(
        corpus.read_documents(spark, data_dir), resolve_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and their most restrictive category."""
    scanned = scan_licenses(corpus.read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "notices")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
