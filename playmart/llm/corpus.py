"""Readers for the text corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.inputs import location


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` (the site) and ``n_chars``."""
    return spark.read.parquet(location(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(location(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(location(data_dir, "benchmark"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(location(data_dir, "pages"))
