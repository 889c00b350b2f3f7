"""Readers for the corpus tables, each stored as ``NAME.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
