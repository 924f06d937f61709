"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from squadlake.sources.datasets import path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: doc_id, quality (0 or 1) and toxic (0 or 1)."""
    return spark.read.parquet(path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items that must be excluded from training data: item_id and text."""
    return spark.read.parquet(path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embedding vectors: vec_id and embedding."""
    return spark.read.parquet(path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: page_id, url and html."""
    return spark.read.parquet(path(data_dir, "pages"))
