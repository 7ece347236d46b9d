"""Schemas and readers for the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grandstand.sources.markers import get_size_bytes
from grandstand.sources.schemas import to_ddl
from grandstand.sources.tables import table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small to give every core a file split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        get_size_bytes(spark, table_path(data_dir, "documents"))
        >= n_cores * MIN_SPLIT_BYTES
    ):
        return documents
    return documents.repartition(n_cores, "doc_id")
