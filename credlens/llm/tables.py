"""Corpus tables, each stored as ``<table>.parquet`` in a shared folder.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality and toxic (0 or 1), for a subset of the documents
pages        page_id, url, html
embeddings   vec_id, embedding, label
"""

from pyspark.sql import DataFrame, SparkSession

from credlens.sources.table_folder import TableFolder


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` using its stored schema."""
    return spark.read.parquet(TableFolder(spark, folder).path(table_name))
