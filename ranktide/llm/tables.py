"""Helpers for reading and joining a corpus's Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the join key that links results back to their document, even when ids are null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))
