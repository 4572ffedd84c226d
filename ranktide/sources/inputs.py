"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its predefined schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` up to the default parallelism so that expensive parsing uses every core.

    An input that already has enough partitions is returned unchanged.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
