"""Temporary storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ranktide.sources.folders import OwnedPath, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_temp_folder(spark: SparkSession, purpose: str) -> OwnedPath:
    """Return a unique path under the cluster's checkpoint folder."""
    return SharedPath(spark, _get_checkpoint_folder(spark)).unique_child(purpose)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[SharedPath]:
    """Yield a folder from :func:`new_temp_folder` and delete it on exit."""
    folder = new_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, avoids recomputation when the rows are reused, and gives the planner accurate
    size statistics. The table is written under ``folder`` if one is given.
    """
    spark = rows.sparkSession
    table_path = str(
        folder.unique_child("table") if folder else new_temp_folder(spark, "table")
    )
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).where(lit(False))


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode. It is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="ranktide-", ignore_cleanup_errors=True)
