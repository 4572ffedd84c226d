"""Default SparkSession factory. Every job also accepts a caller-provided session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Snapshot files are tiny. With the default open cost of 4 MB, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # One workflow pass generates more classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ranktide").config(
        map=_DEFAULTS | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
