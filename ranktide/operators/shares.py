"""Size partitions to fit in task memory, so that every step of a job can reuse a single shuffle.

History data compresses to a few bytes per row, so partitions that Spark sizes by bytes hold many millions of rows
and spill during aggregations and sorts. This module derives the task count from the row count instead.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ranktide.sources.workspace import materialize

FEED_DAY = ("feed_id", "day")

ROWS_PER_TASK = 500_000
# A feed above this row count on any day is skewed ("crowded"): no single task processes a full day of it.
MAX_ROWS_PER_DAY = 100_000

# Maximum number of tasks that a full-size partition is split into to use idle cores.
_MAX_SPLIT = 25

Job = Callable[[DataFrame], DataFrame]


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed for ``rows`` rows, aiming for a multiple of the cluster's core count."""
    required_tasks = rows / ROWS_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(
            math.ceil(required_tasks / cores) * cores,
            math.ceil(required_tasks * _MAX_SPLIT),
        ),
    )


class WorkloadPlan:
    """Partitioning and skew-handling plan for a history, based on its row counts per feed and day."""

    def __init__(self, history: DataFrame):
        daily_counts = history.groupBy("feed_id", col("run_ts").cast("date")).count()
        total_rows, max_daily_rows = daily_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        self.tasks = estimate_task_count(history.sparkSession, total_rows or 0)
        self._crowded = None
        if (max_daily_rows or 0) > MAX_ROWS_PER_DAY:
            skewed_feeds = daily_counts.where(col("count") > MAX_ROWS_PER_DAY).select(
                col("feed_id").alias("_crowded")
            )
            self._crowded = materialize(skewed_feeds.distinct())

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``rows`` by ``keys``. Aggregations and windows that include these keys need no further shuffle."""
        return rows.repartition(self.tasks, *keys)

    def run(self, rows: DataFrame, ordinary: Job, crowded: Job) -> DataFrame:
        """Apply ``ordinary`` to the rows of non-skewed feeds and ``crowded`` to the rest, and union the results."""
        if self._crowded is None:
            return ordinary(rows)
        skewed_feeds = broadcast(self._crowded)
        is_skewed = col("feed_id").eqNullSafe(col("_crowded"))
        non_skewed_rows, skewed_rows = (
            rows.join(skewed_feeds, is_skewed, how)
            for how in ("left_anti", "left_semi")
        )
        return ordinary(non_skewed_rows).unionByName(crowded(skewed_rows))
