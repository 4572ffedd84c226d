"""All-time counts and mean ranks per feed and title, updated incrementally by load date."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranktide.functions.times import DAY, timestamp_ntz_lit
from ranktide.operators.boards import (
    merge_title_stats,
    mean_rank,
    aggregate_title_stats,
)
from ranktide.sources.batch_log import VersionedTable
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import scratch_folder

_TOTALS_SCHEMA = (
    "feed_id bigint, title string, count_title bigint, rank_sum bigint, rank_count bigint, "
    "first_run_ts timestamp_ntz, last_run_ts timestamp_ntz, batches bigint"
)


def daily_tallies(history: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``load_day``, feed and title."""
    group_keys = [col("loaded_at").cast("date").alias("load_day"), "feed_id"]
    run_ts_bounds = (
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
    return aggregate_title_stats(
        history.where(col("title").isNotNull()), group_keys, *run_ts_bounds
    )


class TitleTotals:
    """Table of running totals. Stores sums rather than means, so merging a day does not rescan earlier days.

    The table version tracks the last merged day and is committed atomically with the totals.
    """

    def __init__(self, location: SharedPath):
        self._table = VersionedTable(location, _TOTALS_SCHEMA)

    def merge_day(self, day: date, daily_stats: DataFrame) -> None:
        """Merge the :func:`daily_tallies` for ``day``, unless that day or a later one is already merged."""
        merged_stats = merge_title_stats(
            self._table.read().unionByName(
                daily_stats.drop("load_day").withColumn("batches", lit(1))
            ),
            ["feed_id"],
            F.min("first_run_ts").alias("first_run_ts"),
            F.max("last_run_ts").alias("last_run_ts"),
            F.sum("batches").alias("batches"),
        )
        self._table.replace(day.toordinal(), merged_stats)

    def catch_up(self, history: DataFrame, before: date | None = None) -> None:
        """Merge all days after the last merged day in chronological order, scanning the history once.

        Each day is merged only once, so if ingestion is ongoing, pass the incomplete day as ``before``.
        """
        loaded_at = col("loaded_at")
        pending_df = history
        if (version := self._table.version()) > 0:
            pending_df = pending_df.where(
                loaded_at >= _start_of_day(date.fromordinal(version) + DAY)
            )
        if before:
            pending_df = pending_df.where(loaded_at < _start_of_day(before))
        daily_stats = daily_tallies(pending_df)
        spark = history.sparkSession
        with scratch_folder(spark, "daily-tallies") as scratch_dir:
            daily_stats.hint("rebalance", "load_day").write.parquet(
                str(scratch_dir), partitionBy="load_day"
            )
            for partition_dir in scratch_dir.children():
                if partition_dir.name.startswith("load_day="):
                    day = date.fromisoformat(
                        partition_dir.name.removeprefix("load_day=")
                    )
                    self.merge_day(
                        day,
                        spark.read.schema(daily_stats.drop("load_day").schema).parquet(
                            str(partition_dir)
                        ),
                    )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "feed_id",
            "title",
            "count_title",
            mean_rank(),
            "first_run_ts",
            "last_run_ts",
            "batches",
        )


def _start_of_day(day: date):
    return timestamp_ntz_lit(datetime.combine(day, time.min))
