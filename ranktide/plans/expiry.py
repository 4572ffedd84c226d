"""History retention: expire old hourly partitions and roll them up per feed, local day and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ranktide.functions.times import local_day
from ranktide.sources.batch_log import VersionedTable
from ranktide.sources.folders import OwnedPath, SharedPath
from ranktide.sources.history import HistoryTable

DAY_KEY = ("feed_id", "local_day", "title")

_SUM_COLUMNS = ("row_count", "rank_sum", "rank_count")
_SUMMARY_SCHEMA = "feed_id bigint, local_day date, title string, row_count bigint, rank_sum bigint, rank_count bigint"


def daily_summary(path: SharedPath) -> VersionedTable:
    """Return a history's daily summary table. Its measures are additive, so a day can be expired incrementally."""
    return VersionedTable(path, _SUMMARY_SCHEMA)


def summarize_days(history: DataFrame) -> DataFrame:
    """Aggregate history rows to the daily summary schema. Null titles form one group."""
    return history.groupBy(
        "feed_id", local_day(col("run_ts")).alias("local_day"), "title"
    ).agg(
        count("*").alias("row_count"),
        F.sum("rank_num").alias("rank_sum"),
        count("rank_num").alias("rank_count"),
    )


def expire_history(history: HistoryTable, summary: VersionedTable, cutoff: str) -> None:
    """Roll up partitions whose ``hour_key`` sorts before ``cutoff`` into ``summary`` and remove them from the history.

    The partitions are first moved to a directory under ``_expired`` named after the summary's next version, and
    that version merges the entire directory. A restart therefore neither loses nor double-counts rows, and
    late-arriving rows for an expired hour are merged on the next call.

    The files are then deleted only if this process created the table. Otherwise, cleanup is left to its owner.
    """
    next_version = summary.version() + 1
    expired_dir = history.location / "_expired" / f"version-{next_version}"
    history.detach(cutoff, expired_dir.unique_child("partitions"))
    if not expired_dir.exists():
        return
    expired_rows = history.spark.read.schema(history.schema).orc(
        str(expired_dir), recursiveFileLookup=True
    )
    partial_summaries = summary.read().unionByName(summarize_days(expired_rows))
    summary.replace(
        next_version,
        partial_summaries.groupBy(*DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        ),
    )
    if isinstance(expired_dir, OwnedPath):
        expired_dir.discard()
