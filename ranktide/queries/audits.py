"""Data quality checks for captured and loaded data."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import audits
from ranktide.sources.inputs import read_table


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored run has one page timestamp and ten distinct titles ranked 1 to 10."""
    return audits.audit_snapshots(read_table(spark, data_dir, "topic_history"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled runs missing from the history, with the IDs, paths and partitions needed to backfill them."""
    history = read_table(spark, data_dir, "topic_history")
    return audits.find_missed_runs(
        history, read_table(spark, data_dir, "snapshot_files")
    )


def landing_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file is eligible for loading, or why it would be skipped."""
    files = read_table(spark, data_dir, "snapshot_files")
    return audits.classify_landing_files(
        files, read_table(spark, data_dir, "topic_history")
    )


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual time coverage of the 60 latest rows used for each leaderboard."""
    return audits.audit_window_coverage(read_table(spark, data_dir, "topic_history"))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offset between page and scheduler clocks per feed, including outlier counts."""
    return audits.audit_clock_offsets(read_table(spark, data_dir, "topic_history"))


def frozen_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a stale feed kept serving the same list, which inflates its titles' scores."""
    return audits.find_stale_feeds(read_table(spark, data_dir, "topic_history"))
