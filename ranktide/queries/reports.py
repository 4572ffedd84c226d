"""Queries over stored leaderboard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranktide.functions.digests import TWO_HOUR_DIGEST, render_digest
from ranktide.operators import reports
from ranktide.operators.boards import LEADERBOARD_COLUMNS
from ranktide.plans import publishing, reporting
from ranktide.schemas import RUN_KEY
from ranktide.sources.inputs import read_table
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import new_temp_folder


def publish_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON message for each stored report and return the published messages."""
    outputs = Outputs(new_temp_folder(spark, "publish-digests"))
    publishing.publish_digests(read_table(spark, data_dir, "result_files"), outputs)
    return outputs.published().select(*RUN_KEY, "topic", "text", "output_path")


def publish_written_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill CSV reports for every run in the history, publish them and return the messages."""
    folder = new_temp_folder(spark, "publish-written-reports")
    reporting.backfill_boards(
        read_table(spark, data_dir, "topic_history"), folder / "reports"
    )
    outputs = Outputs(folder)
    publishing.publish_written_reports(folder / "reports", outputs)
    return outputs.published().select(*RUN_KEY, "topic", "text", "output_path")


def send_changed_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest two-hour digest with a ``sent`` flag. It is published only if its titles changed."""
    outputs = Outputs(new_temp_folder(spark, "send-changed-digest"))
    latest_runs = publishing.publish_changed_digests(
        read_table(spark, data_dir, "result_files"), outputs
    )
    text = render_digest(col("run_ts"), col("titles"), TWO_HOUR_DIGEST)
    return latest_runs.select(
        *RUN_KEY, "previous_run_ts", col("changed").alias("sent"), text.alias("text")
    )


def digest_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests whose titles changed since the feed's previous run."""
    runs = reports.with_titles(
        reports.find_reports(read_table(spark, data_dir, "result_files"))
    )
    text = render_digest(col("run_ts"), col("titles"))
    return (
        reports.compare_with_previous(runs)
        .where("changed")
        .select(*RUN_KEY, "previous_run_ts", text.alias("text"))
    )


def result_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all stored reports, current and legacy, into one typed table."""
    return reporting.consolidate_reports(
        read_table(spark, data_dir, "result_files"),
        new_temp_folder(spark, "all-reports"),
    )


def nth_latest_run(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each feed's n-th latest stored leaderboard, where ``n=1`` is the latest."""
    report_files = reports.find_reports(read_table(spark, data_dir, "result_files"))
    return reports.nth_latest_board(report_files, n).select(
        *RUN_KEY, *LEADERBOARD_COLUMNS
    )
