"""Queries over stored ranking pages."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import captures
from ranktide.plans import loading, publishing, workflow
from ranktide.schemas import RUN_KEY
from ranktide.sources.csv_snapshots import CsvSnapshotStore
from ranktide.sources.history import HistoryTable
from ranktide.sources.inputs import read_table, ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import new_temp_folder


def pages_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return one message per run: a digest, or an alert if no capture was valid."""
    folder = new_temp_folder(spark, "pages-to-messages")
    outputs = Outputs(folder)
    workflow.process_pages(
        read_table(spark, data_dir, "ranking_pages"),
        HistoryTable(folder / "history"),
        outputs,
    )
    return outputs.published().select(*RUN_KEY, "topic", "text", "output_path")


def pages_to_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's entries to hourly CSV files and read them back."""
    folder = new_temp_folder(spark, "pages-to-snapshot-files")
    landing_dir = folder / "landing"
    loading.extract_snapshot_files(
        read_table(spark, data_dir, "ranking_pages"), landing_dir, Outputs(folder)
    )
    entries = CsvSnapshotStore(landing_dir).read()
    return entries.select(*RUN_KEY, "time", "rank", "title").withColumnsRenamed(
        {"time": "page_time", "rank": "rank_num"}
    )


def failed_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published alert and failure reason for each run with no valid capture after retries."""
    outputs = Outputs(new_temp_folder(spark, "failed-run-alerts"))
    failed_runs = publishing.publish_failure_alerts(
        read_table(spark, data_dir, "ranking_pages"), outputs
    )
    alerts = outputs.published().select(*RUN_KEY, "topic", "text", "output_path")
    return failed_runs.select(*RUN_KEY, "captures", "reason").join(
        alerts, list(RUN_KEY)
    )


def extract_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw caption, rank and title text from each capture to help diagnose markup changes."""
    extracted_df = captures.extract_texts(
        ensure_min_partitions(read_table(spark, data_dir, "ranking_pages"))
    )
    return extracted_df.select("capture_id", "feed_id", "caption", "ranks", "titles")


def caption_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each capture's caption as a timestamp using both the correct and the legacy parsing logic."""
    parsed_df = captures.with_page_times(extract_ranked_list(spark, data_dir))
    return parsed_df.select("capture_id", "caption", "page_time", "legacy_time")
