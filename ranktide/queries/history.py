"""Queries that load, repair and maintain the history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranktide.analytics import audits
from ranktide.operators.boards import mean_rank
from ranktide.plans import expiry, loading, maintenance, workflow
from ranktide.plans.title_totals import TitleTotals
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import CatalogHistoryTable, HistoryTable
from ranktide.sources.inputs import read_table
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import new_temp_folder

DEFAULT_CUTOFFS = ("2024-02-28_12-00-00", "2024-02-29_12-00-00")


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new runs from landing files into the history, stored as an external catalog table, and return it."""
    folder = new_temp_folder(spark, "trends")
    history = create_catalog_copy(folder, data_dir)
    loading.load_files(
        read_table(spark, data_dir, "snapshot_files"), history, Outputs(folder)
    )
    return history.read()


def append_files_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table with legacy loader behavior: split on every comma and append without deduplication."""
    history = HistoryTable(new_temp_folder(spark, "unquoted-history"))
    loading.append_files_unquoted(
        read_table(spark, data_dir, "snapshot_files"), history
    )
    return history.read()


def resume_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file backlog into the history after downtime and return the published digests."""
    folder = new_temp_folder(spark, "resume-pending-runs")
    outputs = Outputs(folder)
    workflow.resume_pending_runs(
        read_table(spark, data_dir, "snapshot_files"),
        create_working_copy(folder, data_dir),
        outputs,
    )
    return outputs.published().select(*RUN_KEY, "text", "output_path")


def replace_recrawled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each run's rows with those from its latest file and return the updated history."""
    history = create_working_copy(
        new_temp_folder(spark, "replace-recrawled-runs"), data_dir
    )
    maintenance.replace_recrawled_runs(
        read_table(spark, data_dir, "snapshot_files"), history
    )
    return history.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history to remove duplicates from retried loads and return it."""
    folder = new_temp_folder(spark, "compact-history")
    history = create_working_copy(folder, data_dir)
    maintenance.compact_history(
        history, maintenance.removed_rows_log(folder / "removed")
    )
    return history.read()


def repair_midnight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct page timestamps where 12 AM was parsed as 12 PM and return the repaired history."""
    history = read_table(spark, data_dir, "topic_history")
    return maintenance.repair_midnight_times(
        history, new_temp_folder(spark, "repaired-history")
    ).read()


def repartition_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the history by Korean local hour and return a partition audit."""
    history = read_table(spark, data_dir, "topic_history")
    return audits.audit_partitions(
        maintenance.convert_to_local_hours(
            history, new_temp_folder(spark, "local-history")
        ).read()
    )


def merge_title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time counts and mean ranks per feed and title by incrementally merging daily loads."""
    totals = TitleTotals(new_temp_folder(spark, "title-totals"))
    totals.catch_up(read_table(spark, data_dir, "topic_history"))
    return totals.read()


def import_single_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy single-feed tables, which have no run timestamps, into a new history table."""
    folder = new_temp_folder(spark, "import-single-feed")
    history = HistoryTable(folder / "history")
    loading.import_single_feeds(
        read_table(spark, data_dir, "single_feed_history"), history, Outputs(folder)
    )
    return history.read()


def expire_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Expire hours before each cutoff and return row counts and mean ranks per ``store``, feed, local day and title."""
    folder = new_temp_folder(spark, "expire-history")
    history = create_working_copy(folder, data_dir)
    summary = expiry.daily_summary(folder / "summary")
    for cutoff in cutoffs:
        expiry.expire_history(history, summary, cutoff)
    retained_stats = expiry.summarize_days(history.read()).withColumn(
        "store", lit("history")
    )
    combined_stats = (
        summary.read().withColumn("store", lit("summary")).unionByName(retained_stats)
    )
    return combined_stats.select("store", *expiry.DAY_KEY, "row_count", mean_rank())


def create_working_copy(folder: SharedPath, data_dir: str) -> HistoryTable:
    """Copy the input history to a table under ``folder`` for jobs that modify it."""
    history = HistoryTable(folder / "history")
    history.import_rows(read_table(folder.spark, data_dir, "topic_history"))
    return history


def create_catalog_copy(folder: SharedPath, data_dir: str) -> CatalogHistoryTable:
    """Like :func:`create_working_copy`, but create an external table in a database named after ``folder``."""
    history = CatalogHistoryTable.open(
        f"{folder.name.replace('-', '_')}.history", folder
    )
    history.import_rows(read_table(folder.spark, data_dir, "topic_history"))
    return history
