"""Queries that run each streaming job by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranktide.queries.history import create_working_copy
from ranktide.schemas import RUN_KEY
from ranktide.sources.history import HistoryTable
from ranktide.sources.inputs import read_table
from ranktide.sources.workspace import new_temp_folder
from ranktide.streaming.changes import ChangedDigestsJob
from ranktide.streaming.delivery import DeliveryJob, DeduplicateDigestsJob
from ranktide.streaming.job import replay
from ranktide.streaming.loading import IngestJob, LeaderboardJob, PagesToMessagesJob
from ranktide.streaming.monitors import CurrentListsJob, NewTitlesJob, InactiveFeedsJob
from ranktide.streaming.windows import ClosedWindowsJob, SlidingBoardsJob


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshot files as they arrive, deduplicating by run, and return the resulting history."""
    folder = new_temp_folder(spark, "stream-ingest")
    job = IngestJob(folder, HistoryTable(folder / "history"))
    replay(job, read_table(spark, data_dir, "snapshot_files"), "arrived_at")
    return job.history.read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming run's leaderboard, computed from the history immediately after its file was loaded."""
    folder = new_temp_folder(spark, "stream-leaderboard")
    job = LeaderboardJob(folder, create_working_copy(folder, data_dir))
    replay(job, read_table(spark, data_dir, "snapshot_files"), "arrived_at")
    return job.outputs.boards.read()


def stream_pages_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests and alerts published as pages arrive, each with its source capture id."""
    folder = new_temp_folder(spark, "stream-pages-to-messages")
    job = PagesToMessagesJob(folder, HistoryTable(folder / "history"))
    replay(job, read_table(spark, data_dir, "ranking_pages"), "fetched_at")
    return job.outputs.published().select(
        col("source_id").alias("capture_id"), *RUN_KEY, "kind", "text", "output_path"
    )


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests published for incoming reports whose titles differ from the feed's previous titles."""
    job = ChangedDigestsJob(new_temp_folder(spark, "stream-changes"))
    replay(job, read_table(spark, data_dir, "result_files"), "written_at")
    return job.outputs.published().select(
        *RUN_KEY, col("source_id").alias("file_id"), "text"
    )


def stream_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered to the chat sender when it resumes from its committed offsets."""
    job = DeliveryJob(
        new_temp_folder(spark, "stream-deliver"),
        read_table(spark, data_dir, "consumer_commits"),
    )
    replay(job, read_table(spark, data_dir, "message_log"), "msg_offset")
    return job.outbox.read().select(
        "partition_id", "msg_offset", "feed_id", "text", "output_path"
    )


def stream_unique_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first digest of each run, dropping duplicates caused by publisher retries."""
    job = DeduplicateDigestsJob(new_temp_folder(spark, "stream-unique-digests"))
    replay(job, read_table(spark, data_dir, "message_log"), "appended_at")
    return job.outbox.read().select(
        "feed_id", "output_path", "partition_id", "msg_offset", "appended_at", "text"
    )


def stream_sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten per one-hour sliding window, open or closed, ignoring rows over 30 minutes late."""
    job = SlidingBoardsJob(new_temp_folder(spark, "stream-sliding-trends"))
    replay(job, read_table(spark, data_dir, "topic_history"), "loaded_at")
    return job.boards()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten per one-hour sliding window, emitted once after the watermark passes the window.

    Rows that are over 30 minutes late go to a side output.
    """
    job = ClosedWindowsJob(new_temp_folder(spark, "stream-closed-windows"))
    replay(job, read_table(spark, data_dir, "topic_history"), "loaded_at")
    return job.boards.read()


def stream_current_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with each feed's latest captured list."""
    job = CurrentListsJob(new_temp_folder(spark, "stream-current-lists"))
    replay(job, read_table(spark, data_dir, "topic_history"), "loaded_at")
    return job.lists.read().drop("ranks")


def stream_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a feed loads a title it has not loaded within the last hour."""
    job = NewTitlesJob(new_temp_folder(spark, "stream-new-titles"))
    replay(job, read_table(spark, data_dir, "topic_history"), "loaded_at")
    return job.events()


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a feed is inactive for more than 30 minutes, with the time it resumed, if any."""
    job = InactiveFeedsJob(new_temp_folder(spark, "stream-silent-feeds"))
    replay(job, read_table(spark, data_dir, "topic_history"), "loaded_at")
    return job.alerts()
