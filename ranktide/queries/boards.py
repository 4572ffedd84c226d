"""Queries for per-feed leaderboards over the last hour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranktide.functions.times import RUN_ID_FORMAT
from ranktide.operators import boards, windows
from ranktide.plans import reporting
from ranktide.plans.revisions import PublishedBoards
from ranktide.sources.inputs import read_table
from ranktide.sources.workspace import new_temp_folder

DEFAULT_AS_OF = datetime(2024, 3, 1, 0, 10)


def recent_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write each feed's top ten titles for the hour ending at ``as_of`` to CSV and read the report back."""
    view_name = "recent_trends_history"
    read_table(spark, data_dir, "topic_history").createOrReplaceTempView(view_name)
    output = new_temp_folder(spark, "recent-trends") / as_of.strftime(RUN_ID_FORMAT)
    return reporting.report_recent_trends(spark, view_name, str(output))


def recent_trends_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill leaderboards for all runs in a single job and read the CSV reports back."""
    history = read_table(spark, data_dir, "topic_history")
    return reporting.backfill_boards(
        history, new_temp_folder(spark, "all-boards")
    ).read()


def recent_trends_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final leaderboard per feed and hour, equivalent to a rerun with no upper time bound."""
    return boards.final_hourly_boards(read_table(spark, data_dir, "topic_history"))


def two_hour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write title counts and mean ranks for each feed's two latest hours to CSV and read the report back."""
    history = read_table(spark, data_dir, "topic_history")
    return reporting.report_two_hour_trends(
        history, new_temp_folder(spark, "two-hour-trends")
    )


def sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all titles over a one-hour window that slides every ten minutes, rather than the 60 latest rows."""
    return windows.sliding_rankings(read_table(spark, data_dir, "topic_history"))


def revise_late_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that reconcile the originally published leaderboards with late-arriving rows."""
    history = read_table(spark, data_dir, "topic_history")
    published_boards = PublishedBoards(new_temp_folder(spark, "published-boards"))
    published_boards.record(history)
    return published_boards.revise(history)
