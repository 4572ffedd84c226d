"""Queries for the ranking, duration and reach of trending titles."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import leaderboards, movements, titles
from ranktide.sources.inputs import read_table


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten titles per local day."""
    return leaderboards.rank_daily_trends(read_table(spark, data_dir, "topic_history"))


def cross_feed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly leaderboard aggregated across all feeds."""
    return leaderboards.rank_cross_feed_trends(
        read_table(spark, data_dir, "topic_history")
    )


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily leaderboards by area, by category, by both and overall."""
    history = read_table(spark, data_dir, "topic_history")
    return leaderboards.rank_segment_trends(
        history, read_table(spark, data_dir, "feeds")
    )


def rising_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising titles per hour across all feeds."""
    return leaderboards.rank_rising_titles(read_table(spark, data_dir, "topic_history"))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly leaderboard of individual keywords."""
    return leaderboards.rank_keyword_trends(
        read_table(spark, data_dir, "topic_history")
    )


def decayed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten titles over the full history, using exponential decay with a one-hour half-life."""
    return leaderboards.rank_decayed_trends(
        read_table(spark, data_dir, "topic_history")
    )


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each list entry as new, up, down, unchanged or dropped relative to the previous capture."""
    return movements.compute_rank_movements(
        read_table(spark, data_dir, "topic_history")
    )


def list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list turnover per feed and day. Useful for tuning the capture interval."""
    return movements.compute_list_turnover(read_table(spark, data_dir, "topic_history"))


def title_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each title's appearances on a feed into contiguous periods."""
    return movements.sessionize_titles(read_table(spark, data_dir, "topic_history"))


def title_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each title's first appearance, peak, last appearance and reach across feeds."""
    return titles.summarize_title_lifecycle(
        read_table(spark, data_dir, "topic_history")
    )


def title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose score is split across spelling variants and map each variant to the most common one."""
    return titles.find_spelling_variants(read_table(spark, data_dir, "topic_history"))
