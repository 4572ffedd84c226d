"""Queries for relationships between titles and between feeds."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import feeds, stories, strength
from ranktide.sources.inputs import read_table


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most strongly co-occurring titles for each title."""
    return stories.related_titles(read_table(spark, data_dir, "topic_history"))


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles that trend together into stories using connected components."""
    return stories.story_groups(read_table(spark, data_dir, "topic_history"))


def title_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate title strength on a common scale, so ranks are comparable across more and less competitive lists."""
    return strength.estimate_title_strength(
        read_table(spark, data_dir, "topic_history")
    )


def feed_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which feeds list shared titles first and how far the others lag."""
    return feeds.compute_feed_lead_lag(read_table(spark, data_dir, "topic_history"))


def mirror_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed pairs with high title overlap to avoid double-counting a source."""
    return feeds.find_mirror_feeds(read_table(spark, data_dir, "topic_history"))


def feed_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed influence scores. A feed scores higher when influential feeds adopt titles it listed first."""
    return feeds.compute_feed_influence(read_table(spark, data_dir, "topic_history"))
