"""Cross-feed analytics: lead/lag, mirror detection and influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ranktide.functions.times import seconds_between
from ranktide.operators.graphs import page_rank
from ranktide.operators.listings import filter_titled_rows
from ranktide.operators.sets import similar_sets
from ranktide.operators.skew import join_summary, lower_median
from ranktide.sources.workspace import materialize


def debuts(history: DataFrame) -> DataFrame:
    """Return the first-seen timestamp (``debut``) for each feed and title."""
    return (
        filter_titled_rows(history)
        .groupBy("feed_id", "title")
        .agg(F.min("run_ts").alias("debut"))
    )


def compute_feed_lead_lag(history: DataFrame) -> DataFrame:
    """Compute how many shared titles each feed listed first, and its lag in seconds behind the earliest feed."""
    first_seen = debuts(history)
    title_stats = first_seen.groupBy("title").agg(
        F.min("debut").alias("earliest"), count("*").alias("feeds")
    )
    lag_counts = materialize(
        join_summary(first_seen, title_stats.where("feeds > 1"), ["title"])
        .groupBy("feed_id", seconds_between(col("earliest"), col("debut")).alias("lag"))
        .agg(count("*").alias("titles"))
    )
    feed_stats = lag_counts.groupBy("feed_id").agg(
        F.sum("titles").alias("shared_titles"),
        F.sum(when(col("lag") == 0, col("titles")).otherwise(0)).alias("led"),
        (F.sum(col("lag") * col("titles")) / F.sum("titles")).alias("mean_lag"),
    )
    return feed_stats.join(
        lower_median(lag_counts, ["feed_id"], "lag", "titles"), "feed_id"
    ).select(
        "feed_id", "shared_titles", "led", col("median").alias("median_lag"), "mean_lag"
    )


def find_mirror_feeds(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pairs of feeds whose title sets have a Jaccard similarity of at least ``threshold``."""
    feed_titles = filter_titled_rows(history).select(
        col("feed_id").alias("set_id"), col("title").alias("item")
    )
    pairs = similar_sets(feed_titles.distinct(), threshold)
    return pairs.withColumnsRenamed(
        {
            "a": "feed_a",
            "b": "feed_b",
            "shared": "shared_titles",
            "either": "all_titles",
        }
    )


def compute_feed_influence(
    history: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over feeds, linking each feed to the feeds that listed its titles first (excluding ties)."""
    first_seen = debuts(history)
    earliest = (
        first_seen.groupBy("title", "debut")
        .agg(count("*").alias("feeds"), F.min("feed_id").alias("target"))
        .groupBy("title")
        .agg(F.min(struct("debut", "feeds", "target")).alias("first"))
    )
    originators = earliest.where("first.feeds = 1").select("title", "first.target")
    edges = materialize(
        join_summary(first_seen, originators, ["title"])
        .where(col("feed_id") != col("target"))
        .groupBy(col("feed_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(
        history.select(col("feed_id").alias("node")).distinct(),
        edges,
        iterations,
        damping,
    )
    followers = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("followers")
    )
    return (
        ranks.join(followers, "node", "left")
        .fillna(0, "followers")
        .select(
            col("node").alias("feed_id"), "followers", col("rank").alias("influence")
        )
    )
