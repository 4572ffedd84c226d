"""Per-title statistics across all feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
)

from ranktide.functions.spelling import folded
from ranktide.functions.times import HOUR, floor_time
from ranktide.operators.listings import listings, filter_titled_rows
from ranktide.operators.skew import first_per_key, join_summary
from ranktide.sources.workspace import materialize


def summarize_title_lifecycle(history: DataFrame) -> DataFrame:
    """Return each title's first and last run, listing statistics, and peak hour by distinct feed count."""
    totals = (
        listings(history)
        .groupBy("title")
        .agg(
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("listings"),
            count_distinct("feed_id").alias("feed_count"),
            count_if(col("rank_num") == 1).alias("first_places"),
            avg("rank_num").alias("avg_rank"),
        )
    )
    hourly_counts = (
        filter_titled_rows(history)
        .groupBy("title", floor_time(col("run_ts"), HOUR).alias("peak_hour"))
        .agg(count_distinct("feed_id").alias("peak_feeds"))
    )
    return totals.join(
        first_per_key(hourly_counts, ["title"], [desc("peak_feeds"), "peak_hour"]),
        "title",
    )


def find_spelling_variants(history: DataFrame) -> DataFrame:
    """Find titles that share a normalized form and map each to the most frequently listed spelling."""
    listing_counts = (
        listings(history).groupBy("title").agg(count("*").alias("listings"))
    )
    titles = materialize(
        listing_counts.withColumn("folded", folded(col("title")))
    ).where(col("folded") != "")
    canonical_titles = titles.groupBy("folded").agg(
        min_by("title", struct(-col("listings"), "title")).alias("main_title"),
        count("*").alias("spellings"),
    )
    variants = join_summary(titles, canonical_titles.where("spellings > 1"), ["folded"])
    return variants.select("title", "folded", "main_title", "listings", "spellings")
