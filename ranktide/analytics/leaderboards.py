"""Leaderboards over longer periods and across feeds.

Each is a chain of aggregations followed by a top-k. Every step combines map-side before shuffling, so a title
that appears on every list does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    col,
    desc,
    explode,
    floor,
    grouping,
    lit,
    minute,
    stack,
)

from ranktide.functions import times
from ranktide.functions.spelling import words
from ranktide.operators.boards import (
    AGGREGATE_COLUMNS,
    merge_title_stats,
    mean_rank,
    aggregate_title_stats,
)
from ranktide.operators.listings import (
    LIST_SIZE,
    OFF_LIST_RANK,
    listings,
    filter_titled_rows,
)
from ranktide.operators.skew import join_summary, top_k
from ranktide.schemas import RUN_KEY
from ranktide.sources.workspace import materialize, scratch_folder

UNKNOWN_SEGMENT = "unknown"
ANY_SEGMENT = "*"


def rank_daily_trends(history: DataFrame, size: int = 10) -> DataFrame:
    """Rank each feed's top titles per local day, with appearance rates based on actual rather than scheduled runs."""
    keys = ["feed_id", "local_day"]
    top_titles = _top_titles_by_listings(
        aggregate_title_stats(listings(history), ["feed_id", _local_day()]), keys, size
    )
    runs = (
        history.select(*RUN_KEY)
        .distinct()
        .groupBy("feed_id", _local_day())
        .agg(F.count("*").alias("runs"))
    )
    return top_titles.join(runs, keys).select(
        *keys, "position", "title", "listings", _appearance_pct(), "avg_rank"
    )


def rank_cross_feed_trends(history: DataFrame, size: int = 10) -> DataFrame:
    """Rank the top titles per hour across all feeds."""
    feed_stats = aggregate_title_stats(listings(history), [_hour_start(), "feed_id"])
    title_stats = merge_title_stats(
        feed_stats, ["hour_start"], F.count("*").alias("feed_count")
    )
    runs = (
        history.select(*RUN_KEY)
        .distinct()
        .groupBy(_hour_start())
        .agg(F.count("*").alias("runs"))
    )
    return (
        _top_titles_by_listings(title_stats, ["hour_start"], size)
        .join(runs, "hour_start")
        .select(
            "hour_start",
            "position",
            "title",
            "listings",
            "feed_count",
            _appearance_pct(),
            "avg_rank",
        )
    )


def rank_segment_trends(
    history: DataFrame, feeds: DataFrame, size: int = 10
) -> DataFrame:
    """Build daily leaderboards at four grouping levels: ``area``, ``category``, ``both`` and ``all``.

    Each feed belongs to one segment, so feed counts are also additive and all levels roll up from segment totals.
    """
    segment_cols = ["area", "category"]
    feed_stats = aggregate_title_stats(listings(history), [_local_day(), "feed_id"])
    enriched = feed_stats.join(
        feeds.select("feed_id", *segment_cols), "feed_id", "left"
    ).fillna(UNKNOWN_SEGMENT, segment_cols)
    segment_stats = merge_title_stats(
        enriched, ["local_day", *segment_cols], F.count("*").alias("feed_count")
    )

    grouping_sets = [
        ["local_day", "title", *columns]
        for columns in (segment_cols, ["area"], ["category"], [])
    ]
    level = lit(["both", "area", "category", "all"])[
        grouping("area") * 2 + grouping("category")
    ]
    title_stats = (
        segment_stats.groupingSets(grouping_sets, "local_day", "title", *segment_cols)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in (*AGGREGATE_COLUMNS, "feed_count"))
        )
        .fillna(ANY_SEGMENT, segment_cols)
    )
    keys = ["local_day", "level", *segment_cols]
    return _top_titles_by_listings(title_stats, keys, size).select(
        *keys, "position", "title", "listings", "feed_count", "avg_rank"
    )


def rank_rising_titles(history: DataFrame, size: int = 10) -> DataFrame:
    """Rank the titles with the largest hour-over-hour increase in listings."""
    hourly_counts = listings(history).groupBy(_hour_start(), "title").count()
    hour = col("hour_start")
    count = col("count")
    zero = lit(0).cast("bigint")
    stacked_counts = stack(lit(2), hour, count, zero, hour + times.HOUR, zero, count)
    gains = (
        hourly_counts.select(
            "title", stacked_counts.alias("hour_start", "listings", "previous_listings")
        )
        .groupBy("hour_start", "title")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("previous_listings").alias("previous_listings"),
        )
        .withColumn("gain", col("listings") - col("previous_listings"))
        .where("gain > 0")
    )
    comparable_hours = (
        filter_titled_rows(history)
        .select((_hour_start() + times.HOUR).alias("hour_start"))
        .distinct()
    )
    return (
        top_k(gains, ["hour_start"], [desc("gain"), "previous_listings", "title"], size)
        .join(comparable_hours, "hour_start")
        .select(
            "hour_start", "position", "title", "listings", "previous_listings", "gain"
        )
    )


def rank_keyword_trends(history: DataFrame, size: int = 10) -> DataFrame:
    """Rank words by run count per hour, so differently worded titles that mention the same name count together."""
    # Pack a title's runs into one row per feed and hour, as a bitmask of the schedule slots it appeared in.
    slot = floor(minute("run_ts") / (times.RUN_INTERVAL / times.MINUTE)).cast("int")
    hourly = filter_titled_rows(history).groupBy(
        "feed_id", (col("run_ts") - slot * times.RUN_INTERVAL).alias("run_ts"), "title"
    )
    with scratch_folder(history.sparkSession, "keywords") as scratch_dir:
        title_slots = materialize(
            hourly.agg(bit_or(call_function("shiftleft", lit(1), slot)).alias("turns")),
            scratch_dir,
        )
        title_words = materialize(
            title_slots.select("title")
            .distinct()
            .withColumn("words", words(col("title"))),
            scratch_dir,
        )

        def explode_words(df: DataFrame) -> DataFrame:
            return df.join(title_words, "title").withColumn("title", explode("words"))

        keys = ["hour_start", "title"]
        order = [desc("runs"), desc("title_count"), "title"]
        word_slots = (
            explode_words(title_slots)
            .groupBy("feed_id", "run_ts", "title")
            .agg(bit_or("turns").alias("turns"))
        )
        run_counts = word_slots.groupBy(_hour_start(), "title").agg(
            F.sum(bit_count("turns")).alias("runs")
        )
        hourly_titles = title_slots.select(_hour_start(), "title").distinct()
        title_counts = (
            explode_words(hourly_titles)
            .groupBy(*keys)
            .agg(F.count("*").alias("title_count"))
        )
        top_words = top_k(
            run_counts.join(title_counts, keys), ["hour_start"], order, size
        ).withColumnRenamed("title", "word")
        return materialize(
            top_words.select("hour_start", "position", "word", "runs", "title_count")
        )


def rank_decayed_trends(
    history: DataFrame, half_life: timedelta = times.HOUR, size: int = 10
) -> DataFrame:
    """Rank each feed's top titles over its full history, halving each listing's weight every ``half_life``."""
    valid_rows = filter_titled_rows(history).where(
        col("rank_num").between(1, LIST_SIZE)
    )
    latest_runs = valid_rows.groupBy("feed_id").agg(F.max("run_ts").alias("as_of"))
    half_lives = (
        times.exact_seconds_between(col("run_ts"), col("as_of"))
        / half_life.total_seconds()
    )
    scores = (
        join_summary(listings(valid_rows), latest_runs, ["feed_id"])
        .groupBy("feed_id", "as_of", "title")
        .agg(
            F.sum((OFF_LIST_RANK - col("rank_num")) * F.pow(0.5, half_lives)).alias(
                "score"
            )
        )
    )
    top_titles = top_k(scores, ["feed_id"], [F.round("score", 6).desc(), "title"], size)
    return top_titles.select("feed_id", "as_of", "position", "title", "score")


def _top_titles_by_listings(
    title_stats: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    scored = title_stats.withColumnRenamed("count_title", "listings").withColumn(
        "avg_rank", mean_rank()
    )
    return top_k(
        scored, keys, [desc("listings"), asc_nulls_last("avg_rank"), "title"], size
    )


def _appearance_pct() -> Column:
    return (100 * col("listings") / col("runs")).alias("appearance_pct")


def _hour_start() -> Column:
    return times.floor_time(col("run_ts"), times.HOUR).alias("hour_start")


def _local_day() -> Column:
    return times.local_day(col("run_ts")).alias("local_day")
