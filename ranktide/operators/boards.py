"""Leaderboards that order a feed's titles by appearance frequency and average rank over the last hour."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    inline_outer,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from ranktide.functions import times
from ranktide.functions.scores import appearance_pct, rounded_ratio
from ranktide.operators import recency
from ranktide.operators.skew import join_summary, top_k
from ranktide.schemas import RUN_KEY
from ranktide.sources.hourly_table import hours_of

SCORED_TITLE_COLUMNS = ("title", "appearance_pct", "avg_rank")
LEADERBOARD_COLUMNS = ("position", *SCORED_TITLE_COLUMNS)
AGGREGATE_COLUMNS = ("count_title", "rank_sum", "rank_count")


@dataclass(frozen=True)
class LeaderboardRules:
    """Leaderboard settings: expected snapshots per hour, expected list length and maximum titles per board."""

    snapshots: int = 6
    list_size: int = 10
    board_size: int = 10

    @property
    def rows(self) -> int:
        """The number of most recent rows used to represent the last hour."""
        return self.snapshots * self.list_size


DEFAULT_RULES = LeaderboardRules()


def aggregate_title_stats(
    df: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Compute mergeable partial aggregates per key and title. A null title has a count of 0."""
    return df.groupBy(*keys, "title").agg(
        count("title").alias("count_title"),
        F.sum("rank_num").alias("rank_sum"),
        count("rank_num").alias("rank_count"),
        *extra_aggs,
    )


def merge_title_stats(
    title_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_title_stats` per key and title."""
    return title_stats.groupBy(*keys, "title").agg(
        *(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS), *extra_aggs
    )


def mean_rank() -> Column:
    """Compute the unrounded ``avg_rank`` from title stats, or null if no row had a rank."""
    return try_divide("rank_sum", "rank_count").alias("avg_rank")


def score_titles(
    title_stats: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``appearance_pct`` and ``avg_rank``, both rounded to one decimal."""
    return title_stats.withColumns(
        {
            "appearance_pct": appearance_pct(col("count_title"), rules.snapshots),
            "avg_rank": rounded_ratio(col("rank_sum"), col("rank_count")),
        }
    )


def rank_titles(
    title_stats: DataFrame, keys: Sequence[str], rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Score all titles and add their ``position`` per key, ordering by rounded scores and breaking ties by title."""
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("appearance_pct"), "avg_rank", "title"
    )
    return score_titles(title_stats, rules).withColumn(
        "position", row_number().over(rank_window)
    )


def get_top_titles(
    title_stats: DataFrame, keys: Sequence[str], rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``rules.board_size`` titles for each key."""
    ranked = rank_titles(title_stats, keys, rules)
    return ranked.where(col("position") <= rules.board_size).select(
        *keys, *LEADERBOARD_COLUMNS
    )


def boards_as_of(
    history: DataFrame,
    as_of: datetime,
    rules: LeaderboardRules = DEFAULT_RULES,
    bounded: bool = True,
) -> DataFrame:
    """Build each feed's leaderboard at ``as_of``, reading two partitions and shuffling once."""
    latest_rows = recency.get_latest_rows(
        recency.filter_recent_partitions(history, as_of, bounded),
        ["feed_id"],
        rules.rows,
    )
    boards = get_top_titles(
        aggregate_title_stats(latest_rows, ["feed_id"]), ["feed_id"], rules
    )
    return boards.select(
        "feed_id", times.timestamp_ntz_lit(as_of).alias("run_ts"), *LEADERBOARD_COLUMNS
    )


def boards_for_runs(
    history: DataFrame,
    runs: DataFrame,
    rules: LeaderboardRules = DEFAULT_RULES,
    arrival: str | None = None,
) -> DataFrame:
    """Build leaderboards for the distinct ``runs``. See :func:`recency.latest_entries_per_run` for ``arrival``."""
    keys = [*recency.FEED_HOUR, "run_ts", "day"]
    latest_entries = recency.latest_entries_per_run(history, runs, rules.rows, arrival)
    # With a plain ``inline``, Spark would evaluate each run's entries two more times to check that there are any.
    latest_rows = latest_entries.select(*keys, inline_outer("entries")).where(
        col("undated").isNotNull()
    )
    return get_top_titles(aggregate_title_stats(latest_rows, keys), keys, rules)


def boards_for_all_runs(
    history: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Build a leaderboard for every run in the history."""
    return boards_for_runs(history, history.select(*RUN_KEY).distinct(), rules)


def final_hourly_boards(
    history: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Build a leaderboard per feed and hour with a run, considering all of the hour's rows as a late rerun would."""
    keys = recency.FEED_HOUR
    latest_rows = recency.latest_entries_per_hour(history, rules.rows).select(
        *keys, inline("entries")
    )
    return get_top_titles(aggregate_title_stats(latest_rows, keys), keys, rules)


def aggregate_latest_partitions(history: DataFrame, partitions: int = 2) -> DataFrame:
    """Compute each title's count and mean rank over each feed's latest partitions, which need not be consecutive.

    Only feed IDs are read from other partitions, and only aggregates are shuffled.
    """
    keys = ["feed_id", "hour_key"]

    def get_latest_partitions(df: DataFrame) -> DataFrame:
        return top_k(
            df.select(*keys).distinct(), ["feed_id"], [desc("hour_key")], partitions
        )

    hours = hours_of(get_latest_partitions(history))
    pruned = history if hours is None else history.where(col("hour_key").isin(hours))
    title_stats = merge_title_stats(
        join_summary(
            aggregate_title_stats(pruned, keys),
            get_latest_partitions(pruned),
            keys,
            "left_semi",
        ),
        ["feed_id"],
    )
    return title_stats.select("feed_id", "title", "count_title", mean_rank())


def collect_boards_per_run(boards: DataFrame) -> DataFrame:
    """Return one row per run, with its ``hour_key`` and its leaderboard as a ``lines`` array sorted by position.

    Grouping by all non-leaderboard columns lets Spark reuse the existing partitioning.
    """
    keys = [name for name in boards.columns if name not in LEADERBOARD_COLUMNS]
    grouped = boards.groupBy(*keys).agg(
        sort_array(collect_list(struct(*LEADERBOARD_COLUMNS))).alias("lines")
    )
    return grouped.select(
        *RUN_KEY, times.hour_key(col("run_ts")).alias("hour_key"), "lines"
    )
