"""Score titles over one-hour ``run_ts`` windows that slide by the run interval, rather than over the latest rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    sequence,
    struct,
    unix_date,
)

from ranktide.functions import times
from ranktide.operators.boards import (
    DEFAULT_RULES,
    LeaderboardRules,
    merge_title_stats,
    get_top_titles,
    rank_titles,
    score_titles,
)
from ranktide.operators.shares import FEED_DAY, WorkloadPlan
from ranktide.operators.skew import join_summary, with_bucketed_row_number
from ranktide.sources.workspace import materialize

WINDOW_KEY = ("feed_id", "window_end")

# A feed above this row count in any hour is skewed: its windows are ranked in buckets rather than in one task each.
MAX_ROWS_PER_HOUR = 200_000

_MEASURES = {
    "rows": "count(*)",
    "count_title": "count(title)",
    "rank_sum": "sum(rank_num)",
    "rank_count": "count(rank_num)",
}


def partial_window_stats(
    history: DataFrame,
    rules: LeaderboardRules = DEFAULT_RULES,
    keys: Sequence[str] = ("feed_id",),
) -> DataFrame:
    """Compute up to two partial aggregates per key, ``window_end`` and title, for ``merge_title_stats`` to combine.

    Spark's ``window`` would copy every row into six windows before aggregating. Instead, a title's rows for each
    clock hour are pivoted into one row with stats per run interval, which are then summed for each window.
    """
    num_steps = rules.snapshots
    run_ts = col("run_ts")
    period = col("period")
    step_aggregates = (
        expr(f"coalesce({measure} FILTER (WHERE step = {step}), 0) AS {name}_{step}")
        for name, measure in _MEASURES.items()
        for step in range(num_steps)
    )

    def build_window_stats(end_step: int) -> Column:
        window_steps = range(max(end_step - num_steps, 0), min(end_step, num_steps))
        sums = (
            expr(" + ".join(f"{name}_{step}" for step in window_steps)).alias(name)
            for name in _MEASURES
        )
        return struct(
            (period + end_step * times.RUN_INTERVAL).alias("window_end"), *sums
        )

    return (
        history.withColumn(
            "period", times.floor_time(run_ts, num_steps * times.RUN_INTERVAL)
        )
        .withColumn(
            "step",
            floor(
                times.seconds_between(period, run_ts)
                / times.RUN_INTERVAL.total_seconds()
            ),
        )
        .groupBy(*keys, "period", "title")
        .agg(*step_aggregates)
        .select(
            *keys,
            "title",
            inline(array(*map(build_window_stats, range(1, 2 * num_steps)))),
        )
        .where("rows > 0")
        .drop("rows")
    )


def aggregate_window_stats(
    history: DataFrame, prior_stats: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ``history`` per window and title, and merge the result with ``prior_stats``."""
    return merge_title_stats(
        partial_window_stats(history, rules).unionByName(prior_stats), WINDOW_KEY
    )


def window_boards(
    history: DataFrame, prior_stats: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Build a leaderboard per window from the stats defined by :func:`aggregate_window_stats`.

    The stats have more rows than their input. For non-skewed feeds, the input is therefore partitioned by feed and
    window end date first, then aggregated and ranked within those partitions.
    """
    window_end = col("window_end")

    def split_history_and_stats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.where(window_end.isNull()), df.where(window_end.isNotNull()).select(
            *prior_stats.columns
        )

    def rank_non_skewed_feeds(df: DataFrame) -> DataFrame:
        history_rows, stats_rows = split_history_and_stats(df)
        first_day, last_day = (
            (col("run_ts") + steps * times.RUN_INTERVAL).cast("date")
            for steps in (1, rules.snapshots)
        )
        days = explode(sequence(unix_date(first_day), unix_date(last_day))).alias("day")
        window_end_day = unix_date(window_end.cast("date"))
        partitioned = plan.deal(
            history_rows.select("feed_id", days, "run_ts", "rank_num", "title"),
            *FEED_DAY,
        )
        partial_stats = partial_window_stats(partitioned, rules, FEED_DAY).where(
            col("day") == window_end_day
        )
        partial_stats = partial_stats.unionByName(
            plan.deal(stats_rows.withColumn("day", window_end_day), *FEED_DAY)
        )
        keys = [*FEED_DAY, "window_end"]
        return get_top_titles(merge_title_stats(partial_stats, keys), keys, rules).drop(
            "day"
        )

    def rank_skewed_feeds(df: DataFrame) -> DataFrame:
        return get_top_titles(
            aggregate_window_stats(*split_history_and_stats(df), rules),
            WINDOW_KEY,
            rules,
        )

    combined = history.select("feed_id", "run_ts", "rank_num", "title")
    combined = combined.unionByName(
        prior_stats.withColumn("run_ts", window_end), allowMissingColumns=True
    )
    plan = WorkloadPlan(combined)
    return plan.run(combined, ordinary=rank_non_skewed_feeds, crowded=rank_skewed_feeds)


def sliding_rankings(
    history: DataFrame,
    rules: LeaderboardRules = DEFAULT_RULES,
    max_rows_per_hour: int = MAX_ROWS_PER_HOUR,
) -> DataFrame:
    """Return every title's ``position`` per feed and window. With no limit, the top-k optimization does not apply."""
    hourly_counts = history.groupBy(
        "feed_id", times.floor_time(col("run_ts"), times.HOUR)
    ).count()
    skewed_feeds = materialize(
        hourly_counts.where(col("count") > max_rows_per_hour)
        .select("feed_id")
        .distinct()
    )
    columns = (
        *WINDOW_KEY,
        "position",
        "title",
        "count_title",
        "appearance_pct",
        "avg_rank",
    )

    def rank_non_skewed_feeds(df: DataFrame) -> DataFrame:
        # Repartition the partial aggregates by window first so that merging and ranking share one shuffle.
        stats = merge_title_stats(
            partial_window_stats(df, rules).repartition(*WINDOW_KEY), WINDOW_KEY
        )
        return rank_titles(stats, WINDOW_KEY, rules).select(*columns)

    def rank_skewed_feeds(df: DataFrame) -> DataFrame:
        scored = materialize(
            score_titles(
                merge_title_stats(partial_window_stats(df, rules), WINDOW_KEY), rules
            )
        )
        sort_key = struct((-col("appearance_pct")).alias("rarity"), "avg_rank", "title")
        return with_bucketed_row_number(scored, WINDOW_KEY, sort_key).select(*columns)

    if skewed_feeds.isEmpty():
        return rank_non_skewed_feeds(history)
    non_skewed_rows = join_summary(history, skewed_feeds, ["feed_id"], "left_anti")
    skewed_rows = join_summary(history, skewed_feeds, ["feed_id"], "left_semi")
    return rank_non_skewed_feeds(non_skewed_rows).unionByName(
        rank_skewed_feeds(skewed_rows)
    )
