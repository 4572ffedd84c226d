"""Rank changes between consecutive snapshots, list turnover and title sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    map_from_entries,
    map_values,
    struct,
    try_divide,
    when,
)

from ranktide.functions.times import local_day
from ranktide.operators.listings import listings, filter_ranked_rows
from ranktide.operators.shares import FEED_DAY, Job, WorkloadPlan
from ranktide.operators.skew import prefilter_with_bloom, with_previous_run
from ranktide.operators.spans import as_spans, merge_spans
from ranktide.schemas import RUN_KEY

# Maximum gap between a title's listings within one session. Allows for one missed run.
SESSION_GAP = timedelta(minutes=20)


def compute_rank_movements(history: DataFrame) -> DataFrame:
    """Label each title in a run or the feed's previous run as ``new``, ``out``, ``up``, ``down`` or ``same``."""
    return _compute_movements(history, lambda df: df.drop("day"))


def compute_list_turnover(history: DataFrame) -> DataFrame:
    """Summarize list changes between consecutive snapshots per feed and local day."""
    rank_change = F.abs(col("rank_num").cast("bigint") - col("previous_rank"))
    turnover_aggs = (
        bool_and(col("movement") == "same").alias("unchanged"),
        count_if(col("movement") == "new").alias("entered"),
        count_if(col("movement") == "out").alias("dropped"),
        F.sum(rank_change).alias("shift"),
        count(rank_change).alias("stayed"),
    )
    comparisons = _compute_movements(
        history, lambda df: df.groupBy(*FEED_DAY, "run_ts").agg(*turnover_aggs)
    )
    return comparisons.groupBy(
        "feed_id", local_day(col("run_ts")).alias("local_day")
    ).agg(
        count("*").alias("comparisons"),
        count_if("unchanged").alias("unchanged"),
        F.sum("entered").alias("entered"),
        F.sum("dropped").alias("dropped"),
        try_divide(F.sum("shift"), F.sum("stayed")).alias("mean_shift"),
    )


def sessionize_titles(history: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each title's listings on a feed into sessions, with their length and peak rank."""
    peak = when(col("rank_num").isNotNull(), struct("rank_num", "run_ts"))
    spans = as_spans(listings(history), "run_ts").withColumns(
        {"listings": lit(1), "peak": peak}
    )
    session_aggs = (F.sum("listings").alias("listings"), F.min("peak").alias("peak"))
    return merge_spans(spans, ["feed_id", "title"], gap, *session_aggs).select(
        "feed_id",
        "title",
        col("first_ts").alias("first_run_ts"),
        col("last_ts").alias("last_run_ts"),
        "listings",
        col("peak.rank_num").alias("best_rank"),
        col("peak.run_ts").alias("peak_run_ts"),
    )


def _compute_movements(history: DataFrame, finalize: Job) -> DataFrame:
    """Compute rank movements, applying ``finalize`` to each branch (complete runs with their ``day``) before the union.

    For non-skewed feeds, each day's lists are compared in a single task. Only the first run of each day and the
    runs of skewed feeds are joined to the previous run.
    """
    rank = col("rank_num")
    previous_rank = col("previous_rank")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )

    def label_movements(df: DataFrame) -> DataFrame:
        return finalize(df.withColumn("movement", movement))

    def compare_by_day(df: DataFrame) -> DataFrame:
        return label_movements(
            _compare_intraday_runs(plan.deal(df, *FEED_DAY))
        ).unionByName(label_movements(_compare_day_boundary_runs(df)))

    def compare_by_run(df: DataFrame) -> DataFrame:
        runs = with_previous_run(df.select(*RUN_KEY).distinct()).withColumn(
            "previous_run_ts", col("previous.run_ts")
        )
        return label_movements(_compare_ranks(df, _explode_run_pairs(runs)))

    ranked = filter_ranked_rows(history).select(
        *RUN_KEY, col("run_ts").cast("date").alias("day"), "rank_num", "title"
    )
    plan = WorkloadPlan(history)
    return plan.run(ranked, ordinary=compare_by_day, crowded=compare_by_run)


def _compare_intraday_runs(df: DataFrame) -> DataFrame:
    """Return each title's current and previous rank for every run except the first of each day."""
    day_window = Window.partitionBy(*FEED_DAY).orderBy("run_ts")
    rank_pairs = expr(
        "map_zip_with(ranks, before, (t, a, b) -> struct(t AS title, a AS rank_num, b AS previous_rank))"
    )
    return (
        df.groupBy(*FEED_DAY, "run_ts", "title")
        .agg(F.min("rank_num").alias("rank_num"))
        .groupBy(*FEED_DAY, "run_ts")
        .agg(map_from_entries(collect_list(struct("title", "rank_num"))).alias("ranks"))
        .withColumns(
            {
                "previous_run_ts": lag("run_ts").over(day_window),
                "before": lag("ranks").over(day_window),
            }
        )
        .select(*RUN_KEY, "day", "previous_run_ts", inline(map_values(rank_pairs)))
        .select(
            *RUN_KEY, "day", "title", "previous_run_ts", "rank_num", "previous_rank"
        )
    )


def _compare_day_boundary_runs(df: DataFrame) -> DataFrame:
    """Compare ranks in each day's first run with the feed's previous run, regardless of the gap between them."""
    days = df.groupBy(*FEED_DAY).agg(
        F.min("run_ts").alias("run_ts"), F.max("run_ts").alias("last")
    )
    run_pairs = _explode_run_pairs(
        days.withColumn(
            "previous_run_ts",
            lag("last").over(Window.partitionBy("feed_id").orderBy("day")),
        )
    )
    return _compare_ranks(
        prefilter_with_bloom(
            df, run_pairs.select("feed_id", col("listed_at").alias("run_ts"))
        ),
        run_pairs,
    )


def _explode_run_pairs(runs: DataFrame) -> DataFrame:
    """Emit two rows per run with a ``previous_run_ts``, setting ``listed_at`` to the current and previous run time."""
    with_previous = runs.where(col("previous_run_ts").isNotNull())
    return with_previous.select(
        *RUN_KEY,
        "previous_run_ts",
        explode(array("run_ts", "previous_run_ts")).alias("listed_at")
    )


def _compare_ranks(df: DataFrame, run_pairs: DataFrame) -> DataFrame:
    rank = col("rank_num")
    is_current = col("listed_at") == col("run_ts")
    return (
        df.withColumnRenamed("run_ts", "listed_at")
        .join(run_pairs.hint("merge"), ["feed_id", "listed_at"])
        .groupBy(
            *RUN_KEY,
            col("run_ts").cast("date").alias("day"),
            "title",
            "previous_run_ts"
        )
        .agg(
            F.min(when(is_current, rank)).alias("rank_num"),
            F.min(when(~is_current, rank)).alias("previous_rank"),
        )
    )
