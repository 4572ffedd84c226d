"""Data quality checks for captured and loaded snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
)

from ranktide.functions import paths, times
from ranktide.operators import recency, skew
from ranktide.operators import snapshots as snapshot_ops
from ranktide.operators.boards import DEFAULT_RULES, LeaderboardRules
from ranktide.operators.listings import LIST_SIZE
from ranktide.operators.sets import fingerprint
from ranktide.operators.shares import WorkloadPlan
from ranktide.schemas import RUN_KEY
from ranktide.sources.inputs import ensure_min_partitions
from ranktide.sources.workspace import materialize


def audit_snapshots(history: DataFrame) -> DataFrame:
    """Validate that each run has one page time and ten distinct titles ranked 1 to 10.

    Distinct counts on three columns expand every row into four. That cost is only justified for skewed feeds, whose
    runs may be too large for ``collect_set``.
    """
    plan = WorkloadPlan(history)

    def audit_with_collect_set(df: DataFrame) -> DataFrame:
        return _audit_runs(
            plan.deal(df, *RUN_KEY), lambda name: size(collect_set(name)).cast("bigint")
        )

    return plan.run(
        history,
        ordinary=audit_with_collect_set,
        crowded=lambda df: _audit_runs(df, F.count_distinct),
    )


def _audit_runs(
    history: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    rank = col("rank_num")
    rank_bit = when(
        rank.between(1, LIST_SIZE), F.pow(2, rank).cast("bigint")
    ).otherwise(0)
    run_stats = history.groupBy(*RUN_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("loaded_at").alias("loads"),
        count_distinct("page_time").alias("page_times"),
        count_if(
            col("page_time").isNull() | rank.isNull() | col("title").isNull()
        ).alias("null_rows"),
        (LIST_SIZE - bit_count(bit_or(rank_bit))).cast("bigint").alias("missing_ranks"),
        count_if(~rank.between(1, LIST_SIZE)).alias("stray_ranks"),
        (count("title") - count_distinct("title")).alias("repeated_titles"),
    )
    errors = col("null_rows") + col("missing_ranks") + col("repeated_titles")
    return run_stats.withColumn(
        "ok", (col("row_count") == LIST_SIZE) & (col("page_times") == 1) & (errors == 0)
    )


def audit_partitions(history: DataFrame) -> DataFrame:
    """Count rows, runs and rows with a page time outside the partition hour, per feed and partition."""
    return history.groupBy("feed_id", "hour_key").agg(
        count("*").alias("row_count"),
        F.count_distinct("run_ts").alias("runs"),
        F.min("run_ts").alias("first_run_ts"),
        count_if(times.hour_key(col("page_time")) != col("hour_key")).alias(
            "off_hour_rows"
        ),
    )


def find_missed_runs(history: DataFrame, files: DataFrame) -> DataFrame:
    """Return the scheduled runs missing between each feed's first and last run, with their backfill parameters.

    The schedule is exploded by day first, so no row holds more than one day of slots.
    """
    run_ts, day = col("run_ts"), col("day")
    runs = history.select(*RUN_KEY).distinct()
    days = sequence(col("first").cast("date"), col("last").cast("date"))
    slots = sequence(lit(0), lit(times.DAY // times.RUN_INTERVAL - 1))
    run_ranges = runs.groupBy("feed_id").agg(
        F.min("run_ts").alias("first"), F.max("run_ts").alias("last")
    )
    expected_runs = (
        skew.repartition_for_fan_out(run_ranges.withColumn("day", explode(days)))
        .withColumn("turn", explode(slots))
        .withColumn(
            "run_ts", day.cast("timestamp_ntz") + col("turn") * times.RUN_INTERVAL
        )
        .where(run_ts.between(col("first"), col("last")))
    )
    landed_files = files.select(
        "feed_id", col("file_path").alias("input_path"), lit(True).alias("file_waiting")
    )
    return (
        expected_runs.join(runs, list(RUN_KEY), "left_anti")
        .withColumn("input_path", paths.input_path(run_ts))
        .join(landed_files.distinct(), ["feed_id", "input_path"], "left")
        .select(
            *RUN_KEY,
            times.run_id(run_ts).alias("run_id"),
            "input_path",
            paths.output_path(run_ts).alias("output_path"),
            times.hour_key(run_ts).alias("hour_key"),
            times.hour_key(run_ts - times.HOUR).alias("prev_hour_key"),
            col("file_waiting").isNotNull().alias("file_waiting"),
        )
    )


def classify_landing_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Label each landing file as ``pending`` if it would be loaded, or with the reason it would be skipped."""
    entries = snapshot_ops.parse_entries(col("file_text"))
    classified = snapshot_ops.classify_files(ensure_min_partitions(files)).withColumn(
        "entries", entries
    )
    malformed = F.filter(
        "entries",
        lambda row: row.page_time.isNull() | row.rank_num.isNull() | row.title.isNull(),
    )
    file_stats = classified.select(
        "file_id",
        *RUN_KEY,
        "reason",
        size("entries").cast("bigint").alias("row_count"),
        size(malformed).cast("bigint").alias("damaged_rows"),
    )
    loaded_runs = history.select(*RUN_KEY, lit(True).alias("loaded")).distinct()
    runs = (
        skew.first_per_key(
            snapshot_ops.usable_files(files), RUN_KEY, snapshot_ops.ARRIVAL_ORDER
        )
        .select(*RUN_KEY, col("file_id").alias("first_file"))
        .join(loaded_runs, list(RUN_KEY), "left")
    )
    status = (
        when(col("reason").isNotNull(), col("reason"))
        .when(col("loaded"), "already_loaded")
        .when(col("file_id") != col("first_file"), "superseded")
        .otherwise("pending")
    )
    joined = skew.join_summary(file_stats, runs, RUN_KEY, "left")
    return joined.select(
        "file_id", *RUN_KEY, "row_count", "damaged_rows", status.alias("status")
    )


def audit_window_coverage(
    history: DataFrame, rules: LeaderboardRules = DEFAULT_RULES
) -> DataFrame:
    """Report the coverage of each run's leaderboard window and whether its row limit truncates a list."""
    times_only = history.withColumns({"rank_num": lit(0), "title": lit(0)})
    latest = recency.latest_entries_per_run(
        times_only, history.select(*RUN_KEY).distinct(), rules.rows + 1
    )
    ages = coalesce("entries.age", array())
    window_ages = F.slice(ages, 1, rules.rows)
    metrics = {
        "rows_used": size(window_ages).cast("bigint"),
        "page_times": size(array_compact(array_distinct(window_ages))).cast("bigint"),
        "span_seconds": (array_max(window_ages) - array_min(window_ages)).cast(
            "bigint"
        ),
        "cut_midway": coalesce(
            get(ages, rules.rows - 1) == get(ages, rules.rows), lit(False)
        ),
    }
    coverage = recency.with_visible_aggregate(
        latest.withColumns(metrics), history, "rows_seen", F.sum, lit(1)
    )
    return coverage.fillna(0, "rows_seen").select(*RUN_KEY, "rows_seen", *metrics)


def audit_clock_offsets(history: DataFrame, tolerance_seconds: int = 1800) -> DataFrame:
    """Summarize each feed's clock offset (page time minus scheduler time, in seconds) and count outliers."""
    readings = (
        history.where(col("page_time").isNotNull())
        .select(*RUN_KEY, "page_time")
        .distinct()
    )
    offset = times.seconds_between(col("run_ts"), col("page_time"))
    offsets = materialize(
        readings.groupBy("feed_id", offset.alias("offset")).agg(
            count("*").alias("readings")
        )
    )
    is_outlier = F.abs(col("offset") - col("median")) > tolerance_seconds
    return (
        skew.join_summary(
            offsets,
            skew.lower_median(offsets, ["feed_id"], "offset", "readings"),
            ["feed_id"],
        )
        .groupBy("feed_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("offset").alias("min_offset"),
            F.min("median").alias("median_offset"),
            F.max("offset").alias("max_offset"),
            F.sum(when(is_outlier, col("readings")).otherwise(0)).alias("outliers"),
        )
    )


def find_stale_feeds(history: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs in which a feed served the same list.

    Lists are compared by a 128-bit fingerprint of their entries to avoid holding a whole list in memory.
    """
    page_time_aggs = (
        F.min("earliest_page").alias("earliest_page"),
        F.max("latest_page").alias("latest_page"),
    )
    entries = history.groupBy(*RUN_KEY, "rank_num", "title").agg(
        F.min("page_time").alias("earliest_page"),
        F.max("page_time").alias("latest_page"),
    )
    content_hash = fingerprint(
        col("rank_num").isNull(), "rank_num", col("title").isNull(), "title"
    )
    runs = materialize(
        entries.groupBy(*RUN_KEY).agg(content_hash.alias("content"), *page_time_aggs)
    )

    streak_start = when(
        ~col("content").eqNullSafe(col("previous.content")), col("run_ts")
    )
    lagged = materialize(skew.with_previous_run(runs, "content"))
    return (
        skew.with_running_aggregate(
            lagged,
            "opened_before",
            F.max,
            streak_start,
            keys=["feed_id"],
            order=["run_ts"],
        )
        .groupBy(
            "feed_id", coalesce(streak_start, "opened_before").alias("first_run_ts")
        )
        .agg(
            F.max("run_ts").alias("last_run_ts"),
            count("*").alias("runs"),
            *page_time_aggs,
        )
        .where(col("runs") >= min_runs)
        .withColumn(
            "clock_stuck",
            coalesce(col("earliest_page") == col("latest_page"), lit(False)),
        )
        .drop("earliest_page", "latest_page")
    )
