"""Select the history rows in a run's "last hour" lookback window.

A run reads its feed's rows from two partitions, its own hour and the previous hour, and uses the latest rows
by page time. If runs were missed, these rows can be more than an hour old.

Multi-run processing is grouped by :data:`FEED_HOUR`, the feed and the hour of the run. A day's non-skewed hours
share one task, while a skewed feed is spread across one task per hour.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    minute,
    sort_array,
    struct,
    substring,
    when,
)

from ranktide.functions import times
from ranktide.operators.shares import FEED_DAY, estimate_task_count
from ranktide.operators.skew import join_summary, top_k
from ranktide.sources.workspace import materialize

FEED_HOUR = ("feed_id", "hour_start")
MAX_SORTED_AT_ONCE = 2_000

_PARTITION = ("feed_id", "hour_key")
_FAR_FUTURE = datetime(9999, 12, 31)


def filter_recent_partitions(
    history: DataFrame, as_of: datetime, bounded: bool = True
) -> DataFrame:
    """Return the rows visible to a run at ``as_of``. If ``bounded`` is false, include later runs in the same hour."""
    hour_keys = [
        hour.strftime(times.HOUR_KEY_FORMAT) for hour in (as_of - times.HOUR, as_of)
    ]
    recent_rows = history.where(col("hour_key").isin(hour_keys))
    return (
        recent_rows.where(col("run_ts") <= times.timestamp_ntz_lit(as_of))
        if bounded
        else recent_rows
    )


def get_visible_partitions(runs: DataFrame) -> DataFrame:
    """Return the distinct ``feed_id`` and ``hour_key`` pairs visible to any of the ``runs``."""
    return runs.select(
        "feed_id", explode(times.hour_keys_seen(col("run_ts"))).alias("hour_key")
    ).distinct()


def get_latest_rows(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows per key by page time descending, then rank and title, with their ``position``."""
    return top_k(rows, keys, [desc("page_time"), "rank_num", "title"], limit)


def latest_entries_per_hour(history: DataFrame, limit: int) -> DataFrame:
    """For each feed and hour with a run, return the latest ``entries`` from that partition and the previous hour's."""
    hours_with_runs = _with_hour_start(history).select(*FEED_HOUR).distinct()
    partition_entries = _explode_to_visible_hours(
        _collect_latest_entries(history, _PARTITION, limit)
    )
    return _merge_latest_entries(
        partition_entries.join(hours_with_runs.hint("merge"), list(FEED_HOUR)),
        FEED_HOUR,
        limit,
    )


def latest_entries_per_run(
    history: DataFrame, runs: DataFrame, limit: int, arrival: str | None = None
) -> DataFrame:
    """Return the latest ``entries`` visible to each of the distinct ``runs``, newest first (null or empty if none).

    Rows from later runs are not visible. If ``arrival`` names a column in both inputs, rows that arrived after
    the run are also excluded.

    A non-skewed feed-hour is sorted once as a single array, which each run filters to its visible entries. Hours
    that read a partition with more than ``MAX_SORTED_AT_ONCE`` rows for the feed use a staged merge instead, with
    the same result. Downstream steps can avoid a shuffle by also grouping by the run's ``day``.
    """
    time_cols = ["run_ts", *([arrival] if arrival else [])]
    runs = _with_hour_start(runs.select("feed_id", *time_cols))
    partition_sizes = history.groupBy(*_PARTITION).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_tasks = estimate_task_count(history.sparkSession, total_rows or 0)
    if (max_partition_rows or 0) <= MAX_SORTED_AT_ONCE:
        return _latest_by_single_sort(history, runs, limit, time_cols, num_tasks)

    large_partitions = materialize(
        partition_sizes.where(col("count") > MAX_SORTED_AT_ONCE)
    )
    skewed_hours = (
        _explode_to_visible_hours(large_partitions).select(*FEED_HOUR).distinct()
    )
    visible_partitions = get_visible_partitions(
        skewed_hours.withColumnRenamed("hour_start", "run_ts")
    )
    regular_runs, skewed_runs = (
        join_summary(runs, skewed_hours, FEED_HOUR, how)
        for how in ("left_anti", "left_semi")
    )
    regular_rows = join_summary(history, large_partitions, _PARTITION, "left_anti")
    regular_entries = _latest_by_single_sort(
        regular_rows, regular_runs, limit, time_cols, num_tasks
    )
    skewed_entries = _latest_by_staged_merge(
        join_summary(history, visible_partitions, _PARTITION, "left_semi"),
        skewed_runs,
        limit,
        time_cols,
    )
    skewed_entries = skewed_runs.select(*FEED_HOUR, "run_ts").join(
        skewed_entries, [*FEED_HOUR, "run_ts"], "left"
    )
    return regular_entries.unionByName(
        skewed_entries.withColumn("day", col("hour_start").cast("date")),
        allowMissingColumns=True,
    )


def _latest_by_single_sort(
    history: DataFrame,
    runs: DataFrame,
    limit: int,
    time_cols: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Select each run's latest entries from one sorted array per feed-hour.

    Rows and runs are shuffled once, by feed and day. Only the last hour of each day is replicated to the next day.
    """

    def is_visible(entry: Column) -> Column:
        return reduce(
            and_, (entry[f"own_{time_col}"] <= col(time_col) for time_col in time_cols)
        )

    partition_date = substring("hour_key", 1, 10).try_cast("date")
    is_last_hour = substring("hour_key", 12, 2) == "23"
    days = when(is_last_hour, array(partition_date, partition_date + 1)).otherwise(
        array(partition_date)
    )
    rows = history.select(
        explode(days).alias("day"),
        *_PARTITION,
        *time_cols,
        "page_time",
        "rank_num",
        "title",
    )
    timestamped_entry = _entry_struct(
        *(col(time_col).alias(f"own_{time_col}") for time_col in time_cols)
    )
    partition_entries = (
        rows.repartition(num_tasks, *FEED_DAY)
        .groupBy("day", *_PARTITION)
        .agg(collect_list(timestamped_entry).alias("entries"))
    )
    target_runs = runs.select(
        *FEED_HOUR,
        col("hour_start").cast("date").alias("day"),
        struct(*time_cols).alias("run"),
    )
    return (
        _explode_to_visible_hours(partition_entries)
        .unionByName(
            target_runs.repartition(num_tasks, *FEED_DAY), allowMissingColumns=True
        )
        .groupBy("day", *FEED_HOUR)
        .agg(
            sort_array(flatten(collect_list("entries"))).alias("entries"),
            collect_list("run").alias("runs"),
        )
        .select("day", *FEED_HOUR, "entries", inline("runs"))
        .select(
            "day",
            *FEED_HOUR,
            "run_ts",
            F.slice(F.filter("entries", is_visible), 1, limit).alias("entries"),
        )
    )


def _latest_by_staged_merge(
    history: DataFrame, runs: DataFrame, limit: int, time_cols: Sequence[str]
) -> DataFrame:
    """Select each run's latest entries with a staged top-k merge.

    The latest rows of a union are among the latest rows of its inputs, so arrays of ``limit`` entries are merged:

    1. Per load. This truncates oversized lists before any shuffle.
    2. Per minute with runs. Loads visible to every run in the minute take the ``time_cols`` values of its first run,
       so they merge into one array. Regardless of capture frequency, a load is replicated to at most 120 minutes.
    3. Per run, combining that array with the loads from the same minute.

    The last two stages share one shuffle.
    """

    def is_at_or_before(cutoff_col: str) -> Column:
        return reduce(
            and_, (col(time_col) <= col(cutoff_col)[time_col] for time_col in time_cols)
        )

    loads = _explode_to_visible_hours(
        _collect_latest_entries(history, [*_PARTITION, *time_cols], limit)
    )
    runs_by_minute = (
        runs.repartition(*FEED_HOUR)
        .groupBy(*FEED_HOUR, minute("run_ts").alias("minute"))
        .agg(
            struct(*(F.min(time_col).alias(time_col) for time_col in time_cols)).alias(
                "first"
            ),
            struct(*(F.max(time_col).alias(time_col) for time_col in time_cols)).alias(
                "last"
            ),
            collect_list(struct(*time_cols)).alias("runs"),
        )
    )
    visible_per_minute = (
        loads.join(runs_by_minute.hint("merge"), list(FEED_HOUR))
        .where(is_at_or_before("last"))
        .withColumns(
            {
                time_col: greatest(time_col, col("first")[time_col])
                for time_col in time_cols
            }
        )
    )
    visible_per_run = (
        _merge_latest_entries(
            visible_per_minute,
            [*FEED_HOUR, "minute", *time_cols],
            limit,
            first("runs").alias("runs"),
        )
        .withColumn("run", explode("runs"))
        .where(is_at_or_before("run"))
        .withColumn("run_ts", col("run.run_ts"))
    )
    return _merge_latest_entries(visible_per_run, [*FEED_HOUR, "run_ts"], limit)


def with_visible_aggregate(
    runs: DataFrame,
    history: DataFrame,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add column ``name``: ``agg_func`` (``min``, ``max`` or ``sum``) of ``value`` over each run's visible rows."""
    loads = _explode_to_visible_hours(
        history.groupBy(*_PARTITION, "run_ts").agg(agg_func(value).alias(name))
    )
    return (
        _with_hour_start(runs)
        .withColumn("is_run", lit(True))
        .unionByName(loads, allowMissingColumns=True)
        .withColumn(
            name, agg_func(name).over(Window.partitionBy(*FEED_HOUR).orderBy("run_ts"))
        )
        .where("is_run")
        .drop("is_run", "hour_start")
    )


def _entry_struct(*extra_fields: Column) -> Column:
    """Build an entry struct whose field order makes the latest entry sort first."""
    age = times.timestamp_ntz_lit(_FAR_FUTURE) - col("page_time")
    return struct(
        col("page_time").isNull().alias("undated"),
        age.alias("age"),
        "rank_num",
        "title",
        *extra_fields,
    )


def _collect_latest_entries(
    history: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Collect the latest ``limit`` rows per key into a sorted ``entries`` array."""
    latest_rows = get_latest_rows(history, keys, limit)
    return latest_rows.groupBy(*keys).agg(
        sort_array(collect_list(_entry_struct())).alias("entries")
    )


def _merge_latest_entries(
    partial_entries: DataFrame, keys: Sequence[str], limit: int, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's arrays. Only the ``limit`` arrays with the latest first entries can contribute to the result."""
    candidates = top_k(partial_entries, keys, [col("entries")[0]], limit)
    entries = F.slice(sort_array(flatten(collect_list("entries"))), 1, limit)
    return candidates.groupBy(*keys).agg(entries.alias("entries"), *extra_aggs)


def _with_hour_start(runs: DataFrame) -> DataFrame:
    return runs.withColumn("hour_start", times.floor_time(col("run_ts"), times.HOUR))


def _explode_to_visible_hours(df: DataFrame) -> DataFrame:
    """Replicate each row to the two hours whose runs read it: its partition's hour and the next."""
    return (
        df.withColumn("filed_at", times.parse_run_id(col("hour_key")))
        .withColumn(
            "hour_start", explode(array("filed_at", col("filed_at") + times.HOUR))
        )
        .drop("hour_key", "filed_at")
    )
