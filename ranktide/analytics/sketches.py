"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ranktide.functions import times
from ranktide.operators.listings import filter_titled_rows

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
_HLL_PRECISION = 14

# Bounds the quantile rank error at 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2000
_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_hourly_title_sketches(history: DataFrame) -> DataFrame:
    """Return the titled row count and a persistable HyperLogLog sketch of the titles for each hour.

    Titles are hashed first because the sketch ignores empty strings.
    """
    return (
        filter_titled_rows(history)
        .groupBy(times.floor_time(col("run_ts"), times.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("title"), _HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct title counts at the ``hour``, ``day`` and ``all`` grains using only the hourly sketches."""
    grain = (
        when(grouping("day") == 1, "all")
        .when(grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    day = times.floor_time(col("hour_start"), times.DAY)
    return (
        sketches.withColumns({"day": day, "hour": col("hour_start")})
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            coalesce("hour", F.min(day)).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_titles"),
        )
        .drop("day", "hour")
    )


def find_frequent_titles(
    history: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return all titles with a row share of at least ``support`` per local day, and none below ``support - error``.

    The error of a frequent-items sketch with ``10 / error`` counters is well under ``error / 2``, so the threshold
    is set halfway between the two bounds.
    """
    threshold = support - error / 2
    top_items = call_function(
        "approx_top_k", col("title"), lit(int(2 / threshold)), lit(int(10 / error))
    )
    return (
        filter_titled_rows(history)
        .groupBy(times.local_day(col("run_ts")).alias("local_day"))
        .agg(count("*").alias("day_rows"), top_items.alias("items"))
        .select(
            "local_day", "day_rows", inline("items").alias("title", "estimated_count")
        )
        .where(col("estimated_count") >= threshold * col("day_rows"))
        .select("local_day", "title", "day_rows", "estimated_count")
    )


def summarize_load_delays(history: DataFrame) -> DataFrame:
    """Compute load delay quantiles in seconds and an exact count of rows over one run interval late, per partition."""
    delay = times.seconds_between(col("run_ts"), col("loaded_at"))
    hourly_stats = (
        history.withColumn("delay", delay)
        .groupBy("hour_key")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > times.RUN_INTERVAL.total_seconds()).alias(
                "late_rows"
            ),
            percentile_approx(
                "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {
        name: col("quantiles")[index] for index, name in enumerate(_DELAY_QUANTILES)
    }
    return hourly_stats.withColumns(quantiles).drop("quantiles")
