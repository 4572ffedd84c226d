"""Deduplicate history rows into listings.

A *listing* is one title in one run, with its best rank in that run. Analyses start from listings so that
duplicate loads of a run do not increase its weight.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    minute,
    posexplode,
    when,
    xxhash64,
)

from ranktide.functions.times import HOUR, MINUTE, RUN_INTERVAL
from ranktide.operators.shares import WorkloadPlan
from ranktide.schemas import RUN_KEY

LIST_SIZE = 10
OFF_LIST_RANK = LIST_SIZE + 1

# Slot indices of the scheduled runs within an hour.
RUN_SLOTS = range(HOUR // RUN_INTERVAL)

# Sorts after every rank and overflows to null when converted back to int with ``try_cast``.
_NULL_RANK_SENTINEL = 2**31


def filter_titled_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a non-null title."""
    return history.where(col("title").isNotNull())


def filter_ranked_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a non-null title and rank."""
    return filter_titled_rows(history).where(col("rank_num").isNotNull())


def hash_title(titles: DataFrame) -> Column:
    """Hash ``title`` using the first seed that produces no collisions among the distinct ``titles``."""
    candidates = (xxhash64(lit(seed), "title") for seed in count())
    title_hash = next(
        title_hash
        for title_hash in candidates
        if titles.groupBy(title_hash).count().where("count > 1").isEmpty()
    )
    return when(col("title").isNotNull(), title_hash)


def listings(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and title. ``rank_num`` is the best rank, or null if no row has one."""
    return unpack_listings(pack_hourly_listings(history)).select(
        *RUN_KEY, "title", "rank_num"
    )


def pack_hourly_listings(history: DataFrame) -> DataFrame:
    """Return the listings in the packed hourly format produced by :func:`fold`.

    Non-skewed feeds are repartitioned by feed and title, a partitioning that downstream per-title steps can reuse.
    Skewed feeds are deduplicated map-side, before the shuffle.
    """
    plan = WorkloadPlan(history)
    titled = filter_titled_rows(history).select(*RUN_KEY, "rank_num", "title")
    return plan.run(
        titled,
        ordinary=lambda df: fold(plan.deal(df, "feed_id", "title")),
        crowded=fold,
    )


def with_run_slots(df: DataFrame) -> DataFrame:
    """Add ``turn``, the run's slot index within its hour, and ``first_turn``, its timestamp shifted back to slot 0."""
    with_slot = df.withColumn(
        "turn", floor(minute("run_ts") / (RUN_INTERVAL / MINUTE)).cast("int")
    )
    return with_slot.withColumn(
        "first_turn", col("run_ts") - col("turn") * RUN_INTERVAL
    )


def fold(titled: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rows with non-null titles into packed hourly listings, also grouping by any extra ``keys``.

    A title usually appears in several consecutive runs, so it is stored as one row with a ``ranks`` array of its best
    rank per run slot (null where unlisted). This produces about a quarter as many rows as grouping by run.
    """
    rank = coalesce(col("rank_num").cast("bigint"), lit(_NULL_RANK_SENTINEL))
    best_ranks = array(*(F.min(when(col("turn") == slot, rank)) for slot in RUN_SLOTS))
    return (
        with_run_slots(titled)
        .groupBy("feed_id", "title", *keys, "first_turn")
        .agg(best_ranks.alias("ranks"))
    )


def unpack_listings(hourly_listings: DataFrame) -> DataFrame:
    """Explode the output of :func:`fold` into one row per listing, with ``run_ts`` and ``rank_num``."""
    run_ts = col("first_turn") + col("turn") * RUN_INTERVAL
    return (
        hourly_listings.select("*", posexplode("ranks").alias("turn", "rank"))
        .where(col("rank").isNotNull())
        .withColumns({"run_ts": run_ts, "rank_num": col("rank").try_cast("int")})
        .drop("first_turn", "ranks", "turn", "rank")
    )


def clamp_rank(rank: Column) -> Column:
    """Clamp a non-null rank between 1 (best) and :data:`OFF_LIST_RANK`."""
    return least(greatest(rank, lit(1)), lit(OFF_LIST_RANK))


def clamped_listings(history: DataFrame) -> DataFrame:
    """Return ranked listings for model training, with out-of-range ranks clamped."""
    return listings(filter_ranked_rows(history)).withColumn(
        "rank_num", clamp_rank(col("rank_num"))
    )
