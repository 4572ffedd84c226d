"""Build model examples from listings, with point-in-time features and labels observed after a forecast horizon."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    rint,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from ranktide.functions import times
from ranktide.operators.listings import (
    RUN_SLOTS,
    clamp_rank,
    fold,
    filter_ranked_rows,
    hash_title,
)
from ranktide.operators.shares import WorkloadPlan
from ranktide.schemas import RUN_KEY

# Offsets of a title's lagged rank features, in listings: 1 is the previous listing, 2 the one before it, and so on.
LAGS = (1, 2, 3, 4, 6, 9, 12, 24, 48)

_GROWTH_PERIOD = timedelta(minutes=30)
_STRETCH = 4 * times.HOUR
_WEEK = 7 * times.DAY

_MAX_REACH = 5
_MAX_GROWTH = 2
# Each listing is packed into ten bits for the shuffle: four for rank, then three each for reach and growth.
_REACH_AT, _GROWTH_AT, _LISTING_BITS = 4, 7, 10


def split_examples(
    history: DataFrame, cutoff: datetime, horizon: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return training examples built only from rows before ``cutoff``, and scoring examples from ``cutoff`` onward.

    Features available at run time are ``rank_num``, the title's lagged ranks ``lag_n`` on the feed, and its ``reach``
    (0 to 5) and ``growth`` (-2 to 2) across all feeds. Labels available ``horizon`` later are whether the feed was
    ``observed`` and the title's ``later_rank``, which is null if it was not listed. Training does not need the title
    text, so ``title`` is hashed in the training examples.
    """
    run_ts = col("run_ts")
    train_history = history.where(run_ts < times.timestamp_ntz_lit(cutoff))
    train_df = _build_examples(
        train_history.withColumn(
            "title", hash_title(train_history.select("title").distinct())
        ),
        horizon,
    )
    scoring_df = _build_examples(
        history.where(
            run_ts >= times.timestamp_ntz_lit(cutoff - _max_lookback(max(LAGS)))
        ),
        horizon,
    )
    return train_df.where("observed"), scoring_df.where(
        run_ts >= times.timestamp_ntz_lit(cutoff)
    )


def _build_examples(history: DataFrame, horizon: timedelta) -> DataFrame:
    """Build examples in two shuffles: by title for cross-feed features, then packed hourly rows by feed for the rest."""
    run_ts = col("run_ts")
    horizon_micros = _to_microseconds(horizon)

    def build_by_feed(hourly_df: DataFrame) -> DataFrame:
        horizon_window = (
            Window.partitionBy("feed_id", "week")
            .orderBy("moment")
            .rangeBetween(horizon_micros, horizon_micros)
        )
        listings = _with_week_offset_micros(
            _unpack_hourly_listings(
                plan.deal(_bucket_by_week(hourly_df, horizon), "feed_id", "week")
            )
        )
        return _with_lag_lead_ranks(
            listings.withColumn("observed", F.max(lit(True)).over(horizon_window)),
            horizon,
        )

    def build_by_title(hourly_df: DataFrame) -> DataFrame:
        later_runs = filter_ranked_rows(history).select(*RUN_KEY).distinct()
        observed = later_runs.select(
            "feed_id", (run_ts - horizon).alias("run_ts"), lit(True).alias("observed")
        )
        return _with_lag_lead_ranks(
            _with_week_offset_micros(
                _unpack_hourly_listings(_bucket_by_week(hourly_df, horizon)).join(
                    observed, list(RUN_KEY), "left"
                )
            ),
            horizon,
        )

    plan = WorkloadPlan(history)
    return plan.run(
        _pack_hourly_listings(history, plan),
        ordinary=build_by_feed,
        crowded=build_by_title,
    )


def _to_microseconds(duration: timedelta) -> int:
    return int(duration.total_seconds()) * 10**6


def _max_lookback(lag: int) -> timedelta:
    """Return the maximum age of the ``lag``-th previous listing, allowing a title to miss every other run."""
    return (2 * lag + 1) * times.RUN_INTERVAL


def _bucket_by_week(hourly_df: DataFrame, horizon: timedelta) -> DataFrame:
    """Assign rows to weekly buckets that overlap enough to cover the lookback and the horizon.

    This avoids skew: a title that never leaves a list is split across tasks.
    """
    first_ts = col("first_turn")
    last_ts = col("first_turn") + RUN_SLOTS[-1] * times.RUN_INTERVAL
    bounds = (
        first_ts - horizon,
        last_ts - horizon,
        first_ts + _max_lookback(max(LAGS)),
        last_ts + _max_lookback(max(LAGS)),
    )
    weeks = array(*(times.floor_time(ts, _WEEK) for ts in bounds))
    return hourly_df.withColumn("week", explode(array_distinct(weeks)))


def _with_week_offset_micros(listings: DataFrame) -> DataFrame:
    """Add the offset into the week in microseconds; window frames compare integers much faster than decimals."""
    seconds = times.exact_seconds_between(col("week"), col("run_ts"))
    return listings.withColumn("moment", (seconds * 10**6).cast("bigint"))


def _with_lag_lead_ranks(listings: DataFrame, horizon: timedelta) -> DataFrame:
    """Add lag and lead ranks to each listing, then drop the overlap rows from each weekly bucket."""
    run_ts = col("run_ts")
    title_window = Window.partitionBy("feed_id", "title", "week").orderBy("moment")
    horizon_micros = _to_microseconds(horizon)
    columns = {
        "later_rank": F.min("rank_num").over(
            title_window.rangeBetween(horizon_micros, horizon_micros)
        )
    }
    for lag in LAGS:
        is_recent = run_ts - F.lag("run_ts", lag).over(title_window) <= _max_lookback(
            lag
        )
        columns[f"lag_{lag}"] = when(
            is_recent, F.lag("rank_num", lag).over(title_window)
        )
    return (
        listings.withColumns(columns)
        .where(col("week") == times.floor_time(run_ts, _WEEK))
        .drop("week", "moment")
    )


def _pack_hourly_listings(history: DataFrame, plan: WorkloadPlan) -> DataFrame:
    """Bit-pack each listing's rank, reach and growth into one ``packed`` integer per feed, title and hour.

    Reach is the number of feeds listing the title in a scheduled run slot and growth is its change, both on a log2
    scale. Off-schedule runs are not counted: they occur after their slot, so they would leak future data into its other
    runs. To avoid skew from popular titles, each title is split into buckets of a few hours with lookback overlap.
    """
    run_ts = col("run_ts")
    first_slot_ts = col("first_turn")
    ranks = col("ranks")
    lookback_slots = _GROWTH_PERIOD // times.RUN_INTERVAL
    title_window = Window.partitionBy("title", "stretch").orderBy("hour")

    def log2_feed_count(slot: int) -> Column:
        hour_offset, slot = divmod(slot, len(RUN_SLOTS))
        feed_count = count_if(col("on_schedule") & ranks[slot].isNotNull())
        return log2(
            1 + feed_count.over(title_window.rangeBetween(hour_offset, hour_offset))
        )

    def pack_slot(slot: int) -> Column:
        current = col(f"feeds_{slot + lookback_slots}")
        previous = col(f"feeds_{slot}")
        reach = least(rint(current), lit(_MAX_REACH)).cast("int")
        growth = greatest(
            least(rint(current - previous), lit(_MAX_GROWTH)), lit(-_MAX_GROWTH)
        ).cast("int")
        bits = (
            clamp_rank(ranks[slot])
            + shiftleft(reach, _REACH_AT)
            + shiftleft(growth + _MAX_GROWTH, _GROWTH_AT)
        )
        return when(
            ranks[slot].isNotNull(), shiftleft(bits, slot * _LISTING_BITS)
        ).otherwise(0)

    first_bucket, last_bucket = (
        times.step_number(ts, _STRETCH) for ts in (run_ts, run_ts + _GROWTH_PERIOD)
    )
    bucketed_df = filter_ranked_rows(history).select(
        explode(sequence(first_bucket, last_bucket)).alias("stretch"),
        *RUN_KEY,
        "rank_num",
        "title",
    )
    return (
        fold(plan.deal(bucketed_df, "title", "stretch"), "stretch")
        .withColumn("hour", times.step_number(first_slot_ts, times.HOUR))
        .withColumn(
            "on_schedule",
            first_slot_ts == times.floor_time(first_slot_ts, times.RUN_INTERVAL),
        )
        .withColumns(
            {
                f"feeds_{slot + lookback_slots}": log2_feed_count(slot)
                for slot in range(-lookback_slots, len(RUN_SLOTS))
            }
        )
        .where(col("stretch") == times.step_number(first_slot_ts, _STRETCH))
        .select(
            "feed_id",
            "first_turn",
            "title",
            sum(map(pack_slot, RUN_SLOTS)).alias("packed"),
        )
    )


def _unpack_hourly_listings(hourly_df: DataFrame) -> DataFrame:
    """Explode the hourly ``packed`` values into one row per listing."""

    def extract_bits(column: str, start: int, end: int) -> Column:
        return shiftright(column, start).bitwiseAND(2 ** (end - start) - 1).cast("int")

    slot_values = array(
        *(
            extract_bits("packed", slot * _LISTING_BITS, (slot + 1) * _LISTING_BITS)
            for slot in RUN_SLOTS
        )
    )
    listings = hourly_df.select(
        "*", posexplode(slot_values).alias("turn", "listing")
    ).where("listing <> 0")
    return listings.select(
        "feed_id",
        (col("first_turn") + col("turn") * times.RUN_INTERVAL).alias("run_ts"),
        "title",
        "week",
        extract_bits("listing", 0, _REACH_AT).alias("rank_num"),
        extract_bits("listing", _REACH_AT, _GROWTH_AT).cast("double").alias("reach"),
        (extract_bits("listing", _GROWTH_AT, _LISTING_BITS) - _MAX_GROWTH)
        .cast("double")
        .alias("growth"),
    )
