"""Skew-resistant per-key operations that stay distributed when a hot key holds much of the data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from ranktide.functions.times import HOUR, floor_time

MAX_BROADCAST_KEYS = 200_000

_MEDIAN_BAND = 4096


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``position``.

    Spark limits each key to ``k`` rows in every map task before the shuffle (``WindowGroupLimit``, for ``k``
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives all rows of a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_k(rows, keys, order, 1).drop("position")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``summary`` with a few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if the join has its own shuffles, not if it inherits
    its partitioning from an upstream aggregation or a downstream step relies on it. Adding the keys' hash as a
    join key prevents both cases. Spark may still broadcast the summary based on its own size estimate.
    """
    left, right = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (rows, summary)
    )
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition ahead of a fan-out, because AQE only sees the small size of the input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def prefilter_by_keys(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Reduce a later shuffle with a broadcast semi join on all columns of ``included_keys``.

    The keys should be distinct. They are counted first, and ``rows`` is returned unfiltered if there are more
    than ``MAX_BROADCAST_KEYS``.
    """
    if included_keys.count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(included_keys), included_keys.columns, "left_semi")


def prefilter_with_bloom(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Like :func:`prefilter_by_keys`, for any number of keys. Keeps all matching rows and a few false positives."""
    return rows.join(*_build_bloom_filter(rows, included_keys), "left_semi")


def anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Perform an exact anti join on all columns of ``excluded_keys``, shuffling only rows that pass a Bloom filter."""
    excluded_keys = excluded_keys.select(*_cast_keys_like(rows, excluded_keys))
    bloom_filter, may_match = _build_bloom_filter(rows, excluded_keys)
    false_positives = join_summary(
        rows.join(bloom_filter, may_match, "left_semi"),
        excluded_keys,
        excluded_keys.columns,
        "left_anti",
    )
    return rows.join(bloom_filter, may_match, "left_anti").unionByName(false_positives)


def _cast_keys_like(rows: DataFrame, keys: DataFrame) -> list[Column]:
    """Cast the columns of ``keys`` to their types in ``rows``, because a value's hash depends on its type."""
    return [
        col(name).cast(rows.schema[name].dataType).alias(name) for name in keys.columns
    ]


def _build_bloom_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter for ``keys`` and the join condition that tests membership.

    The filter has at most ``MAX_BROADCAST_KEYS`` 64-bit words. Each key sets three bits in a single word.
    """
    key_hash = xxhash64(*_cast_keys_like(rows, keys))
    word_index = pmod(shiftright(key_hash, 18), lit(MAX_BROADCAST_KEYS))
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    backwards: bool = False,
    stretch: Column | None = None,
) -> DataFrame:
    """Add column ``name``: ``agg_func`` (``min``, ``max`` or ``sum``) of ``value`` over the key's preceding rows.

    With ``backwards``, aggregate the following rows instead. A plain window would sort an entire key in one task,
    so ``stretch`` (by default, the hour of the first ``order`` column) splits each key into consecutive buckets.
    Only the bucket totals go through a window over the whole key. The result is then prepended to each bucket
    as a carry-in row.
    """
    direction = desc if backwards else asc
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_stretch"))
        .rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_own", *map(direction, order))
        .rowsBetween(*preceding_frame)
    )

    stretch = floor_time(col(order[0]), HOUR) if stretch is None else stretch
    bucketed = rows.withColumns({"_stretch": stretch, "_own": lit(True), name: value})
    bucket_totals = bucketed.groupBy(*keys, "_stretch").agg(agg_func(name).alias(name))
    carry_in_rows = bucket_totals.withColumns(
        {name: agg_func(name).over(key_window), "_own": lit(False)}
    )
    return (
        bucketed.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(name, agg_func(name).over(bucket_window))
        .where("_own")
        .drop("_stretch", "_own")
    )


def with_previous_run(runs: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of ``run_ts`` and ``columns`` from the feed's previous run (null for its first)."""
    return with_running_aggregate(
        runs,
        "previous",
        F.max,
        struct("run_ts", *columns),
        keys=["feed_id"],
        order=["run_ts"],
    )


def with_bucketed_row_number(
    rows: DataFrame, keys: Sequence[str], order: Column, num_buckets: int = 64
) -> DataFrame:
    """Add ``position``, the row number within each key by ``order``, which must be unique within a key.

    About ``num_buckets`` range boundaries are sampled by hash from each key, and the buckets are sorted independently.
    """
    rows = rows.withColumn("_order", order)
    boundaries = (
        join_summary(rows, rows.groupBy(*keys).agg(count("*").alias("_size")), keys)
        .where(pmod(xxhash64("_order"), "_size") < num_buckets)
        .groupBy(*keys)
        .agg(collect_list("_order").alias("_cuts"))
    )
    bucket_id = array_size(
        F.filter("_cuts", lambda boundary: boundary <= col("_order"))
    )
    bucketed = (
        join_summary(rows, boundaries, keys, "left")
        .withColumn("_piece", bucket_id)
        .drop("_cuts")
    )
    running_counts = with_running_aggregate(
        bucketed,
        "position",
        F.sum,
        lit(1),
        keys=keys,
        order=["_order"],
        stretch=col("_piece"),
    )
    return running_counts.withColumn(
        "position", coalesce("position", lit(0)).cast("int") + 1
    ).drop("_order", "_piece")


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact lower ``median`` per key, given one row per key and integer ``value`` with its ``weight``.

    Values are grouped into fixed-width bands. Band totals locate the median's band, and only that band is sorted.
    """
    banded = histogram.withColumn("band", floor(col(value) / _MEDIAN_BAND))
    key_window = Window.partitionBy(*keys)
    weight_below_band = F.sum("in_band").over(key_window.orderBy("band")) - col(
        "in_band"
    )
    median_band = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(weight).alias("in_band"))
        .withColumn(
            "middle", ceil(F.sum("in_band").over(key_window) / 2) - weight_below_band
        )
        .where(col("middle").between(1, col("in_band")))
    )
    return (
        banded.join(median_band, [*keys, "band"])
        .withColumn("reached", F.sum(weight).over(key_window.orderBy(value)))
        .where(col("reached") >= col("middle"))
        .groupBy(*keys)
        .agg(F.min(value).alias("median"))
    )
