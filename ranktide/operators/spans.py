"""Merge timestamps or time spans into contiguous spans per key (gaps and islands).

Rows have ``first_ts`` and ``last_ts``. They are pre-aggregated into time slots as wide as the maximum gap, so rows
in one slot always belong to the same span. The window that follows then processes a bounded number of rows per key
and day, regardless of how many input rows the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ranktide.functions.times import floor_time


def as_spans(df: DataFrame, time_column: str) -> DataFrame:
    """Convert each row to a zero-length span that starts and ends at ``time_column``."""
    return df.withColumns({"first_ts": col(time_column), "last_ts": col(time_column)})


def assign_span_numbers(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and ``slot``, assigning the same ``span_no`` to slots at most ``max_gap`` apart."""
    slots = spans.groupBy(
        *keys, floor_time(col("first_ts"), max_gap).alias("slot")
    ).agg(*_span_bounds(), *aggregates)
    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("after_break", col("first_ts") > max_previous_end + max_gap)
        .withColumn(
            "span_no",
            count_if("after_break").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("after_break")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge spans at most ``max_gap`` apart, returning one row per key and merged span.

    ``aggregates`` are applied twice, so each must accept its own output, as ``sum("n").alias("n")`` does.
    """
    slots = assign_span_numbers(spans, keys, max_gap, *aggregates)
    return (
        slots.groupBy(*keys, "span_no")
        .agg(*_span_bounds(), *aggregates)
        .drop("span_no")
    )


def _span_bounds() -> tuple[Column, Column]:
    return F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
