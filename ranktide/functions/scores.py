"""Leaderboard metrics: a title's appearance rate and average rank."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half-up to one decimal place. Return null if ``denominator`` is 0.

    Equivalent to ``round(numerator / denominator, 1)``, but avoids the decimal object that ``round`` allocates per row.
    """
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        try_divide(numerator * 20 + rounding_offset, denominator * 2).cast("bigint")
        / 10
    )


def appearance_pct(count: Column, expected_snapshots: int) -> Column:
    """Return ``count`` as a percentage of ``expected_snapshots``. The result can exceed 100 with duplicate rows."""
    return rounded_ratio(count * 100, lit(expected_snapshots))
