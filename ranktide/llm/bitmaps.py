"""A fixed-size bitmap for approximate membership tests on a set of 64-bit hashes of any size.

Like a Bloom filter, it has no false negatives, and its false positive rate rises as it fills. It can be broadcast
to every task to drop, before a shuffle, most of the rows that a later exact check would reject.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class HashBitmap:
    """Bitmap filter for use in Python workers. It takes 2 MB regardless of the number of members."""

    masks: np.ndarray

    @classmethod
    def of(cls, members: DataFrame, column: str) -> "HashBitmap":
        nonzero_words = _build_bitmap(members, column).toArrow()
        masks = np.zeros(BITMAP_WORDS, np.int64)
        masks[nonzero_words["slot"].to_numpy()] = nonzero_words["mask"].to_numpy()
        return cls(masks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return (self.masks[(hashes >> 6) % BITMAP_WORDS] >> (hashes & 63)) & 1 == 1


def filter_by_bitmap(hashes: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Keep rows of ``hashes`` whose ``column`` value may be in ``members``, using a broadcast join on the bitmap."""
    joined_df = hashes.join(
        broadcast(_build_bitmap(members, column)), _word_index(column) == col("slot")
    )
    return joined_df.where(col("mask").bitwiseAND(_bit_mask(column)) != 0).drop(
        "slot", "mask"
    )


def _build_bitmap(members: DataFrame, column: str) -> DataFrame:
    """Build the bitmap as one row per nonzero word, giving at most ``BITMAP_WORDS`` rows."""
    return members.groupBy(_word_index(column).alias("slot")).agg(
        bit_or(_bit_mask(column)).alias("mask")
    )


def _word_index(column: str) -> Column:
    return pmod(shiftright(column, 6), lit(BITMAP_WORDS))


def _bit_mask(column: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), col(column).bitwiseAND(63).cast("int")
    )
