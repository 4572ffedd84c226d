"""Set deduplication and exact set similarity joins that avoid an all-pairs comparison.

Sets are passed as ``members``, with one row per ``set_id`` and ``item``, and are never collected into a single row.
Functions that take a ``scratch_dir`` return a DataFrame backed by intermediate tables in that directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from ranktide.operators.skew import join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

_TIE_BREAK_BUCKETS = 16
_ROUNDING_TOLERANCE = 1e-9


def fingerprint(*item_columns: Column | str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of a set. Items must be distinct."""
    return array(*(bit_xor(xxhash64(lit(seed), *item_columns)) for seed in (1, 2)))


def group_identical_sets(members: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Return each ``set_id`` with its ``size`` and ``representative``, the smallest ID among identical sets."""
    sets = members.groupBy("set_id").agg(
        count("*").alias("size"), fingerprint("item").alias("content")
    )
    sets = materialize(sets, scratch_dir)
    representatives = sets.groupBy("size", "content").agg(
        F.min("set_id").alias("representative")
    )
    return materialize(
        join_summary(sets, representatives, ["size", "content"]).drop("content"),
        scratch_dir,
    )


def similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all set pairs ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    Similarity is the intersection size (``shared``) divided by the union size (``either``). Identical sets are
    deduplicated to one representative before comparison, and its pairs are expanded to the duplicates at the end.
    """
    with scratch_folder(members.sparkSession, "similar-sets") as scratch_dir:
        sets = group_identical_sets(members, scratch_dir)
        duplicate_groups = (
            sets.where("set_id <> representative")
            .select("representative", "size")
            .distinct()
        )
        self_pairs = duplicate_groups.selectExpr(
            "representative AS a",
            "representative AS b",
            "size AS shared",
            "size AS either",
        )
        pairs = _find_similar_representatives(
            members, sets, threshold, 1, scratch_dir
        ).unionByName(self_pairs)
        for side in "ab":
            pairs = pairs.join(
                sets.select("representative", "set_id").toDF(side, f"set_{side}"), side
            )
        pairs = pairs.where("a <> b OR set_a < set_b").selectExpr(
            "least(set_a, set_b) AS a",
            "greatest(set_a, set_b) AS b",
            "shared",
            "either",
        )
        return materialize(
            pairs.withColumn("similarity", col("shared") / col("either"))
        )


def similarity_edges(
    members: DataFrame, threshold: float, min_overlap: int, scratch_dir: SharedPath
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect similar sets sharing at least ``min_overlap`` items.

    Duplicate sets link only to their representative. This yields the same connected components as all similar
    pairs would, with just one edge per duplicate.
    """
    sets = group_identical_sets(members, scratch_dir).where(col("size") >= min_overlap)
    duplicate_set_edges = (
        sets.where("set_id <> representative")
        .select("representative", "set_id")
        .toDF("a", "b")
    )
    return (
        _find_similar_representatives(
            members, sets, threshold, min_overlap, scratch_dir
        )
        .select("a", "b")
        .unionByName(duplicate_set_edges)
    )


def _find_similar_representatives(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    min_overlap: int,
    scratch_dir: SharedPath,
) -> DataFrame:
    """Find similar pairs of representative sets with a prefix-filter join.

    With items ordered by ascending frequency, two similar sets must share an item in their prefixes. Very common
    items therefore generate no candidates, but still count during verification.

    See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
    """
    members = members.join(sets.where("set_id = representative"), "set_id", "left_semi")
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    rarity = col("frequency") * _TIE_BREAK_BUCKETS + pmod(
        xxhash64("item"), lit(_TIE_BREAK_BUCKETS)
    )
    members = materialize(
        join_summary(_disable_broadcast(members), frequencies, ["item"]).withColumn(
            "rarity", rarity
        ),
        scratch_dir,
    )

    shared_items = _disable_broadcast(
        members.where("frequency > 1").select("set_id", "item")
    )
    return (
        _find_candidate_pairs(members, threshold, min_overlap, scratch_dir)
        .join(shared_items.toDF("a", "item"), "a")
        .join(shared_items.toDF("b", "item"), ["b", "item"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .selectExpr("a", "b", "shared", "size_a + size_b - shared AS either")
        .where(
            (col("shared") / col("either") >= threshold)
            & (col("shared") >= min_overlap)
        )
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: float, min_overlap: int, scratch_dir: SharedPath
) -> DataFrame:
    """Return pairs of a smaller set ``a`` and a larger set ``b`` that pass the prefix and positional filters.

    A pair must share an item at a position where both sets have enough items remaining (``left``). Items of equal
    ``rarity`` are treated as tied, so a count per set and rarity is enough and a set's items need not be sorted.
    """
    set_window = Window.partitionBy("set_id")
    rarity_counts = members.groupBy("set_id", "rarity").count()
    rarity_counts = rarity_counts.select(
        "set_id",
        "rarity",
        F.sum("count").over(set_window).alias("size"),
        F.sum("count").over(set_window.orderBy(desc("rarity"))).alias("left"),
    )
    # Similar sets overlap by at least this fraction of their summed sizes, and by ``threshold`` of the larger size.
    min_overlap_ratio = threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    prefix_rarities = rarity_counts.where(
        col("left")
        >= greatest(col("size") * (threshold - _ROUNDING_TOLERANCE), lit(min_overlap))
    )
    prefixes = join_summary(
        _disable_broadcast(members.where("frequency > 1")),
        prefix_rarities,
        ["set_id", "rarity"],
    )
    prefixes = _disable_broadcast(
        materialize(prefixes.select("item", "set_id", "size", "left"), scratch_dir)
    )

    smaller, larger = (
        prefixes.toDF("item", side, f"size_{side}", f"left_{side}") for side in "ab"
    )
    return (
        smaller.where(col("left_a") >= 2 * col("size_a") * min_overlap_ratio)
        .join(larger, "item")
        .where(array("size_a", "a") < array("size_b", "b"))
        .where(
            least("left_a", "left_b")
            >= (col("size_a") + col("size_b")) * min_overlap_ratio
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Member rows compress so well that Spark would otherwise broadcast millions of them."""
    return df.hint("merge")
