"""Detect sessions in which a title appears to have been artificially pushed onto or removed from a list.

An organic trend enters near the bottom, appears on several feeds, and declines before dropping off. Deviation
from this pattern is measured against the empirical joint distribution of three features of every entry and
exit in the history. Detection is unsupervised, and no rank is considered suspicious on its own.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    stack,
    struct,
    when,
)

from ranktide.analytics.movements import SESSION_GAP
from ranktide.functions.times import step_number
from ranktide.operators.listings import (
    OFF_LIST_RANK,
    clamped_listings,
    filter_ranked_rows,
)
from ranktide.operators.shares import estimate_task_count
from ranktide.operators.spans import as_spans, merge_spans
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

PUSHED = "pushed"
REMOVED = "removed"

_SPREAD_SLOT = timedelta(minutes=30)
_MANY_FEEDS = 4
_ABRUPT_SHARE = 0.15
_TRAITS = ("height", "discord", "hold")


def detect_anomalous_trends(history: DataFrame, max_rarity: float = 0.002) -> DataFrame:
    """Return sessions whose entry (``kind`` is ``pushed``) or exit (``removed``) is rare among all entries or exits.

    ``rarity`` is the fraction of entries or exits that are at least as extreme in all three features:

    - ``height``: how high the title ranked at entry or exit, reported as ``edge_rank``;
    - ``discord``: how few ``other_feeds`` listed it at entry, or how many still listed it after exit;
    - ``hold``: how long and how high it ranked over the whole session.

    Only the top 15 percent of entries or exits by rank are considered. Lower-ranked ones are treated as
    organic, however unusual the rest of the session was.
    """
    capped_other_feeds = least("other_feeds", lit(_MANY_FEEDS))
    features = {
        "height": OFF_LIST_RANK - col("edge_rank"),
        "discord": when(
            col("kind") == PUSHED, _MANY_FEEDS - capped_other_feeds
        ).otherwise(capped_other_feeds),
        "hold": floor(log2(1 + col("listings") * (OFF_LIST_RANK - col("avg_rank")))),
    }
    with scratch_folder(history.sparkSession, "stays") as scratch_dir:
        boundaries = materialize(
            _session_boundaries(history, scratch_dir).withColumns(features)
        )
    # Safe to broadcast: at most 2 (kind) * 11 (height) * 5 (discord) * 67 (hold) rows, regardless of history size.
    tail_probs = _tail_probabilities(boundaries).withColumn(
        "as_high", F.max("rarity").over(Window.partitionBy("kind", "height"))
    )
    rare_bins = tail_probs.where(
        (col("rarity") <= max_rarity) & (col("as_high") <= _ABRUPT_SHARE)
    )
    session_cols = (
        "feed_id",
        "title",
        "first_run_ts",
        "last_run_ts",
        "listings",
        "avg_rank",
    )
    return boundaries.join(broadcast(rare_bins), ["kind", *_TRAITS]).select(
        *session_cols, "kind", "edge_rank", "other_feeds", "rarity"
    )


def _session_boundaries(history: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Return observed session entries and exits, excluding those that coincide with a gap in the feed's captures."""
    point = struct("run_ts", "rank_num")
    points = clamped_listings(history).withColumns(
        {"entry": point, "exit": point, "listings": lit(1)}
    )
    sessions = merge_spans(
        as_spans(points, "run_ts"),
        ["feed_id", "title"],
        SESSION_GAP,
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.sum("listings").alias("listings"),
        F.sum("rank_num").alias("rank_num"),
    )
    sessions = materialize(sessions, scratch_dir)
    stacked_boundaries = stack(
        lit(2), lit(PUSHED), "entry", lit(REMOVED), "exit"
    ).alias("kind", "edge")
    lookup_ts = when(col("kind") == PUSHED, col("first_ts")).otherwise(
        col("last_ts") + _SPREAD_SLOT
    )
    boundaries = sessions.select("*", stacked_boundaries).select(
        "feed_id",
        "title",
        col("first_ts").alias("first_run_ts"),
        col("last_ts").alias("last_run_ts"),
        "listings",
        (col("rank_num") / col("listings")).alias("avg_rank"),
        "kind",
        "edge.run_ts",
        col("edge.rank_num").alias("edge_rank"),
        step_number(lookup_ts, _SPREAD_SLOT).alias("slot"),
    )

    ranked_rows = filter_ranked_rows(history)
    capture_boundaries = merge_spans(
        as_spans(ranked_rows, "run_ts"), ["feed_id"], SESSION_GAP
    ).select(
        "feed_id",
        stack(lit(2), lit(PUSHED), "first_ts", lit(REMOVED), "last_ts").alias(
            "kind", "run_ts"
        ),
    )
    # Gaps within a session are shorter than a slot, so a session covers every slot from its first to its last.
    slots = sequence(
        *(step_number(col(ts_col), _SPREAD_SLOT) for ts_col in ("first_ts", "last_ts"))
    )
    join_keys = ["title", "slot"]
    num_partitions = estimate_task_count(history.sparkSession, history.count())
    session_slots = sessions.select(
        "feed_id", "title", explode(slots).alias("slot")
    ).repartition(num_partitions, *join_keys)
    feed_counts = session_slots.groupBy(*join_keys).agg(
        count_distinct("feed_id").alias("feeds")
    )
    own_feed_count = (col("kind") == PUSHED).cast("int")
    return (
        boundaries.join(capture_boundaries, ["feed_id", "kind", "run_ts"], "left_anti")
        .repartition(num_partitions, *join_keys)
        .join(feed_counts.hint("merge"), join_keys, "left")
        .withColumn("other_feeds", coalesce("feeds", lit(0)) - own_feed_count)
        .drop("run_ts", "slot", "feeds")
    )


def _tail_probabilities(boundaries: DataFrame) -> DataFrame:
    """Compute, per kind and feature combination, the fraction of boundaries at or above it in every feature."""
    bins = boundaries.groupBy("kind", *_TRAITS).count()
    bins = bins.withColumn(
        "rarity", col("count") / F.sum("count").over(Window.partitionBy("kind"))
    )
    for feature in _TRAITS:
        thresholds_met = explode(sequence(lit(0), col(feature)))
        bins = (
            bins.withColumn(feature, thresholds_met)
            .groupBy("kind", *_TRAITS)
            .agg(F.sum("rarity").alias("rarity"))
        )
    return bins
