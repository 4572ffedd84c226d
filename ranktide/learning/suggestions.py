"""Predict which titles a feed will list next, based on recent adoptions by the feeds it follows.

When a feed adopts a title (lists it for the first time), all feeds that adopted it shortly before share one unit of
credit (Goyal, Bonchi and Lakshmanan, "Learning influence probabilities in social networks", WSDM 2010). A feed's
*follow rate* for a leader is the average credit that the leader's adoptions earn from it.

Tracking credit per feed pair would be quadratic for a title that appears on every list. Instead, leaders are hashed
into a fixed number of buckets, as in a count-min sketch, and each high-credit bucket is attributed to its most frequent
leader. Every adoption therefore counts on both the leader and follower side and produces a bounded number of rows.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    product,
    sequence,
    struct,
    xxhash64,
)

from ranktide.analytics.feeds import debuts
from ranktide.functions.times import HOUR, RUN_INTERVAL, step_number, timestamp_ntz_lit
from ranktide.operators.shares import estimate_task_count
from ranktide.operators.skew import join_summary, with_bucketed_row_number, top_k
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

# Use multiple hash functions so a leader that collides with a stronger one under one hash is found under another.
_NUM_HASHES = 2
_BUCKETS = 128
# Approximate maximum number of a feed's adoptions that are credited in one batch.
_ADOPTIONS_PER_BATCH = 2_000

# Smoothing prior: unfollowed adoptions assumed for every leader, so a single coincidence carries little weight.
_PRIOR_MISSES = 5
# Links below this number of followed titles, or this credit per adoption, are treated as noise.
_MIN_FOLLOWED = 2
_MIN_RATE = 0.005
# Fraction of its weight a leader's adoption retains per hour, and the maximum weight of a category trend.
_HOURLY_DECAY = 0.3
_CATEGORY_WEIGHT = 0.01


def suggest_incoming_titles(
    history: DataFrame,
    feeds: DataFrame,
    as_of: datetime | None = None,
    horizon: timedelta = 2 * HOUR,
    size: int = 5,
) -> DataFrame:
    """Suggest up to ``size`` titles that each active feed has never listed, ranked by likelihood.

    Only runs up to ``as_of`` are used (all runs by default). ``score`` combines the probabilities from all leaders
    that adopted the title within ``horizon``, and ``leader_id`` is the strongest of them. Recent trends in the feed's
    category also get a small weight, as a cold-start fallback for feeds with no known leaders.
    """
    as_of_ts = timestamp_ntz_lit(
        as_of or history.agg(F.max("run_ts")).first()[0] or datetime.max
    )
    history_as_of = history.where(col("run_ts") <= as_of_ts)
    with scratch_folder(history.sparkSession, "suggestions") as scratch_dir:
        adoptions = _materialize_without_broadcast(debuts(history_as_of), scratch_dir)
        recent_adoptions = adoptions.where(col("debut") > as_of_ts - horizon)

        decay = F.pow(
            _HOURLY_DECAY,
            (as_of_ts - col("debut")).cast("bigint") / HOUR.total_seconds(),
        )
        leader_candidates = (
            recent_adoptions.withColumnRenamed("feed_id", "leader_id")
            .join(
                _materialize_without_broadcast(
                    compute_follow_rates(adoptions, horizon), scratch_dir
                ),
                "leader_id",
            )
            .select(
                "feed_id", "title", "leader_id", (col("rate") * decay).alias("chance")
            )
        )
        feed_categories = feeds.select("feed_id", "category").where(
            col("category").isNotNull()
        )
        category_candidates = _unlisted_trends(
            _category_trends(recent_adoptions, feed_categories, scratch_dir),
            adoptions,
            feed_categories,
            size,
        )
        candidates = (
            leader_candidates.unionByName(category_candidates, allowMissingColumns=True)
            .groupBy("feed_id", "title")
            .agg(
                (1 - product(1 - col("chance"))).alias("score"),
                max_by("leader_id", struct("chance", "leader_id")).alias("leader_id"),
            )
            .join(adoptions, ["feed_id", "title"], "left_anti")
        )
        active_feeds = (
            history_as_of.where(col("run_ts") > as_of_ts - horizon)
            .select("feed_id")
            .distinct()
        )
        top_candidates = top_k(
            candidates, ["feed_id"], [F.round("score", 9).desc(), "title"], size
        ).join(active_feeds, "feed_id")
        return materialize(
            top_candidates.select(
                "feed_id",
                as_of_ts.alias("as_of"),
                "position",
                "title",
                "score",
                "leader_id",
            )
        )


def compute_follow_rates(adoptions: DataFrame, horizon: timedelta) -> DataFrame:
    """Compute the average credit a leader's adoption earns from a feed, per ``leader_id`` and ``feed_id``."""
    slotted_adoptions = adoptions.withColumn(
        "turn", step_number(col("debut"), RUN_INTERVAL)
    )
    adoption_counts = adoptions.groupBy("feed_id").agg(count("*").alias("debuts"))
    salt = pmod(xxhash64("title"), ceil(col("debuts") / _ADOPTIONS_PER_BATCH))
    followers = join_summary(slotted_adoptions, adoption_counts, ["feed_id"]).select(
        "feed_id", "title", "turn", salt.alias("lot")
    )
    num_partitions = estimate_task_count(
        adoptions.sparkSession, adoptions.count() * _BUCKETS
    )
    # The feed's mean credit per bucket is the baseline expected by chance.
    baseline_credit = F.sum("credit").over(Window.partitionBy("feed_id")) / (
        _NUM_HASHES * _BUCKETS
    )
    leader_credits = (
        join_summary(
            followers,
            _prior_adopter_buckets(slotted_adoptions, horizon),
            ["title", "turn"],
        )
        .repartition(num_partitions, "feed_id", "lot")
        .select("feed_id", "all_leaders", inline("buckets"))
        .groupBy("feed_id", "bucket")
        .agg(
            F.sum(col("leaders") / col("all_leaders")).alias("credit"),
            count("*").alias("followed"),
            mode("leader_id", deterministic=True).alias("leader_id"),
        )
        .withColumn("credit", col("credit") - baseline_credit)
        .where((col("followed") >= _MIN_FOLLOWED) & (col("credit") > 0))
        .groupBy("leader_id", "feed_id")
        .agg(F.min("credit").alias("credit"))
    )
    rate = col("credit") / (col("debuts") + _PRIOR_MISSES)
    links = join_summary(
        leader_credits, adoption_counts.toDF("leader_id", "debuts"), ["leader_id"]
    ).where(rate >= _MIN_RATE)
    return links.select("leader_id", "feed_id", rate.alias("rate"))


def _prior_adopter_buckets(adoptions: DataFrame, horizon: timedelta) -> DataFrame:
    """Return, per title and adoption slot, the ``buckets`` of feeds that adopted it in the preceding ``horizon``."""
    buckets = [
        pmod(xxhash64(lit(seed), "feed_id"), _BUCKETS) + seed * _BUCKETS
        for seed in range(_NUM_HASHES)
    ]
    sampled_leader = min_by("leader_id", xxhash64("title", "leader_id")).alias(
        "leader_id"
    )
    bucket_list = collect_list(struct("bucket", "leaders", "leader_id")).alias(
        "buckets"
    )
    lookback_window = (
        Window.partitionBy("title")
        .orderBy("turn")
        .rangeBetween(-max(horizon // RUN_INTERVAL, 1), -1)
    )
    return (
        adoptions.select(
            "title",
            "turn",
            col("feed_id").alias("leader_id"),
            explode(array(*buckets)).alias("bucket"),
        )
        .groupBy("title", "turn", "bucket")
        .agg(count("*").alias("leaders"), sampled_leader)
        .repartition(
            estimate_task_count(
                adoptions.sparkSession, adoptions.count() * _NUM_HASHES
            ),
            "title",
        )
        .groupBy("title", "turn")
        .agg(bucket_list)
        .withColumn("buckets", flatten(collect_list("buckets").over(lookback_window)))
        .select("title", "turn", inline("buckets"))
        .groupBy("title", "turn", "bucket")
        .agg(F.sum("leaders").alias("leaders"), sampled_leader)
        .groupBy("title", "turn")
        .agg((F.sum("leaders") / _NUM_HASHES).alias("all_leaders"), bucket_list)
    )


def _materialize_without_broadcast(df: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Materialize ``df`` and hint a sort-merge join to prevent a broadcast.

    Spark would otherwise estimate its size from the small files on disk, even after its rows fan out.
    """
    return materialize(df, scratch_dir).hint("merge")


def _category_trends(
    recent_adoptions: DataFrame, feed_categories: DataFrame, scratch_dir: SharedPath
) -> DataFrame:
    """Assign each recently adopted title a ``position`` within its category, by descending number of ``adopters``."""
    adopter_counts = (
        recent_adoptions.join(feed_categories, "feed_id")
        .groupBy("category", "title")
        .agg(count("*").alias("adopters"))
    )
    sort_key = struct((-col("adopters")).alias("fewer"), "title")
    return _materialize_without_broadcast(
        with_bucketed_row_number(
            _materialize_without_broadcast(adopter_counts, scratch_dir),
            ["category"],
            sort_key,
        ),
        scratch_dir,
    )


def _unlisted_trends(
    trends: DataFrame, adoptions: DataFrame, feed_categories: DataFrame, size: int
) -> DataFrame:
    """Return enough top category trends for each feed to include ``size`` titles it has never listed."""
    listed_counts = (
        join_summary(
            adoptions.join(feed_categories, "feed_id"), trends, ["category", "title"]
        )
        .groupBy("feed_id")
        .count()
    )
    max_position = coalesce(col("count").cast("int"), lit(0)) + size
    feed_positions = feed_categories.join(listed_counts, "feed_id", "left").withColumn(
        "position", explode(sequence(lit(1), max_position))
    )
    probability = _CATEGORY_WEIGHT * col("adopters") / (col("adopters") + _PRIOR_MISSES)
    return join_summary(feed_positions, trends, ["category", "position"]).select(
        "feed_id", "title", probability.alias("chance")
    )
