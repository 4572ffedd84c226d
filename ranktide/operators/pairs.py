"""Generate pairs of titles that co-occur in the same list.

Pair generation is quadratic in list length, which is a small constant cost per row for typical lists.
Longer lists are separated out so that each analysis can choose how to handle them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ranktide.operators.listings import (
    RUN_SLOTS,
    pack_hourly_listings,
    hash_title,
    filter_titled_rows,
    unpack_listings,
    with_run_slots,
)
from ranktide.operators.shares import FEED_DAY, estimate_task_count
from ranktide.operators.skew import (
    repartition_for_fan_out,
    join_summary,
    prefilter_by_keys,
    with_running_aggregate,
)
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize

MAX_SHORT_LIST = 128

_HOUR_KEYS = ("feed_id", "first_turn")


class IndexedListings:
    """Listings with dictionary-encoded titles, for workloads that scan them repeatedly.

    ``titles`` maps each title to an ``id``, ``listed`` has one row per run and ID, and ``long_lists`` holds the
    ``size`` of each run with more than ``max_short_list`` titles. All are backed by materialized tables, so IDs are
    stable across task retries. ``tasks`` is the estimated task count for one scan of the listings.

    Title text is shuffled only for distinct titles. Listings are joined to their IDs and stored in packed hourly form.
    """

    def __init__(
        self,
        history: DataFrame,
        max_short_list: int = MAX_SHORT_LIST,
        folder: SharedPath | None = None,
    ):
        titles = (
            filter_titled_rows(history)
            .select("title")
            .distinct()
            .withColumn("id", monotonically_increasing_id())
        )
        self.titles = materialize(titles, folder)
        title_hash = hash_title(self.titles)
        hourly_listings = pack_hourly_listings(history.withColumn("title", title_hash))
        title_ids = self.titles.withColumn("title", title_hash)
        # Use a shuffle hash join to avoid sorting the listings.
        self._hours = materialize(
            hourly_listings.join(title_ids.hint("shuffle_hash"), "title").drop("title"),
            folder,
        )
        self.listed = unpack_listings(self._hours)
        self.tasks = estimate_task_count(history.sparkSession, self.listed.count())
        # Rows are clustered by run in the history but not in ``listed``, so the history is cheaper to count.
        large_runs = (
            history.groupBy(*RUN_KEY)
            .count()
            .where(col("count") > max_short_list)
            .select(*RUN_KEY)
        )
        list_sizes = (
            prefilter_by_keys(self.listed, materialize(large_runs, folder))
            .groupBy(*RUN_KEY)
            .agg(count("*").alias("size"))
        )
        self.long_lists = materialize(
            list_sizes.where(col("size") > max_short_list), folder
        )
        self.has_long_lists = not self.long_lists.isEmpty()

    def in_short_lists(self) -> DataFrame:
        return (
            self.listed.join(self.long_lists, list(RUN_KEY), "left_anti")
            if self.has_long_lists
            else self.listed
        )

    def in_long_lists(self) -> DataFrame:
        return self.listed.join(self.long_lists, list(RUN_KEY))

    def short_list_hours(self) -> DataFrame:
        """Return a ``turns`` bitmask per feed, ``first_turn`` and ID, marking the slots where it is in a short list."""
        slot_mask = sum(
            col("ranks")[slot].isNotNull().cast("int") * 2**slot for slot in RUN_SLOTS
        )
        hourly_masks = self._hours.select(*_HOUR_KEYS, "id", slot_mask.alias("turns"))
        if not self.has_long_lists:
            return hourly_masks
        long_list_masks = (
            with_run_slots(self.long_lists)
            .groupBy(*_HOUR_KEYS)
            .agg(expr("bit_or(shiftleft(1, turn)) AS long_turns"))
        )
        joined = join_summary(hourly_masks, long_list_masks, _HOUR_KEYS, "left")
        return joined.selectExpr(
            *_HOUR_KEYS, "id", "turns & ~coalesce(long_turns, 0) AS turns"
        ).where("turns <> 0")


def short_list_pairs(hourly_masks: DataFrame, num_tasks: int) -> DataFrame:
    """Return ID pairs ``a`` < ``b`` that co-occur in short lists, with partial ``runs`` counts for the caller to sum.

    Each feed-day is processed in one task, which rebuilds the lists from ``short_list_hours`` and aggregates their
    pairs. Identical lists, which an unchanged feed produces repeatedly, are counted first and exploded only once.
    """
    return (
        hourly_masks.withColumn("day", col("first_turn").cast("date"))
        .repartition(num_tasks, *FEED_DAY)
        .withColumn("turn", explode(lit(list(RUN_SLOTS))))
        .where("getbit(turns, turn) = 1")
        .groupBy(*FEED_DAY, "first_turn", "turn")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .groupBy(*FEED_DAY, "ids")
        .agg(count("*").alias("runs"))
        .withColumn("a", explode("ids"))
        .withColumn("b", explode("ids"))
        .where("a < b")
        .groupBy(*FEED_DAY, "a", "b")
        .agg(F.sum("runs").alias("runs"))
        .select("a", "b", "runs")
    )


def long_list_pairs(
    listings: DataFrame,
    tile_size: int = MAX_SHORT_LIST,
    folder: SharedPath | None = None,
) -> DataFrame:
    """Return co-occurring pairs like :func:`short_list_pairs`, for lists of any length.

    A pair is emitted only when either title starts a streak, with a count of the consecutive runs they share from
    there. Each list's new and carried-over titles are hashed into separate tiles of about ``tile_size``. Tile pairs
    are distributed across the cluster, so no single row or task holds an entire list.
    """

    def first_titles_where(condition: Column) -> Column:
        return first(when(condition, col("titles")), ignorenulls=True)

    streaks = materialize(_with_stays(listings), folder)
    is_new = col("enters")
    id_hash = xxhash64("id")
    new_tiles = col("new_tiles")
    old_tiles = col("old_tiles")
    tile_counts = streaks.groupBy(*RUN_KEY).agg(
        ceil(count_if(is_new) / tile_size).alias("new_tiles"),
        ceil(count_if(~is_new) / tile_size).alias("old_tiles"),
    )
    tile, other_tile = col("tile"), col("other")
    tile_pairs = (
        join_summary(streaks, tile_counts.where(new_tiles > 0), RUN_KEY)
        .withColumn(
            "tile",
            when(is_new, pmod(id_hash, new_tiles)).otherwise(
                new_tiles + pmod(id_hash, old_tiles)
            ),
        )
        .groupBy(
            *RUN_KEY,
            "tile",
            when(is_new, new_tiles + old_tiles).otherwise(new_tiles).alias("partners")
        )
        .agg(collect_list(struct("id", "runs")).alias("titles"))
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .groupBy(
            *RUN_KEY,
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high")
        )
        .agg(
            first_titles_where(tile <= other_tile).alias("lows"),
            first_titles_where(tile >= other_tile).alias("highs"),
        )
    )
    return (
        repartition_for_fan_out(tile_pairs)
        .withColumn("x", explode("lows"))
        .withColumn("y", explode("highs"))
        .where("low < high OR x.id < y.id")
        .selectExpr(
            "least(x.id, y.id) AS a",
            "greatest(x.id, y.id) AS b",
            "least(x.runs, y.runs) AS runs",
        )
    )


def _with_stays(listings: DataFrame) -> DataFrame:
    """Find each ID's streaks of consecutive runs within a feed (gaps and islands).

    ``enters`` marks the first run of a streak, and ``runs`` counts its remaining runs, including the current one.
    """
    numbered_runs = with_running_aggregate(
        listings.select(*RUN_KEY).distinct(),
        "number",
        F.sum,
        lit(1),
        keys=["feed_id"],
        order=["run_ts"],
    )
    # Split streaks at midnight to limit each window partition to one day of one title.
    partition_keys = ["feed_id", "id", "day"]
    streak_window = Window.partitionBy(*partition_keys, "stay").orderBy(desc("run_ts"))
    return (
        join_summary(
            listings.select(*RUN_KEY, "id"), numbered_runs.fillna(0, "number"), RUN_KEY
        )
        .withColumn("day", col("run_ts").cast("date"))
        .withColumn(
            "stay",
            col("number")
            - row_number().over(Window.partitionBy(*partition_keys).orderBy("run_ts")),
        )
        .withColumns(
            {
                "enters": lead("run_ts").over(streak_window).isNull(),
                "runs": row_number().over(streak_window).cast("long"),
            }
        )
        .select(*RUN_KEY, "id", "enters", "runs")
    )
