"""Correct published leaderboards affected by late-arriving data or duplicate loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ranktide.functions import times
from ranktide.operators import boards
from ranktide.operators.boards import (
    DEFAULT_RULES,
    SCORED_TITLE_COLUMNS,
    LeaderboardRules,
)
from ranktide.operators.recency import get_visible_partitions, with_visible_aggregate
from ranktide.operators.skew import prefilter_with_bloom, anti_join
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.hourly_table import HourlyTable, hours_of
from ranktide.sources.workspace import materialize

_BOARDS_SCHEMA = (
    "feed_id bigint, run_ts timestamp_ntz, position int, title string, appearance_pct double, avg_rank double, "
    "hour_key string"
)
_LINE_KEY = [*RUN_KEY, "position"]


class PublishedBoards:
    """Table holding the latest published or corrected version of each leaderboard."""

    def __init__(self, location: SharedPath, rules: LeaderboardRules = DEFAULT_RULES):
        self.table = HourlyTable(
            location, _BOARDS_SCHEMA, key=RUN_KEY, order=["position"]
        )
        self._rules = rules

    def record(self, history: DataFrame) -> None:
        """Store each run's leaderboard as of its first load, skipping runs that already have one."""
        new_runs = self.table.missing(_first_loads(history))
        initial_boards = boards.boards_for_runs(
            history, new_runs, self._rules, arrival="loaded_at"
        )
        self.table.append(boards.collect_boards_per_run(initial_boards), nested="lines")

    def revise(self, history: DataFrame) -> DataFrame:
        """Reconcile the stored leaderboards with the current history and return the changes."""
        affected_runs = materialize(runs_with_late_rows(history))
        recomputed_boards = boards.boards_for_runs(
            prefilter_with_bloom(history, get_visible_partitions(affected_runs)),
            affected_runs,
            self._rules,
        )
        stored_boards = prefilter_with_bloom(
            self.table.read(self.table.hours_holding(affected_runs)),
            affected_runs.select(*RUN_KEY),
        )
        changes = materialize(
            diff_boards(
                stored_boards.join(affected_runs, list(RUN_KEY), "left_semi"),
                recomputed_boards,
            )
        )
        self.merge(changes)
        return changes

    def merge(self, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes from :func:`diff_boards`. This operation is idempotent."""
        changes = changes.withColumn("hour_key", times.hour_key(col("run_ts")))
        upserts = changes.where(col("change") != "delete").select(
            *_LINE_KEY,
            "hour_key",
            *(col(f"new_{name}").alias(name) for name in SCORED_TITLE_COLUMNS),
        )
        hours = hours_of(changes)
        if hours != []:
            self.table.rewrite(
                lambda df: anti_join(df, changes.select(*_LINE_KEY)).unionByName(
                    upserts
                ),
                hours,
            )


def runs_with_late_rows(history: DataFrame) -> DataFrame:
    """Return runs with visible rows loaded after the run's first load. Only their leaderboards can be stale."""
    runs = with_visible_aggregate(
        _first_loads(history), history, "last_load", F.max, col("loaded_at")
    )
    return runs.where(col("last_load") > col("loaded_at")).select(*RUN_KEY, "hour_key")


def diff_boards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return an insert, update or delete record for each run and position where ``old`` and ``new`` differ."""
    sides = {"old": old, "new": new}
    old_df, new_df = (
        df.select(*_LINE_KEY, struct(*SCORED_TITLE_COLUMNS).alias(side))
        for side, df in sides.items()
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    value_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for side in sides
        for name in SCORED_TITLE_COLUMNS
    )
    return (
        old_df.join(new_df, _LINE_KEY, "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(*_LINE_KEY, change_type.alias("change"), *value_cols)
    )


def _first_loads(history: DataFrame) -> DataFrame:
    runs = history.groupBy(*RUN_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    return runs.withColumn("hour_key", times.hour_key(col("run_ts")))
