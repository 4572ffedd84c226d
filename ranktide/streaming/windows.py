"""Leaderboards over a one-hour sliding window, from a stream of history rows ordered by ``loaded_at``."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from ranktide.functions import times
from ranktide.operators.boards import (
    LEADERBOARD_COLUMNS,
    DEFAULT_RULES,
    AGGREGATE_COLUMNS,
    LeaderboardRules,
)
from ranktide.operators.windows import WINDOW_KEY, window_boards, aggregate_window_stats
from ranktide.schemas import HISTORY
from ranktide.sources.batch_log import BatchLog
from ranktide.sources.folders import SharedPath
from ranktide.streaming.clocked import EventTimeJob

ALLOWED_DELAY = timedelta(minutes=30)

_BOARDS_SCHEMA = "feed_id bigint, window_end timestamp_ntz, position int, title string, appearance_pct double, avg_rank double"
_AGGREGATES_SCHEMA = (
    f"{_BOARDS_SCHEMA}, count_title bigint, rank_sum bigint, rank_count bigint"
)


class SlidingBoardsJob(EventTimeJob):
    """Maintains up-to-date leaderboards for all windows, including open ones.

    The state covers windows that can still receive on-time rows. It holds their leaderboards and per-title aggregates
    (rows with a null position). Once the watermark passes a window, its leaderboard is finalized and its aggregates
    are evicted. Rows loaded more than ``allowed_delay`` after their run are written to ``late_rows``.
    """

    def __init__(
        self,
        folder: SharedPath,
        allowed_delay: timedelta = ALLOWED_DELAY,
        rules: LeaderboardRules = DEFAULT_RULES,
    ):
        super().__init__(
            folder, settled_schema=_BOARDS_SCHEMA, state_schema=_AGGREGATES_SCHEMA
        )
        self.late_rows = BatchLog(folder / "late_rows", HISTORY)
        self._allowed_delay = allowed_delay
        self._rules = rules

    def admit(
        self, batch: DataFrame, batch_id: int, previous_clock: datetime | None
    ) -> DataFrame:
        # Measure an out-of-order row's lateness against the event-time clock, so it cannot reopen a finalized window.
        seen_at = greatest(
            "loaded_at", times.timestamp_ntz_lit(previous_clock or datetime.min)
        )
        is_late = seen_at > col("run_ts") + self._allowed_delay
        self.late_rows.append(batch_id, batch.where(is_late))
        return batch.where(~is_late)

    def advance(self, batch: DataFrame, state: DataFrame, clock: datetime) -> DataFrame:
        return _compute_window_state(
            batch, state, clock - self._allowed_delay, self._rules
        )

    def boards(self) -> DataFrame:
        """Return the stored leaderboard of every window, finalized or open."""
        open_boards = self.state.read().where(col("position").isNotNull())
        return self.settled_rows().unionByName(
            open_boards.select(*WINDOW_KEY, *LEADERBOARD_COLUMNS)
        )


class ClosedWindowsJob(EventTimeJob):
    """Writes each window's leaderboard once, after the watermark has passed the window.

    The watermark trails the latest on-time load by ``allowed_delay``, so a window closes once it can receive no more
    on-time rows, and its leaderboard matches that of :class:`SlidingBoardsJob`. The state holds only the aggregates of
    windows still open at the end of a batch, however many hours the batch covers. Late rows go to :meth:`late_rows`
    through a second query that runs alongside the one returned by :meth:`start`.
    """

    def __init__(
        self,
        folder: SharedPath,
        allowed_delay: timedelta = ALLOWED_DELAY,
        rules: LeaderboardRules = DEFAULT_RULES,
    ):
        super().__init__(
            folder,
            settled_schema=_BOARDS_SCHEMA,
            state_schema=_AGGREGATES_SCHEMA,
            settled_name="boards",
        )
        self.boards = self._settled
        self.late_query: StreamingQuery | None = None
        self._allowed_delay = allowed_delay
        self._rules = rules

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        writer = stream.where(self._is_late()).writeStream.trigger(
            **(trigger or {"availableNow": True})
        )
        checkpoint = str(self.folder / "late_rows_checkpoint")
        self.late_query = writer.start(
            str(self.folder / "late_rows"), "parquet", checkpointLocation=checkpoint
        )
        if not trigger:
            self.late_query.awaitTermination()
        return super().start(stream, **trigger)

    def late_rows(self) -> DataFrame:
        """Return the rows loaded more than ``allowed_delay`` after their run."""
        return self.folder.spark.read.schema(HISTORY).parquet(
            str(self.folder / "late_rows")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(~self._is_late())

    def advance(self, batch: DataFrame, state: DataFrame, clock: datetime) -> DataFrame:
        rows = _compute_window_state(
            batch, state, clock - self._allowed_delay, self._rules
        )
        if previous_clock := self.noted_clock():
            # Out-of-order rows contribute only to windows that are still open.
            rows = rows.where(
                col("window_end")
                > times.timestamp_ntz_lit(previous_clock - self._allowed_delay)
            )
        return rows.where(col("settle") | col("position").isNull())

    def _is_late(self) -> Column:
        return col("loaded_at") > col("run_ts") + self._allowed_delay


def _compute_window_state(
    batch: DataFrame, state: DataFrame, watermark: datetime, rules: LeaderboardRules
) -> DataFrame:
    """Return leaderboards for all windows in the batch and state, plus aggregates (null position) for open windows."""
    previous_stats = state.where(col("position").isNull()).select(
        *WINDOW_KEY, "title", *AGGREGATE_COLUMNS
    )
    is_open = col("window_end") > times.timestamp_ntz_lit(watermark)
    recent_rows = batch.where(
        col("run_ts") + rules.snapshots * times.RUN_INTERVAL
        >= times.timestamp_ntz_lit(watermark)
    )
    open_stats = aggregate_window_stats(recent_rows, previous_stats, rules).where(
        is_open
    )
    rows = window_boards(batch, previous_stats, rules).unionByName(
        open_stats, allowMissingColumns=True
    )
    return rows.withColumns({"settle": ~is_open, "keep": is_open})
