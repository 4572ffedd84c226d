"""Monitors over a stream of history rows: current lists, new titles and inactive feeds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline_outer,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from ranktide.functions import times
from ranktide.operators.listings import filter_titled_rows
from ranktide.operators.skew import join_summary, prefilter_with_bloom
from ranktide.operators.spans import as_spans, merge_spans
from ranktide.sources.batch_log import VersionedTable
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize
from ranktide.streaming.clocked import EventTimeJob
from ranktide.streaming.job import StreamJob

_LOAD_KEY_COLUMNS = ["feed_id", "run_ts", "loaded_at"]
_LISTS_SCHEMA = "feed_id bigint, run_ts timestamp_ntz, loaded_at timestamp_ntz, titles array<string>, ranks array<int>"
_EVENTS_SCHEMA = "feed_id bigint, title string, first_ts timestamp_ntz, rank_num int"
_INACTIVITY_SCHEMA = "feed_id bigint, last_load_at timestamp_ntz, resumed_at timestamp_ntz, silent_seconds bigint"


class CurrentListsJob(StreamJob):
    """Maintains ``lists``, a table with the latest load of each feed's latest run. Rows may arrive out of order.

    The table also stores the titles' ``ranks``, so that a load split across batches can be merged.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.lists = VersionedTable(folder / "lists", _LISTS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.lists.read().select(
            *_LOAD_KEY_COLUMNS, inline_outer(arrays_zip("titles", "ranks"))
        )
        rows = batch.select(*_LOAD_KEY_COLUMNS, "title", "rank_num").union(stored)
        latest_per_feed = rows.groupBy("feed_id").agg(
            F.max(struct("run_ts", "loaded_at")).alias("load")
        )
        entry = struct(col("rank_num").isNull().alias("unranked"), "rank_num", "title")
        with self.scratch() as scratch:
            latest_loads = materialize(
                latest_per_feed.select("feed_id", "load.*"), scratch
            )
            lists = (
                join_summary(
                    prefilter_with_bloom(rows, latest_loads),
                    latest_loads,
                    _LOAD_KEY_COLUMNS,
                    "left_semi",
                )
                .groupBy(*_LOAD_KEY_COLUMNS, "title")
                .agg(F.min("rank_num").alias("rank_num"))
                .groupBy(*_LOAD_KEY_COLUMNS)
                .agg(
                    sort_array(
                        collect_list(when(col("title").isNotNull(), entry))
                    ).alias("entries")
                )
                .withColumns(
                    {"titles": col("entries.title"), "ranks": col("entries.rank_num")}
                )
            )
            self.lists.replace(batch_id, lists)


class NewTitlesJob(EventTimeJob):
    """Emits an event when a feed loads a title that it has not loaded within ``lookback``.

    The state holds one continuous span of occurrences per feed and title, evicted once its end is older than
    ``lookback``. An event marks the start of a span. It is appended only once the event-time clock has passed it,
    because until then more rows with the same timestamp could improve its rank.
    """

    def __init__(self, folder: SharedPath, lookback: timedelta = times.HOUR):
        super().__init__(
            folder,
            _EVENTS_SCHEMA,
            state_schema=f"{_EVENTS_SCHEMA}, last_ts timestamp_ntz, appended boolean",
        )
        self._memory = lookback

    def advance(self, batch: DataFrame, state: DataFrame, clock: datetime) -> DataFrame:
        keys = ["feed_id", "title"]
        occurrences = as_spans(filter_titled_rows(batch), "loaded_at").withColumn(
            "appended", lit(False)
        )
        span_start = struct(
            "first_ts", col("rank_num").isNull().alias("unranked"), "rank_num"
        )
        combined = (
            occurrences.select(*state.columns)
            .unionByName(state)
            .withColumn("opening", span_start)
        )
        aggregations = (
            F.min("opening").alias("opening"),
            F.max("appended").alias("appended"),
        )
        spans = merge_spans(combined, keys, self._memory, *aggregations)
        is_final = col("first_ts") < times.timestamp_ntz_lit(clock)
        return spans.select(
            *keys,
            "first_ts",
            "last_ts",
            "opening.rank_num",
            is_final.alias("appended"),
            (is_final & ~col("appended")).alias("settle"),
            (col("last_ts") >= times.timestamp_ntz_lit(clock - self._memory)).alias(
                "keep"
            ),
        )

    def events(self) -> DataFrame:
        """Return all events, including those still pending at the current event time."""
        finalized = self.settled_rows()
        pending = self.state.read().where(~col("appended")).select(*finalized.columns)
        return finalized.unionByName(pending).withColumnRenamed("first_ts", "loaded_at")


class InactiveFeedsJob(EventTimeJob):
    """Records an alert whenever a feed has no loads for longer than ``inactivity_timeout``.

    The state holds each feed's latest load. An alert opens when the timeout is exceeded, and is finalized with
    ``resumed_at`` when the feed resumes.
    """

    def __init__(
        self, folder: SharedPath, inactivity_timeout: timedelta = timedelta(minutes=30)
    ):
        super().__init__(
            folder,
            _INACTIVITY_SCHEMA,
            state_schema=f"{_INACTIVITY_SCHEMA}, overdue boolean",
        )
        self._patience = inactivity_timeout

    def advance(self, batch: DataFrame, state: DataFrame, clock: datetime) -> DataFrame:
        loads = batch.select("feed_id", "loaded_at").union(
            state.select("feed_id", "last_load_at")
        )
        active_spans = merge_spans(
            as_spans(loads, "loaded_at"), ["feed_id"], self._patience
        )
        resumed_at = lead("first_ts").over(
            Window.partitionBy("feed_id").orderBy("first_ts")
        )
        gap_end = coalesce("resumed_at", times.timestamp_ntz_lit(clock))
        return active_spans.withColumn("resumed_at", resumed_at).withColumns(
            {
                "last_load_at": col("last_ts"),
                "silent_seconds": times.seconds_between(col("last_ts"), gap_end),
                "overdue": gap_end > col("last_ts") + self._patience,
                "settle": col("resumed_at").isNotNull(),
                "keep": col("resumed_at").isNull(),
            }
        )

    def alerts(self) -> DataFrame:
        """Return all alerts. Open alerts have a null ``resumed_at`` and measure inactivity up to the current event time."""
        return self.settled_rows().unionByName(
            self.state.read().where("overdue").drop("overdue")
        )
