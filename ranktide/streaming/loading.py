"""Streaming jobs that load, rank and publish each snapshot as it arrives, using the history table as state.

Each batch appends to the history last. A replay before that write detects the same new runs and computes the same
leaderboards and messages, and each output skips the records it already contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from ranktide.operators import boards, messages
from ranktide.operators import captures as capture_ops
from ranktide.operators import snapshots as snapshot_ops
from ranktide.operators.boards import DEFAULT_RULES, LeaderboardRules
from ranktide.operators.captures import DEFAULT_FORMAT, PageFormat
from ranktide.operators.skew import first_per_key
from ranktide.plans.loading import load_files
from ranktide.plans.workflow import digest_records, get_visible_history
from ranktide.schemas import RUN_KEY
from ranktide.sources.csv_snapshots import to_snapshot_files
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import HistoryTable
from ranktide.sources.inputs import ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import materialize
from ranktide.streaming.job import StreamJob

# A page is fetched at most twice; only a failed retry triggers an alert.
LAST_ATTEMPT = 2


class _LoadingJob(StreamJob):
    def __init__(
        self,
        folder: SharedPath,
        history: HistoryTable,
        rules: LeaderboardRules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        self.history = history
        self.outputs = Outputs(folder)
        self.rules = rules

    def _boards_on_arrival(self, new_snapshots: DataFrame) -> DataFrame:
        """Return one leaderboard row per new snapshot, using the history and the snapshots available as of its arrival."""
        incoming = new_snapshots.withColumn("arrival", struct("loaded_at", "source_id"))
        min_arrival = struct(lit(None), lit(None)).cast(
            "struct<loaded_at: timestamp_ntz, source_id: bigint>"
        )
        history_rows = get_visible_history(new_snapshots, self.history).withColumn(
            "arrival", min_arrival
        )
        rows = history_rows.unionByName(
            snapshot_ops.explode_snapshots(incoming).drop("source_id")
        )
        return boards.collect_boards_per_run(
            boards.boards_for_runs(
                rows, incoming.select(*RUN_KEY, "arrival"), self.rules, "arrival"
            )
        )


class IngestJob(_LoadingJob):
    """Appends each run in a ``snapshot_files`` stream to the history, skipping runs that are already loaded."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_files(batch, self.history, self.outputs)


class LeaderboardJob(_LoadingJob):
    """Loads a ``snapshot_files`` stream and writes a leaderboard per new run. Late runs do not update existing ones."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.outputs.set_aside.append_new(snapshot_ops.unusable_files(batch))
        with self.scratch() as scratch:
            new_snapshots = materialize(
                self.history.missing(snapshot_ops.earliest_snapshots(batch)), scratch
            )
            self.outputs.boards.add(
                materialize(self._boards_on_arrival(new_snapshots), scratch)
            )
            self.history.load(new_snapshots, skip_loaded=False)


class CsvSnapshotLeaderboardJob(LeaderboardJob):
    """A :class:`LeaderboardJob` that reads the stream of CSV lines from ``CsvSnapshotStore``."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(to_snapshot_files(batch), batch_id)


class PagesToMessagesJob(_LoadingJob):
    """Converts a stream of ``ranking_pages`` into messages.

    A run's first valid capture produces its digest. A failed retry produces an alert, unless the run is already loaded.
    """

    def __init__(
        self,
        folder: SharedPath,
        history: HistoryTable,
        rules: LeaderboardRules = DEFAULT_RULES,
        page_format: PageFormat = DEFAULT_FORMAT,
    ):
        super().__init__(folder, history, rules)
        self.page_format = page_format

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.scratch() as scratch:
            captures = materialize(
                capture_ops.parse_captures(
                    ensure_min_partitions(batch), self.page_format
                ),
                scratch,
            )
            new_captures = self.history.missing(captures)
            new_snapshots = materialize(
                capture_ops.capture_snapshots(new_captures), scratch
            )
            leaderboards = materialize(self._boards_on_arrival(new_snapshots), scratch)
            records = digest_records(leaderboards, new_snapshots).unionByName(
                messages.build_alert_records(_get_first_failed_retries(new_captures))
            )

            self.outputs.quarantine.append_new(capture_ops.invalid_captures(captures))
            self.outputs.boards.add(leaderboards)
            self.outputs.outbox.append_new(records)
            self.history.load(new_snapshots, skip_loaded=False)


def _get_first_failed_retries(captures: DataFrame) -> DataFrame:
    """Return the first failed retry of each run, unless a valid capture preceded it."""
    valid_or_final = captures.where(
        col("reason").isNull() | (col("attempt") >= LAST_ATTEMPT)
    )
    first_per_run = first_per_key(valid_or_final, RUN_KEY, capture_ops.FETCH_ORDER)
    return capture_ops.invalid_captures(first_per_run).withColumnRenamed(
        "capture_id", "source_id"
    )
