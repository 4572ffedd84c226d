"""Output tables written by the workflow."""

from pyspark.sql import DataFrame

from ranktide.operators.messages import decode_records
from ranktide.operators.skew import first_per_key
from ranktide.schemas import OLD_HISTORY, RANKING_PAGES, RUN_KEY, SNAPSHOT_FILES
from ranktide.sources.csv_reports import CsvReportStore
from ranktide.sources.folders import SharedPath, new_output
from ranktide.sources.hourly_table import HourlyTable

OUTBOX_SCHEMA = (
    "key binary, value binary, topic string, feed_id bigint, run_ts timestamp_ntz, kind string, "
    "source_id bigint, hour_key string"
)
_CLAIM_SCHEMA = (
    "feed_id bigint, run_ts timestamp_ntz, hour_key string, source_id bigint"
)


class RunClaimStore:
    """Stores claimed runs in one small table per job execution, moved from ``open`` to ``closed`` once published."""

    def __init__(self, folder: SharedPath):
        self._open = folder / "open"
        self._closed = folder / "closed"

    def add(self, runs: DataFrame) -> None:
        with new_output(self._open.unique_child("runs")) as staging_path:
            runs.select(*RUN_KEY, "hour_key", "source_id").write.parquet(
                str(staging_path)
            )

    def open_runs(self) -> DataFrame | None:
        """Return the deduplicated runs with an open claim, or None if there are no open claims."""
        table_paths = [str(path) for path in self._open.glob("runs-*")]
        if not table_paths:
            return None
        return first_per_key(
            self._open.spark.read.schema(_CLAIM_SCHEMA).parquet(*table_paths),
            RUN_KEY,
            ["source_id"],
        )

    def close(self) -> None:
        for path in self._open.glob("runs-*"):
            path.move_to(self._closed / path.name)


class Outputs:
    """The tables under one output folder. Each is created on first write.

    ``outbox``
        Published records, at most one per run and kind. ``broker.relay_outbox`` forwards them to Kafka.
    ``boards``
        The CSV leaderboard reports referenced by the digests.
    ``quarantine``
        Invalid captures, stored in full with the rejection reason.
    ``set_aside``
        Snapshot files with an invalid name or no rows.
    ``undated_rows``
        Rows from a legacy single-feed history that have no valid hour.
    ``claims``
        Runs that a job has claimed for loading and must publish a message for.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.outbox = HourlyTable(
            folder / "outbox", OUTBOX_SCHEMA, key=(*RUN_KEY, "kind")
        )
        self.boards = CsvReportStore(folder / "boards")
        self.quarantine = HourlyTable(
            folder / "quarantine",
            f"{RANKING_PAGES}, reason string, hour_key string",
            key=["capture_id"],
        )
        self.set_aside = HourlyTable(
            folder / "set_aside",
            f"{SNAPSHOT_FILES}, reason string, hour_key string",
            key=["file_id"],
        )
        self.undated_rows = HourlyTable(
            folder / "undated_rows",
            f"{OLD_HISTORY}, row_hash bigint, hour_key string",
            key=["row_hash"],
        )
        self.claims = RunClaimStore(folder / "claims")

    def published(self) -> DataFrame:
        """Return the outbox as a consumer would read it, with ``text`` and ``output_path`` decoded."""
        return decode_records(self.outbox.read(), value="value")
