"""Base class for jobs with queryable state whose results are finalized as event time advances.

Spark's stateful operators emit a window or session when it closes, or emit updates per key. These jobs must also
expose in-progress results, so they store their state in a table. Each batch updates it with ordinary joins and
aggregations, which use map-side partial aggregation and never send all rows of a key to a single Python worker.
"""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.sources.batch_log import BatchLog, VersionedTable
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize
from ranktide.streaming.job import StreamJob


class EventTimeJob(StreamJob):
    """A stateful job over history rows. Its clock is the maximum ``loaded_at`` seen so far, never wall-clock time."""

    def __init__(
        self,
        folder: SharedPath,
        settled_schema: str,
        state_schema: str,
        settled_name: str = "settled",
    ):
        super().__init__(folder)
        self._settled = BatchLog(folder / settled_name, settled_schema)
        self.state = VersionedTable(folder / "open", state_schema)

    def admit(
        self, batch: DataFrame, batch_id: int, previous_clock: datetime | None
    ) -> DataFrame:
        """Return the rows of the batch to process. Defaults to all rows."""
        return batch

    @abstractmethod
    def advance(self, batch: DataFrame, state: DataFrame, clock: datetime) -> DataFrame:
        """Merge batch and state into rows with two flags: ``settle`` (append as final) and ``keep`` (retain in state)."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        max_loaded_at = batch.agg(F.max("loaded_at")).first()[0]
        if max_loaded_at is None or batch_id <= self.state.version():
            return
        previous_clock = self.noted_clock()
        clock = max(max_loaded_at, previous_clock or max_loaded_at)
        updated = self.advance(
            self.admit(batch, batch_id, previous_clock), self.state.read(), clock
        )
        with self.scratch() as scratch:
            rows = materialize(updated.where("settle OR keep"), scratch)
            self._settled.append(batch_id, rows.where("settle"), rebalance=False)
            self.state.replace(batch_id, rows.where("keep"), clock=clock.isoformat())

    def noted_clock(self) -> datetime | None:
        """Return the event-time clock as of the last batch committed to the state."""
        stored_clock = self.state.notes().get("clock")
        return datetime.fromisoformat(stored_clock) if stored_clock else None

    def settled_rows(self) -> DataFrame:
        """Return the finalized rows of all batches committed to the state."""
        return self._settled.read(through=self.state.version())
