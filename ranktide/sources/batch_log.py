"""Parquet output and state tables with per-batch commits, so that replaying a batch is idempotent."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ranktide.sources.folders import OwnedPath, SharedPath
from ranktide.sources.workspace import create_empty_df

_COMMIT_MARKER = "_commit"


class _CommitLog:
    """Writes each batch attempt to a ``batch-<number>-<id>`` directory and commits it with a marker file."""

    def __init__(self, location: SharedPath, schema: str):
        self.location = location
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names

    def _committed(self, batch_id: int | str = "*") -> dict[int, SharedPath]:
        markers = self.location.glob(f"batch-{batch_id}-*/{_COMMIT_MARKER}")
        dir_names = (marker.uri.split("/")[-2] for marker in markers)
        return {int(name.split("-")[1]): self.location / name for name in dir_names}

    def _commit(
        self, batch_id: int, df: DataFrame, metadata: Mapping[str, str]
    ) -> OwnedPath:
        batch_dir = self.location.unique_child(f"batch-{batch_id}")
        df.select(*self._columns).write.parquet(str(batch_dir))
        (batch_dir / _COMMIT_MARKER).write_text(json.dumps(metadata))
        return batch_dir

    def _read(self, batch_dirs: list[SharedPath]) -> DataFrame:
        spark = self.location.spark
        if not batch_dirs:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*map(str, batch_dirs))


class BatchLog(_CommitLog):
    """An append-only table in which each batch is committed only once."""

    def is_committed(self, batch_id: int) -> bool:
        return bool(self._committed(batch_id))

    def append(self, batch_id: int, df: DataFrame, rebalance: bool = True) -> None:
        """Append a batch unless already committed. Disable ``rebalance`` to avoid shuffling well-sized input files."""
        if not self.is_committed(batch_id):
            self._commit(
                batch_id,
                df.select(*self._columns).hint("rebalance") if rebalance else df,
                {},
            )

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed batches, or only those up to and including batch ``through``."""
        committed = self._committed()
        return self._read(
            [
                committed[batch_id]
                for batch_id in committed
                if through is None or batch_id <= through
            ]
        )


class VersionedTable(_CommitLog):
    """A table that each batch overwrites atomically. Batch ids must be strictly increasing.

    An instance retains the last two versions it wrote, so that in-flight reads of the previous one can finish.
    """

    def __init__(self, location: SharedPath, schema: str):
        super().__init__(location, schema)
        self._written: list[OwnedPath] = []

    def version(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max(self._committed(), default=-1)

    def read(self) -> DataFrame:
        current = self._current()
        return self._read([current] if current else [])

    def notes(self) -> dict[str, str]:
        """Return the commit metadata of the latest batch."""
        current = self._current()
        return json.loads((current / _COMMIT_MARKER).read_text()) if current else {}

    def replace(self, batch_id: int, df: DataFrame, **metadata: str) -> None:
        """Overwrite the table with ``df``, unless ``batch_id`` or a later batch is already committed."""
        if batch_id <= self.version():
            return
        self._written.append(
            self._commit(
                batch_id, df.select(*self._columns).hint("rebalance"), metadata
            )
        )
        while len(self._written) > 2:
            self._written.pop(0).discard()

    def _current(self) -> SharedPath | None:
        committed = self._committed()
        return committed[max(committed)] if committed else None
