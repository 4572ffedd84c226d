"""Read and write snapshots as CSV.

Runs in the same hour share files, sorted by feed, run, time and rank. This avoids the small files problem:
a file per run would hold only ten rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from ranktide.functions import times
from ranktide.operators.snapshots import render_files
from ranktide.schemas import RUN_KEY
from ranktide.sources.csv_reports import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    parse_run_time,
)
from ranktide.sources.folders import SharedPath
from ranktide.sources.hourly_table import HourlyTable

_ENTRY_SCHEMA = "time timestamp_ntz, rank int, title string"
_RUN_METADATA_SCHEMA = "feed_id bigint, run_id string, run_ts timestamp_ntz, loaded_at timestamp_ntz, source_id bigint"


class CsvSnapshotStore:
    """The lists of many runs. A line is ``time,rank,title``, followed by its run and where that came from."""

    def __init__(self, location: SharedPath):
        self._table = HourlyTable(
            location,
            f"{_ENTRY_SCHEMA}, {_RUN_METADATA_SCHEMA}, hour_key string",
            key=RUN_KEY,
            order=("time", "rank", "title"),
            file_format="csv",
            read_options=CSV_READ_OPTIONS,
            write_options=CSV_WRITE_OPTIONS,
        )

    def add(self, snapshots: DataFrame) -> None:
        """Append snapshots for runs that are not yet stored."""
        storage_columns = {
            "run_id": times.run_id(col("run_ts")),
            "run_ts": col("run_ts").cast("string"),
            "loaded_at": col("loaded_at").cast("string"),
            "entries": col("entries").cast(
                "array<struct<time string, rank int, title string>>"
            ),
        }
        self._table.append(
            self._table.missing(snapshots).withColumns(storage_columns),
            nested="entries",
        )

    def read(self) -> DataFrame:
        """Read all snapshot rows."""
        return self._table.read()

    def read_stream(self) -> DataFrame:
        """Stream snapshot rows as they are written. All rows of a run arrive in the same micro-batch."""
        reader = self._table.spark.readStream.schema(
            f"{_ENTRY_SCHEMA}, {_RUN_METADATA_SCHEMA}"
        ).options(**CSV_READ_OPTIONS)
        return reader.csv(str(self._table.location), recursiveFileLookup=True)

    def find(self, feed_id: int, run_id: str) -> DataFrame:
        """Return the rows of one run, scanning only its partition."""
        partition_df = self._table.read(
            [parse_run_time(run_id).strftime(times.HOUR_KEY_FORMAT)]
        )
        return partition_df.where(
            (col("feed_id") == feed_id) & (col("run_id") == run_id)
        )


def to_snapshot_files(df: DataFrame) -> DataFrame:
    """Convert :class:`CsvSnapshotStore` rows to the ``snapshot_files`` schema that loaders expect, one row per run."""
    entry = struct(
        col("time").alias("page_time"), col("rank").alias("rank_num"), "title"
    )
    return render_files(
        df.groupBy(*RUN_KEY, "loaded_at", "source_id").agg(
            collect_list(entry).alias("entries")
        )
    )
