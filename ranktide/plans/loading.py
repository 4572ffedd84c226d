"""Ingestion jobs: extract snapshot files from pages and load them into the history table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    minute,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ranktide.functions import times
from ranktide.operators import captures as capture_ops
from ranktide.operators import snapshots as snapshot_ops
from ranktide.operators.captures import DEFAULT_FORMAT, PageFormat
from ranktide.schemas import OLD_HISTORY
from ranktide.sources import feed_folders
from ranktide.sources.csv_snapshots import CsvSnapshotStore, to_snapshot_files
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import HistoryTable
from ranktide.sources.inputs import ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import materialize, scratch_folder

STAGING_VIEW = "staged_snapshots"


def extract_snapshot_files(
    pages: DataFrame,
    landing_dir: SharedPath,
    outputs: Outputs,
    page_format: PageFormat = DEFAULT_FORMAT,
    file_per_run: bool = False,
) -> None:
    """Write each run's earliest valid capture to ``landing_dir`` as a CSV snapshot, and quarantine invalid captures.

    Runs are batched into hourly files. Set ``file_per_run`` to export for tools that expect
    ``<feed>/input/topics/<run id>.csv``.
    """
    with scratch_folder(pages.sparkSession, "captures") as scratch_dir:
        captures = materialize(
            capture_ops.parse_captures(ensure_min_partitions(pages), page_format),
            scratch_dir,
        )
        outputs.quarantine.append_new(capture_ops.invalid_captures(captures))
        snapshots = capture_ops.capture_snapshots(captures)
        if file_per_run:
            feed_folders.write_files(snapshot_ops.render_files(snapshots), landing_dir)
        else:
            CsvSnapshotStore(landing_dir).add(snapshots)


def read_landing(landing_dir: SharedPath) -> DataFrame:
    """Read a landing directory of hourly or per-run files into the ``snapshot_files`` schema."""
    if not landing_dir.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing_dir}")
    batched_snapshots = to_snapshot_files(CsvSnapshotStore(landing_dir).read())
    if feed_folders.has_feed_folders(landing_dir):
        return feed_folders.read_files(landing_dir, "arrived_at").unionByName(
            batched_snapshots
        )
    return batched_snapshots


def stage_snapshots(files: DataFrame, view_name: str = STAGING_VIEW) -> DataFrame:
    """Parse each run's earliest valid file, replace the session's staging view with the result, and return the view."""
    snapshot_ops.earliest_snapshots(files).createOrReplaceTempView(view_name)
    return files.sparkSession.table(view_name)


def load_files(files: DataFrame, history: HistoryTable, outputs: Outputs) -> None:
    """Append runs that are not yet in the history, and record invalid files in ``outputs.set_aside``."""
    outputs.set_aside.append_new(snapshot_ops.unusable_files(files))
    history.load(stage_snapshots(files))


def append_files_unquoted(files: DataFrame, history: HistoryTable) -> None:
    """Reproduce the legacy loaders' tables: split on every comma and append without deduplicating runs."""
    snapshots = snapshot_ops.parse_snapshots(
        snapshot_ops.usable_files(ensure_min_partitions(files)), quoted=False
    )
    history.load(snapshots, skip_loaded=False)


def import_single_feeds(
    legacy_rows: DataFrame, history: HistoryTable, outputs: Outputs
) -> None:
    """Import legacy single-feed histories: ``time``, ``rank``, ``title`` and ``hour``, tagged with a ``feed_id``.

    Legacy tables do not record runs. Each row is assigned to the scheduled run within its ``hour`` that covers the
    minute of its page time, and that run time is also used as ``loaded_at``. Rows with an invalid ``hour`` go to
    ``outputs.undated_rows``. The import is idempotent.
    """
    typed_rows = legacy_rows.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(OLD_HISTORY)
        )
    )
    hour_start = when(col("hour").endswith("-00-00"), times.parse_run_id(col("hour")))
    parsed_rows = typed_rows.withColumn("hour_start", hour_start)

    reject_columns = {
        "row_hash": xxhash64(to_json(struct(*typed_rows.columns))),
        "hour_key": lit("unknown"),
    }
    outputs.undated_rows.append_new(
        parsed_rows.where(col("hour_start").isNull()).withColumns(reject_columns)
    )

    run_index = floor(
        coalesce(minute("time"), lit(0)) / (times.RUN_INTERVAL / times.MINUTE)
    )
    run_ts = col("hour_start") + run_index * times.RUN_INTERVAL
    valid_rows = parsed_rows.where(col("hour_start").isNotNull()).withColumns(
        {"run_ts": run_ts, "loaded_at": run_ts}
    )
    history.append_new(
        valid_rows.withColumnsRenamed(
            {"time": "page_time", "rank": "rank_num", "hour": "hour_key"}
        )
    )
