"""Jobs that repair, compact and migrate the history table."""

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, hour, lit, when

from ranktide.functions import times
from ranktide.operators import snapshots as snapshot_ops
from ranktide.operators.skew import join_summary, anti_join
from ranktide.schemas import HISTORY, RUN_KEY
from ranktide.sources.batch_log import BatchLog
from ranktide.sources.folders import SharedPath, new_output
from ranktide.sources.history import HistoryTable
from ranktide.sources.workspace import materialize, scratch_folder

# A 00:xx page time incorrectly stored as 12:xx is about 9 (local offset) + 12 hours ahead of its run time.
_MIDNIGHT_BUG_OFFSET_RANGE = (timedelta(hours=20), timedelta(hours=22))


def replace_recrawled_runs(files: DataFrame, history: HistoryTable) -> None:
    """Upsert each run from its latest valid file, rewriting only the affected hourly partitions."""
    snapshots = snapshot_ops.latest_snapshots(files)
    new_rows = snapshot_ops.explode_snapshots(snapshots).select(*history.columns)
    with scratch_folder(history.spark, "recrawled") as scratch_dir:
        runs = materialize(snapshots.select(*RUN_KEY, "hour_key"), scratch_dir)

        def upsert(existing_rows: DataFrame) -> DataFrame:
            return anti_join(existing_rows, runs.select(*RUN_KEY)).unionByName(new_rows)

        history.rewrite(upsert, history.hours_holding(runs))


def removed_rows_log(path: SharedPath) -> BatchLog:
    """Return the audit log for :func:`compact_history`: each removed row and the number of ``copies`` removed."""
    return BatchLog(path, f"{HISTORY}, copies bigint")


def compact_history(
    history: HistoryTable, audit_log: BatchLog, hours: list[str] | None = None
) -> None:
    """Keep only the distinct rows of each run's first load, and compact each hour into as few files as its size allows.

    Removed rows are first written to ``audit_log`` under a batch ID derived from the input files, so a retry
    on the same files does not log them again.
    """

    def deduplicate(existing_rows: DataFrame, scratch_dir: SharedPath) -> DataFrame:
        candidate_runs = materialize(
            _find_runs_with_possible_duplicates(existing_rows), scratch_dir
        )
        is_first_load = (col("loaded_at") == col("first_load")).alias("kept")
        row_counts = materialize(
            join_summary(existing_rows, candidate_runs, RUN_KEY)
            .groupBy(*existing_rows.columns, is_first_load)
            .count(),
            scratch_dir,
        )
        removed_rows = row_counts.withColumn(
            "copies", col("count") - col("kept").cast("int")
        ).where("copies > 0")
        audit_log.append(_hash_input_files(existing_rows), removed_rows)
        unaffected_rows = join_summary(
            existing_rows, candidate_runs, RUN_KEY, "left_anti"
        )
        return unaffected_rows.unionByName(
            row_counts.where("kept").select(*existing_rows.columns)
        )

    with scratch_folder(history.spark, "compaction") as scratch_dir:
        history.rewrite(
            lambda existing_rows: deduplicate(existing_rows, scratch_dir), hours
        )


def repair_midnight_times(history: DataFrame, output_dir: SharedPath) -> HistoryTable:
    """Write a copy of the history, correcting 00:xx page times stored as 12:xx and flagging them as ``repaired``."""
    page_time = col("page_time")
    needs_repair = (hour(page_time) == 12) & (page_time - col("run_ts")).between(
        *_MIDNIGHT_BUG_OFFSET_RANGE
    )
    corrected = history.withColumn(
        "repaired", coalesce(needs_repair, lit(False))
    ).withColumn(
        "page_time",
        when(col("repaired"), page_time - timedelta(hours=12)).otherwise(page_time),
    )
    schema = f"{HISTORY}, repaired boolean"
    with new_output(output_dir) as staging_dir:
        HistoryTable(staging_dir, schema).import_rows(corrected)
    return HistoryTable(output_dir, schema)


def convert_to_local_hours(
    history: DataFrame, output_dir: SharedPath, offset: timedelta = times.LOCAL_OFFSET
) -> HistoryTable:
    """Write a copy of the history in the pages' local time. The output is committed only if the row counts match."""
    shifted = history.withColumns(
        {name: col(name) + offset for name in ("run_ts", "loaded_at")}
    )
    with new_output(output_dir) as staging_dir:
        staging_table = HistoryTable(staging_dir)
        staging_table.append(
            shifted.withColumn("hour_key", times.hour_key(col("run_ts")))
        )
        expected_count = history.count()
        written_count = staging_table.read().count()
        if written_count != expected_count:
            raise RuntimeError(
                f"the copy has {written_count} rows, but the history has {expected_count}"
            )
    return HistoryTable(output_dir)


def _find_runs_with_possible_duplicates(history: DataFrame) -> DataFrame:
    """Return the runs that may contain duplicates, with their ``first_load``.

    All other runs can skip the row comparison: they were loaded once, and a bitmap shows their ranks are distinct.
    """
    return (
        history.groupBy(*RUN_KEY)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            expr(
                "count(*) > bit_count(bit_or(shiftleft(1L, coalesce(rank_num, 0)))) AS ranks_collide"
            ),
        )
        .where("first_load < last_load OR ranks_collide")
        .select(*RUN_KEY, "first_load")
    )


def _hash_input_files(df: DataFrame) -> int:
    return int(
        hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()[:15], 16
    )
