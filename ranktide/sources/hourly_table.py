"""File-based tables partitioned by hour, with restart-safe appends and partition rewrites."""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from ranktide.functions.times import RUN_ID_FORMAT
from ranktide.operators.skew import join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import create_empty_df

HOUR_KEY = "hour_key"

# Spark's default partition name for rows with an empty partition value.
UNNAMED_HOUR = "__HIVE_DEFAULT_PARTITION__"

# Above this many partitions, pruning is no longer worthwhile and the full table is scanned.
MAX_NAMED_HOURS = 10_000


def hours_of(rows: DataFrame) -> list[str] | None:
    """Return the distinct partition values of ``rows``, or None (all partitions) if there are too many to list."""
    hours = rows.select(HOUR_KEY).distinct().orderBy(HOUR_KEY).take(MAX_NAMED_HOURS + 1)
    return [row[HOUR_KEY] for row in hours] if len(hours) <= MAX_NAMED_HOURS else None


class HourlyTable:
    """A single-writer table stored as a directory of ``hour_key=...`` partitions.

    ``key`` identifies a group of rows that is appended atomically, such as a run, and must determine its
    ``hour_key``. Each group is written to a single file, so an interrupted append never leaves a partial
    group and can be completed by retrying :meth:`append_new`.
    """

    def __init__(
        self,
        location: SharedPath,
        schema: str,
        key: Sequence[str],
        file_format: str = "parquet",
        read_options: Mapping[str, str] | None = None,
        write_options: Mapping[str, str] | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self._format = file_format
        self._pending = location / "_rewrites" / "pending"
        self._read_options = read_options or {}
        self._write_options = {**(write_options or {}), "maxRecordsPerFile": "0"}
        self._order = [HOUR_KEY, *key, *order]

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of all partitions, or only of ``hours`` without listing files in other partitions.

        If a :meth:`rewrite` was interrupted mid-swap, partitions not yet swapped in are read from staging.
        """
        partitions = _find_partitions(self.location, hours)
        if not self._pending.exists():
            return self._load(
                self.location,
                (
                    [self.location]
                    if partitions and hours is None
                    else partitions.values()
                ),
            )
        staged = _find_partitions(self._pending / "new", hours)
        live_paths = [path for hour, path in partitions.items() if hour not in staged]
        return self._load(self.location, live_paths).union(
            self._load(self._pending / "new", staged.values())
        )

    def hours_holding(self, rows: DataFrame) -> list[str] | None:
        """Return the partitions that contain, or would contain, the keys of ``rows``. Only the writer may call this."""
        self._finish_rewrite()
        return hours_of(rows)

    def missing(self, rows: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. Reads only the key columns of the relevant partitions."""
        return (
            self.absent_from(rows, self.hours_holding(rows), key)
            if self.location.exists()
            else rows
        )

    def absent_from(
        self,
        rows: DataFrame,
        hours: Sequence[str] | None,
        key: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`missing`, but checks the partitions given in ``hours``."""
        key = list(key or self.key)
        existing_keys = (
            self.read(hours).select(*key, lit(True).alias("_stored")).distinct()
        )
        # Use a left join and filter, because Spark would push an anti join below the upstream deduplication.
        return (
            join_summary(rows, existing_keys, key, "left")
            .where("_stored IS NULL")
            .drop("_stored")
        )

    def append(self, rows: DataFrame, nested: str | None = None) -> None:
        """Append ``rows``. Pass a multi-row group as one row, with ``nested`` naming its array-of-structs column."""
        self._finish_rewrite()
        self._write(rows, self.location, nested)
        self._changed()

    def append_new(self, rows: DataFrame, nested: str | None = None) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(self.missing(rows), nested)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hours: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the partitions in ``hours`` with ``transform``, whose output must stay within those partitions.

        The new partitions are fully written to a staging directory and then swapped in by renaming. If the swap
        is interrupted, the next writer completes it. Replaced partitions are retained under ``_rewrites``, hidden
        from readers, until their owner expires them.
        """
        self._finish_rewrite()
        staging_dir = (self.location / "_rewrites").unique_child("draft")
        self._write(transform(self.read(hours)), staging_dir / "new")
        if hours is not None and (
            unexpected_hours := _find_partitions(staging_dir / "new").keys()
            - set(hours)
        ):
            raise ValueError(
                f"the change would replace partitions that it has not read: {sorted(unexpected_hours)}"
            )
        for partition in _find_partitions(self.location, hours).values():
            (staging_dir / "new" / partition.name).make_folder()
        self._expect(list(_find_partitions(staging_dir / "new")))
        staging_dir.move_to(self._pending)
        self._finish_rewrite()

    def detach(self, before: str, target: SharedPath) -> None:
        """Move partitions whose hour key is less than ``before`` out of the table and into ``target``."""
        self._finish_rewrite()
        to_detach = {
            hour: path
            for hour, path in _find_partitions(self.location).items()
            if hour < before
        }
        self._forget(list(to_detach))
        for partition in to_detach.values():
            partition.move_to(target / partition.name)

    def _finish_rewrite(self) -> None:
        pending = self._pending
        if not pending.exists():
            return
        for partition in _find_partitions(pending / "new").values():
            live_path = self.location / partition.name
            if live_path.exists():
                live_path.move_to(pending / "old" / partition.name)
            partition.move_to(live_path)
        self._changed()
        pending.move_to(
            pending.parent.unique_child(datetime.now(UTC).strftime(RUN_ID_FORMAT))
        )

    def _load(self, base_path: SharedPath, paths: Collection[SharedPath]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(basePath=str(base_path), **self._read_options)
        return reader.load(
            [str(path) for path in paths], self._format, self.schema
        ).select(*self.columns)

    def _write(
        self, rows: DataFrame, folder: SharedPath, nested: str | None = None
    ) -> None:
        """Write ``rows``, rebalancing so that a small partition gets one file and a large one is split across tasks."""
        rebalanced = rows.hint("rebalance", HOUR_KEY)
        if nested:
            rebalanced = rebalanced.select("*", inline(nested))
        writer = (
            rebalanced.select(*self.columns).sortWithinPartitions(*self._order).write
        )
        # With the default attempt id, this job's commit would also publish task output left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.save(
            str(folder),
            self._format,
            mode="append",
            partitionBy=HOUR_KEY,
            **self._write_options,
        )

    # Hooks for subclasses that keep external metadata, such as a catalog, in sync.

    def _expect(self, hours: Sequence[str]) -> None:
        """Called before a rewrite swaps these partitions in."""

    def _forget(self, hours: Sequence[str]) -> None:
        """Called before these partitions are detached."""

    def _changed(self) -> None:
        """Called after rows have been appended or replaced."""


def _find_partitions(
    folder: SharedPath, hours: Sequence[str] | None = None
) -> dict[str, SharedPath]:
    """Map hours to existing partition directories. Skips the directory listing if no given hour needs escaping."""
    prefix = f"{HOUR_KEY}="
    if hours is not None and all(
        hour and quote(hour, safe="") == hour for hour in hours
    ):
        candidates = {hour: folder / (prefix + hour) for hour in hours}
        return {
            hour: partition
            for hour, partition in candidates.items()
            if partition.exists()
        }
    partitions = (child for child in folder.children() if child.name.startswith(prefix))
    existing = {
        unquote(child.name.removeprefix(prefix)).removeprefix(UNNAMED_HOUR): child
        for child in partitions
    }
    return (
        existing
        if hours is None
        else {hour: existing[hour] for hour in hours if hour in existing}
    )
