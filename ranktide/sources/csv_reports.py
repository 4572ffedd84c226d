"""Read and write leaderboards as CSV reports.

Leaderboards for many feeds and runs share a file, sorted by feed, run id and position, and partitioned by hour.
This avoids the small files problem: a directory per leaderboard would produce a file for every ten rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ranktide.functions import times
from ranktide.operators.boards import LEADERBOARD_COLUMNS
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath, new_output
from ranktide.sources.hourly_table import HourlyTable

# User-facing column labels (in Korean): popular search terms of the last hour, appearance ratio, average rank.
REPORT_LABELS = {
    "title": "최근 1시간 인기 검색어",
    "appearance_pct": "출현비율(%)",
    "avg_rank": "평균순위",
}

# Shared CSV dialect that round-trips every title. With the default nullValue, the reader would parse "" as null.
_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_READ_OPTIONS = _DIALECT | {"multiLine": "true", "nullValue": "\ufdd0"}

_LINE_SCHEMA = "position int, `{title}` string, `{appearance_pct}` double, `{avg_rank}` double".format(
    **REPORT_LABELS
)
_REPORT_FILE_SCHEMA = f"feed_id bigint, run_ts timestamp_ntz, {_LINE_SCHEMA}"
_BOARD_FILE_SCHEMA = f"feed_id bigint, run_id string, {_LINE_SCHEMA}, run_ts timestamp_ntz, hour_key string"


def to_report_labels(boards: DataFrame) -> DataFrame:
    """Rename leaderboard columns to their user-facing report labels."""
    return boards.withColumnsRenamed(REPORT_LABELS)


def from_report_labels(report: DataFrame) -> DataFrame:
    """Restore the internal column names. Inverse of :func:`to_report_labels`."""
    return report.withColumnsRenamed(
        {label: name for name, label in REPORT_LABELS.items()}
    )


def parse_run_time(output_path: str) -> datetime:
    """Parse the run timestamp from the run id at the end of ``output_path``."""
    try:
        return datetime.strptime(
            output_path.rstrip("/").rpartition("/")[2], times.RUN_ID_FORMAT
        )
    except ValueError:
        raise ValueError(
            f"{output_path!r} does not end in a run id such as 2024-03-01_00-10-00"
        ) from None


def write_csv(
    df: DataFrame,
    path: SharedPath,
    sort_cols: Sequence[Column | str],
    replace: bool = False,
) -> DataFrame:
    """Write ``df`` as CSV with a header, sorting each file by ``sort_cols``, and read the output back."""
    with new_output(path, replace) as staging_dir:
        df.sortWithinPartitions(*sort_cols).write.options(**CSV_WRITE_OPTIONS).csv(
            str(staging_dir)
        )
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_READ_OPTIONS)
        .csv(str(path))
    )


class CsvReportStore:
    """Stores CSV reports for many runs. ``compress`` gzips new files; reads always handle both plain and gzip."""

    def __init__(self, location: SharedPath, compress: bool = False):
        self._table = HourlyTable(
            location,
            _BOARD_FILE_SCHEMA,
            key=RUN_KEY,
            order=("position",),
            file_format="csv",
            read_options=CSV_READ_OPTIONS,
            write_options=CSV_WRITE_OPTIONS
            | ({"compression": "gzip"} if compress else {}),
        )

    def missing(self, runs: DataFrame) -> DataFrame:
        """Return the runs that have no stored leaderboard."""
        return self._table.missing(runs)

    def add(self, boards_per_run: DataFrame) -> None:
        """Append leaderboards for runs that are not yet stored. Expects the output of ``collect_boards_per_run``."""
        storage_columns = {
            "run_id": times.run_id(col("run_ts")),
            "run_ts": col("run_ts").cast("string"),
            "lines": col("lines").cast(f"array<struct<{_LINE_SCHEMA}>>"),
        }
        self._table.append(
            self.missing(boards_per_run).withColumns(storage_columns), nested="lines"
        )

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read all leaderboards, or only those in the given hourly partitions."""
        return from_report_labels(self._table.read(hours)).select(
            "feed_id", "run_ts", *LEADERBOARD_COLUMNS
        )

    def find(self, feed_id: int, output_path: str) -> DataFrame:
        """Look up a feed's leaderboard by the ``output_path`` published in its message, or by a bare run id."""
        run_ts = parse_run_time(output_path)
        boards = self.read([run_ts.strftime(times.HOUR_KEY_FORMAT)])
        matches_run = times.run_id(col("run_ts")) == run_ts.strftime(
            times.RUN_ID_FORMAT
        )
        return boards.where((col("feed_id") == feed_id) & matches_run)


def read_board_reports(path: SharedPath) -> DataFrame:
    """Read leaderboards from a point-in-time report, a directory of such reports, or a :class:`CsvReportStore`.

    Any other layout raises ``ValueError``.
    """
    if not path.exists():
        raise FileNotFoundError(f"there is no report at {path}")
    visible_children = [
        child for child in path.children() if not child.name.startswith(("_", "."))
    ]
    if not visible_children and (path / "_SUCCESS").exists():
        return CsvReportStore(path).read()
    part_files = (
        file
        for parent in (path, *visible_children)
        for file in parent.glob("part-*.{csv,csv.gz}")
    )
    header = _read_header(next(part_files, None))
    if header == StructType.fromDDL(_REPORT_FILE_SCHEMA).names:
        reader = path.spark.read.schema(_REPORT_FILE_SCHEMA).options(**CSV_READ_OPTIONS)
        return from_report_labels(
            reader.csv(str(path), recursiveFileLookup=True, enforceSchema=False)
        )
    if [*header, "hour_key"] == StructType.fromDDL(_BOARD_FILE_SCHEMA).names:
        return CsvReportStore(path).read()
    raise ValueError(f"{path} holds no leaderboard reports")


def _read_header(file: SharedPath | None) -> list[str]:
    first_line = file and file.spark.read.text(str(file)).first()
    return first_line[0].split(",") if first_line else []
