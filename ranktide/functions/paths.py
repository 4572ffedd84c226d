"""Build a run's file paths relative to its feed folder, and parse run timestamps from paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

from ranktide.functions.times import parse_run_id, run_id

# Folders for snapshot files, one-hour reports and legacy two-hour reports.
SNAPSHOT_FOLDER = "input/topics"
REPORT_FOLDER = "output/recent_topics"
LEGACY_REPORT_FOLDER = "result/popular_topic"


def input_path(run_ts: Column) -> Column:
    """Return the path of a run's snapshot file."""
    return concat(lit(f"{SNAPSHOT_FOLDER}/"), run_id(run_ts), lit(".csv"))


def output_path(run_ts: Column) -> Column:
    """Return the path that identifies a run's report in published messages."""
    return concat(lit(f"{REPORT_FOLDER}/"), run_id(run_ts))


def run_of_input_path(path: Column) -> Column:
    """Parse the run timestamp from a path ending in ``/<run id>.csv``, or return null."""
    return parse_run_id(regexp_extract(path, r"/([^/]+)\.csv\z", 1))


def parse_run_from_output_path(path: Column) -> Column:
    """Parse the run timestamp from a path ending in ``/<run id>``, or return null."""
    return parse_run_id(regexp_extract(path, r"/([^/]+)\z", 1))


def parse_run_from_report_file(path: Column, folder: str) -> Column:
    """Parse the run timestamp from a path that exactly matches ``<folder>/<run id>/<name>.csv``, or return null."""
    return parse_run_id(
        regexp_extract(path, rf"\A\Q{folder}\E/([^/]+)/[^/]+\.csv\z", 1)
    )
