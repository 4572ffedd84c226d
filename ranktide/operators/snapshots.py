"""Convert between snapshots and their CSV files.

A *snapshot* holds a run's ranked list in one row: ``feed_id``, ``run_ts``, ``hour_key``, ``loaded_at``, the
``source_id`` of its source file or capture, and the ``entries`` array. Files are first selected by name
and arrival time, and only the selected files are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ranktide.functions import fields
from ranktide.functions.paths import input_path, run_of_input_path
from ranktide.functions.times import hour_key
from ranktide.operators.skew import first_per_key
from ranktide.schemas import RUN_KEY

SNAPSHOT_HEADER = "time,rank,title"
ARRIVAL_ORDER = ("arrived_at", "file_id")


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``run_ts``, parsed from the file name, and a rejection ``reason`` that is null for valid files."""
    reason = when(col("run_ts").isNull(), "bad_name").when(
        ~fields.has_data_lines(col("file_text")), "no_rows"
    )
    return files.withColumn("run_ts", run_of_input_path(col("file_path"))).withColumn(
        "reason", reason
    )


def usable_files(files: DataFrame) -> DataFrame:
    """Return valid files: those whose name identifies a run and that contain at least one data row."""
    return classify_files(files).where(col("reason").isNull()).drop("reason")


def unusable_files(files: DataFrame) -> DataFrame:
    """Return invalid files with their rejection ``reason`` and the ``hour_key`` of their arrival time."""
    invalid_files = classify_files(files).where(col("reason").isNotNull())
    return invalid_files.withColumn("hour_key", hour_key(col("arrived_at")))


def parse_entries(file_text: Column, quoted: bool = True) -> Column:
    """Parse a snapshot file into entries by field position. Malformed fields become null and their rows are kept."""
    rows = transform(
        fields.data_lines(file_text), lambda line: fields.split_fields(line, quoted)
    )
    return transform(
        rows,
        lambda row: struct(
            fields.to_timestamp(get(row, 0)).alias("page_time"),
            fields.to_integer(get(row, 1)).alias("rank_num"),
            fields.null_if_empty(get(row, 2)).alias("title"),
        ),
    )


def parse_snapshots(valid_files: DataFrame, quoted: bool = True) -> DataFrame:
    """Parse each file returned by :func:`usable_files` into a snapshot."""
    return valid_files.select(
        *RUN_KEY,
        hour_key(col("run_ts")).alias("hour_key"),
        col("arrived_at").alias("loaded_at"),
        col("file_id").alias("source_id"),
        parse_entries(col("file_text"), quoted).alias("entries"),
    )


def earliest_snapshots(files: DataFrame) -> DataFrame:
    """Return one snapshot per run, from the earliest valid file by arrival time."""
    return parse_snapshots(first_per_key(usable_files(files), RUN_KEY, ARRIVAL_ORDER))


def latest_snapshots(files: DataFrame) -> DataFrame:
    """Return one snapshot per run, from the latest valid file by arrival time."""
    return parse_snapshots(
        first_per_key(
            usable_files(files), RUN_KEY, [desc(name) for name in ARRIVAL_ORDER]
        )
    )


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per entry, as stored in the history table."""
    return snapshots.select("*", inline("entries")).drop("entries")


def sorted_entries(entries: Column) -> Column:
    """Sort entries by time, then numeric rank, then title."""
    return sort_array(entries)


def render_files(snapshots: DataFrame) -> DataFrame:
    """Serialize each snapshot to CSV and return it as a ``snapshot_files`` row."""

    def format_csv_line(entry: Column) -> Column:
        values = (
            fields.quote_field(entry[name].cast("string"))
            for name in ("page_time", "rank_num", "title")
        )
        return concat(concat_ws(",", *values), lit("\n"))

    body = array_join(transform(sorted_entries(col("entries")), format_csv_line), "")
    return snapshots.select(
        col("source_id").alias("file_id"),
        "feed_id",
        input_path(col("run_ts")).alias("file_path"),
        col("loaded_at").alias("arrived_at"),
        concat(lit(SNAPSHOT_HEADER + "\n"), body).alias("file_text"),
    )
