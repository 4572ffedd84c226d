"""Reading stored leaderboard reports and comparing them from run to run.

A report stays one row, with its text, until the right file for each run has been chosen.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from ranktide.functions import fields
from ranktide.functions.paths import (
    LEGACY_REPORT_FOLDER,
    REPORT_FOLDER,
    parse_run_from_report_file,
)
from ranktide.operators.skew import first_per_key, top_k, with_previous_run
from ranktide.schemas import RUN_KEY

CURRENT = "current"
LEGACY = "legacy"
LAYOUT_FOLDERS = {CURRENT: REPORT_FOLDER, LEGACY: LEGACY_REPORT_FOLDER}
WRITE_ORDER = ("written_at", "file_id")


def find_reports(files: DataFrame, layouts: Sequence[str] = (CURRENT,)) -> DataFrame:
    """Return the earliest report per feed, ``layout`` and ``run_ts``, skipping marker files and incomplete files."""
    path = col("file_path")
    folders = {layout: LAYOUT_FOLDERS[layout] for layout in layouts}
    layout = coalesce(
        *(when(path.startswith(folder), name) for name, folder in folders.items())
    )
    run_ts = coalesce(
        *(parse_run_from_report_file(path, folder) for folder in folders.values())
    )
    reports = files.withColumns({"layout": layout, "run_ts": run_ts}).where(
        col("file_text").isNotNull() & path.endswith(".csv") & col("run_ts").isNotNull()
    )
    return first_per_key(reports, ["feed_id", "layout", "run_ts"], WRITE_ORDER)


def with_titles(reports: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``titles``, an array of the first field of each data line, in file order."""
    titles = transform(
        fields.data_lines(col("file_text")), lambda line: fields.split_fields(line)[0]
    )
    return reports.withColumn("titles", titles).drop("file_text")


def report_lines(reports: DataFrame) -> DataFrame:
    """Parse reports into one typed row per data line.

    The second field is a percentage in the current layout and a count in the legacy layout.
    """

    def get_field(index: int) -> Column:
        return get("fields", index)

    lines = reports.select(
        *RUN_KEY,
        "layout",
        posexplode(fields.data_lines(col("file_text"))).alias("at", "line")
    )
    return lines.withColumn("fields", fields.split_fields(col("line"))).select(
        "feed_id",
        "layout",
        "run_ts",
        (col("at") + 1).alias("position"),
        fields.null_if_empty(get_field(0)).alias("title"),
        when(col("layout") == CURRENT, fields.to_double(get_field(1))).alias(
            "appearance_pct"
        ),
        when(col("layout") == LEGACY, fields.to_integer(get_field(1), "bigint")).alias(
            "count_title"
        ),
        fields.to_double(get_field(2)).alias("avg_rank"),
    )


def get_latest_reports(reports: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` reports per feed by run time; ``position`` 1 is the most recent."""
    return top_k(reports, ["feed_id"], [desc("run_ts")], count)


def nth_latest_board(reports: DataFrame, n: int) -> DataFrame:
    """Return the parsed lines of each feed's n-th latest report. Feeds with fewer than ``n`` reports are omitted."""
    return report_lines(get_latest_reports(reports, n).where(col("position") == n))


def compare_with_previous(runs: DataFrame) -> DataFrame:
    """Add ``previous_run_ts`` and a ``changed`` flag for ``titles``. A feed's first run counts as changed."""
    comparison_columns = {
        "previous_run_ts": col("previous.run_ts"),
        "changed": ~col("titles").eqNullSafe(col("previous.titles")),
    }
    return (
        with_previous_run(runs, "titles")
        .withColumns(comparison_columns)
        .drop("previous")
    )


def compare_latest_two(reports: DataFrame) -> DataFrame:
    """Like :func:`compare_with_previous`, but for each feed's latest report only. Parses just two reports per feed."""

    def get_report_at(position: int) -> Column:
        return F.max(
            when(col("position") == position, struct("run_ts", "file_id", "titles"))
        )

    pairs = (
        with_titles(get_latest_reports(reports, 2))
        .groupBy("feed_id")
        .agg(get_report_at(1).alias("new"), get_report_at(2).alias("old"))
    )
    return pairs.select(
        "feed_id",
        "new.*",
        col("old.run_ts").alias("previous_run_ts"),
        (~col("new.titles").eqNullSafe(col("old.titles"))).alias("changed"),
    )
