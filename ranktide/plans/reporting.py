"""Generate CSV reports from the history table and consolidate stored reports into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ranktide.analytics import sketches
from ranktide.operators import boards, reports
from ranktide.operators.boards import DEFAULT_RULES, LeaderboardRules
from ranktide.sources import csv_reports
from ranktide.sources.csv_reports import CsvReportStore
from ranktide.sources.folders import SharedPath, new_output


def report_recent_trends(
    spark: SparkSession,
    table: str,
    output_path: str,
    *,
    rules: LeaderboardRules = DEFAULT_RULES,
    replace: bool = False,
) -> DataFrame:
    """Write each feed's leaderboard as of the run ID at the end of ``output_path`` and read the report back."""
    as_of = csv_reports.parse_run_time(output_path)
    report_df = csv_reports.to_report_labels(
        boards.boards_as_of(spark.table(table), as_of, rules)
    )
    written_df = csv_reports.write_csv(
        report_df, SharedPath(spark, output_path), ["feed_id", "position"], replace
    )
    return csv_reports.from_report_labels(written_df)


def backfill_boards(
    history: DataFrame,
    output: SharedPath,
    *,
    rules: LeaderboardRules = DEFAULT_RULES,
    replace: bool = False,
    compress: bool = True,
) -> CsvReportStore:
    """Write a leaderboard for every run in ``history``. Uncompressed CSV is many times larger than the history."""
    with new_output(output, replace) as staging_path:
        CsvReportStore(staging_path, compress).add(
            boards.collect_boards_per_run(boards.boards_for_all_runs(history, rules))
        )
    return CsvReportStore(output)


def report_two_hour_trends(
    history: DataFrame, output: SharedPath, *, replace: bool = False
) -> DataFrame:
    """Write the legacy report over each feed's two latest partitions and read it back."""
    sort_cols = ["feed_id", desc("count_title"), "avg_rank", "title"]
    return csv_reports.write_csv(
        boards.aggregate_latest_partitions(history, partitions=2),
        output,
        sort_cols,
        replace,
    )


def consolidate_reports(
    files: DataFrame, output: SharedPath, *, replace: bool = False
) -> DataFrame:
    """Write the rows of all current and legacy reports to a single Parquet table and return it."""
    report_files = reports.find_reports(files, (reports.CURRENT, reports.LEGACY))
    return _write_and_read_back(reports.report_lines(report_files), output, replace)


def store_title_sketches(
    history: DataFrame, output: SharedPath, *, replace: bool = False
) -> DataFrame:
    """Write hourly title sketches to a Parquet table and return it. Sketches can be merged to query any period."""
    return _write_and_read_back(
        sketches.build_hourly_title_sketches(history), output, replace
    )


def _write_and_read_back(df: DataFrame, output: SharedPath, replace: bool) -> DataFrame:
    with new_output(output, replace) as staging_path:
        df.write.parquet(str(staging_path))
    return df.sparkSession.read.schema(df.schema).parquet(str(output))
