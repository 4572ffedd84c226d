"""Publish digests and alerts. Publishing is idempotent: the same message is never published twice for a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ranktide.functions.digests import TWO_HOUR_DIGEST
from ranktide.functions.times import HOUR, floor_time
from ranktide.operators import boards, captures, messages, reports
from ranktide.operators.captures import DEFAULT_FORMAT, PageFormat
from ranktide.operators.recency import FEED_HOUR
from ranktide.operators.shares import estimate_task_count
from ranktide.sources.csv_reports import read_board_reports
from ranktide.sources.folders import SharedPath, new_output
from ranktide.sources.inputs import ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import materialize


def publish_digests(result_files: DataFrame, outputs: Outputs) -> None:
    """Publish the digest of every stored report."""
    runs = reports.with_titles(reports.find_reports(result_files)).withColumnRenamed(
        "file_id", "source_id"
    )
    outputs.outbox.append_new(messages.build_digest_records(runs))


def publish_written_reports(reports_dir: SharedPath, outputs: Outputs) -> None:
    """Publish a digest for each report or backfill leaderboard in ``reports_dir``, without reading the history."""
    lines = read_board_reports(reports_dir).withColumn(
        "hour_start", floor_time(col("run_ts"), HOUR)
    )
    # Leaderboards from the same hour share most titles, so colocating them improves shuffle compression.
    leaderboards = boards.collect_boards_per_run(
        lines.repartition(
            estimate_task_count(reports_dir.spark, lines.count()), *FEED_HOUR
        )
    )
    runs = leaderboards.withColumns(
        {"titles": col("lines.title"), "source_id": lit(None).cast("bigint")}
    )
    outputs.outbox.append_new(messages.build_digest_records(runs))


def publish_failure_alerts(
    pages: DataFrame, outputs: Outputs, page_format: PageFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Publish an alert for each run without a valid capture, and return those runs with the failure reason."""
    failed_runs = materialize(
        captures.failed_runs(
            captures.parse_captures(ensure_min_partitions(pages), page_format)
        )
    )
    outputs.outbox.append_new(messages.build_alert_records(failed_runs))
    return failed_runs


def publish_changed_digests(
    result_files: DataFrame, outputs: Outputs, skip_unchanged: bool = True
) -> DataFrame:
    """Publish each feed's latest two-hour report as plain text if its titles differ from the previous report's.

    Return the comparison for every feed, published or not. Legacy publishers compared the full text, including the
    timestamp, and so always published; ``skip_unchanged=False`` reproduces that behavior.
    """
    latest_reports = materialize(
        reports.compare_latest_two(reports.find_reports(result_files, [reports.LEGACY]))
    )
    to_publish = (
        latest_reports.where("changed") if skip_unchanged else latest_reports
    ).withColumnRenamed("file_id", "source_id")
    outputs.outbox.append_new(
        messages.build_plain_text_records(to_publish, TWO_HOUR_DIGEST)
    )
    return latest_reports


def route_messages(
    message_log: DataFrame, output_dir: SharedPath, *, replace: bool = False
) -> DataFrame:
    """Deduplicate and decode the log's records, write them to ``output_dir`` partitioned by ``route``, and return them.

    Rejected records keep their raw payload so that they can be inspected or replayed.
    """
    routed = messages.decode_records(messages.deduplicate_records(message_log))
    routed = routed.withColumn(
        "msg_value", when(col("route") == messages.REJECT, col("msg_value"))
    )
    with new_output(output_dir, replace) as staging_dir:
        routed.write.partitionBy("route").parquet(str(staging_dir))
    return message_log.sparkSession.read.schema(routed.schema).parquet(str(output_dir))
