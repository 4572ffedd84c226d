"""Queries for individual pipeline steps, used to debug an unexpected leaderboard or message.

Each query returns one step's output for a whole table, using the same code as the jobs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode, posexplode_outer

from ranktide.functions import captions, digests, envelopes, fields, paths, times
from ranktide.operators import boards, captures, messages, recency, reports, snapshots
from ranktide.plans import loading
from ranktide.queries.boards import DEFAULT_AS_OF
from ranktide.queries.history import create_catalog_copy
from ranktide.queries.pages import extract_ranked_list
from ranktide.schemas import RUN_KEY
from ranktide.sources import csv_reports
from ranktide.sources.csv_snapshots import CsvSnapshotStore
from ranktide.sources.history import HistoryTable
from ranktide.sources.inputs import read_table, ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import new_temp_folder
from ranktide.streaming.delivery import ArchiveJob
from ranktide.streaming.job import replay

_ENTRY = ("page_time", "rank_num", "title")


# Parsing pages into snapshots


def caption_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each capture's caption into year, month, day, AM/PM marker, hour and minute."""
    parts = captions.parse_caption_fields(col("caption")).alias("parts")
    return (
        extract_ranked_list(spark, data_dir)
        .select("capture_id", parts)
        .select("capture_id", "parts.*")
    )


def meridiem_to_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each caption's hour to 24-hour time, both with the midnight fix and without it, as legacy loaders did."""
    time_columns = (col("meridiem"), col("hour"))
    return caption_fields(spark, data_dir).select(
        "capture_id",
        *time_columns,
        captions.hour_of_day(*time_columns).alias("hour_of_day"),
        captions.hour_of_day(*time_columns, fix_midnight=False).alias("legacy_hour"),
    )


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page timestamp assigned to each capture's entries."""
    return captures.with_page_times(extract_ranked_list(spark, data_dir)).select(
        "capture_id", "page_time"
    )


def text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rank string with its parsed integer. A null rank invalidates the capture."""
    raw_ranks = extract_ranked_list(spark, data_dir).select(
        "capture_id", posexplode_outer("ranks").alias("at", "text")
    )
    return raw_ranks.where("at IS NOT NULL").withColumn(
        "rank_num", fields.to_integer(col("text"))
    )


def zip_rank_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (rank, title) pairs of all captures, including invalid ones."""
    parsed = captures.parse_captures(
        ensure_min_partitions(read_table(spark, data_dir, "ranking_pages"))
    )
    pairs = parsed.select(
        "capture_id", posexplode_outer("entries").alias("at", "entry")
    )
    return pairs.where("at IS NOT NULL").select("capture_id", "at", "entry.*")


# Loading snapshot files into the history table


def run_ts_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the run timestamp from each landed file's name, or null if it has none."""
    files = snapshots.classify_files(read_table(spark, data_dir, "snapshot_files"))
    return files.select("file_id", "file_path", "run_ts")


def snapshot_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every usable file into typed rows, including duplicate deliveries."""
    parsed = snapshots.parse_snapshots(
        snapshots.usable_files(read_table(spark, data_dir, "snapshot_files"))
    )
    return snapshots.explode_snapshots(parsed).select(
        col("source_id").alias("file_id"), *RUN_KEY, *_ENTRY
    )


def snapshot_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each landed run's entries into snapshot file order and assign line numbers."""
    ordered = posexplode(snapshots.sorted_entries(col("entries"))).alias("at", "entry")
    return (
        _read_landed_snapshots(spark, data_dir)
        .select(*RUN_KEY, ordered)
        .select(*RUN_KEY, (col("at") + 1).alias("line_no"), "entry.*")
    )


def snapshot_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed runs to shared hourly CSV files and read each run back as normalized, standalone CSV text."""
    landing_dir = new_temp_folder(spark, "clean-landing")
    CsvSnapshotStore(landing_dir).add(_read_landed_snapshots(spark, data_dir))
    return loading.read_landing(landing_dir).select("feed_id", "file_path", "file_text")


def stage_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows loaded into the staging view."""
    staged = loading.stage_snapshots(read_table(spark, data_dir, "snapshot_files"))
    return snapshots.explode_snapshots(staged).select(*RUN_KEY, *_ENTRY)


def append_hour_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed runs to an empty history table, partitioned by run hour, and return its rows."""
    history = HistoryTable(new_temp_folder(spark, "landed-history"))
    history.load(_read_landed_snapshots(spark, data_dir))
    return history.read()


def create_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a new external table and return the row count per partition."""
    return (
        history_scan(spark, data_dir)
        .groupBy("hour_key")
        .agg(count("*").alias("row_count"))
    )


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a copy of the history table through the Spark catalog."""
    history = create_catalog_copy(new_temp_folder(spark, "trends"), data_dir)
    return spark.table(history.readable_name()).select(*history.columns)


def run_id_and_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's id, snapshot path and report path."""
    run_ts = col("run_ts")
    return _read_distinct_runs(spark, data_dir).select(
        *RUN_KEY,
        times.run_id(run_ts).alias("run_id"),
        paths.input_path(run_ts).alias("input_path"),
        paths.output_path(run_ts).alias("output_path"),
    )


# Building leaderboards from the history table


def hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the current and previous hourly partitions that each stored run reads."""
    partition_keys = times.hour_keys_seen(col("run_ts"))
    return _read_distinct_runs(spark, data_dir).withColumns(
        {"hour_key": partition_keys[0], "prev_hour_key": partition_keys[1]}
    )


def recent_partitions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows up to ``as_of`` in its hourly partition and the previous one."""
    return recency.filter_recent_partitions(
        read_table(spark, data_dir, "topic_history"), as_of
    )


def latest_n_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each feed's latest 60 rows from the lookback window ending at ``as_of``."""
    latest_rows = recency.get_latest_rows(
        recent_partitions(spark, data_dir, as_of),
        ["feed_id"],
        boards.DEFAULT_RULES.rows,
    )
    return latest_rows.select("feed_id", "position", *_ENTRY)


def project_rank_title(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Select rank and title, the only scoring inputs, from each feed's latest 60 rows."""
    return latest_n_rows(spark, data_dir, as_of).select("feed_id", "rank_num", "title")


def title_count(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count each title's occurrences in its feed's latest 60 rows."""
    return _compute_title_stats(spark, data_dir, as_of).select(
        "feed_id", "title", "count_title"
    )


def title_avg_rank(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each title's unrounded mean rank."""
    return _compute_title_stats(spark, data_dir, as_of).select(
        "feed_id", "title", boards.mean_rank()
    )


def appearance_pct(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each title's count as a percentage of six snapshots."""
    scored = boards.score_titles(_compute_title_stats(spark, data_dir, as_of))
    return scored.select("feed_id", "title", "count_title", "appearance_pct")


def round_avg_rank(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each title's mean rank, rounded as on the leaderboard."""
    return boards.score_titles(_compute_title_stats(spark, data_dir, as_of)).select(
        "feed_id", "title", "avg_rank"
    )


def result_position(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all titles per feed, including those below the leaderboard cutoff."""
    return boards.rank_titles(
        _compute_title_stats(spark, data_dir, as_of), ["feed_id"]
    ).select("feed_id", *boards.LEADERBOARD_COLUMNS)


def top_k_titles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top titles that form each feed's leaderboard."""
    return boards.get_top_titles(
        _compute_title_stats(spark, data_dir, as_of), ["feed_id"]
    )


def report_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the leaderboard with its columns renamed to the report's display labels."""
    return csv_reports.to_report_labels(top_k_titles(spark, data_dir, as_of))


# Publishing reports as messages


def result_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's stored report into typed rows."""
    report_files = reports.find_reports(read_table(spark, data_dir, "result_files"))
    return reports.report_lines(report_files).select(
        *RUN_KEY, *boards.LEADERBOARD_COLUMNS
    )


def result_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the reports from per-run folders into shared hourly CSV files and read them back."""
    store = csv_reports.CsvReportStore(new_temp_folder(spark, "board-files"))
    store.add(boards.collect_boards_per_run(result_csv_scan(spark, data_dir)))
    return store.read()


def display_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's run timestamp for the digest heading."""
    return _read_report_titles(spark, data_dir).select(
        *RUN_KEY, times.display_time(col("run_ts")).alias("shown")
    )


def format_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report row as a digest line."""
    line = digests.format_line(col("position"), col("title"))
    return result_csv_scan(spark, data_dir).select(
        *RUN_KEY, "position", line.alias("line")
    )


def ordered_line_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each report's formatted lines, in order, into the digest body."""
    return _read_report_titles(spark, data_dir).select(
        *RUN_KEY, digests.format_digest_body(col("titles")).alias("body")
    )


def render_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each report's digest without publishing it."""
    text = digests.render_digest(col("run_ts"), col("titles"))
    return _read_report_titles(spark, data_dir).select(*RUN_KEY, text.alias("text"))


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each digest into its JSON envelope."""
    value = envelopes.encode_envelope(col("text"), paths.output_path(col("run_ts")))
    return render_digest(spark, data_dir).select(
        *RUN_KEY, value.cast("string").alias("envelope")
    )


def json_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every current-layout report as JSON and return the raw outbox records."""
    return _round_trip_outbox(
        messages.build_digest_records(_read_report_titles(spark, data_dir))
    )


def text_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every legacy report as plain text and return the raw outbox records."""
    legacy_reports = _read_report_titles(spark, data_dir, reports.LEGACY)
    return _round_trip_outbox(
        messages.build_plain_text_records(legacy_reports, digests.TWO_HOUR_DIGEST)
    )


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a new consumer of the topic receives, with their raw keys and values."""
    job = ArchiveJob(new_temp_folder(spark, "topic-archive"))
    replay(job, read_table(spark, data_dir, "message_log"), "msg_offset")
    return job.archive.read().select(
        *messages.RECORD_KEY, "appended_at", "feed_id", "msg_key", "msg_value"
    )


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record fetched from the digest topic, returning its payload or the failure reason."""
    records = read_table(spark, data_dir, "message_log").where(
        col("topic") == messages.DIGEST_TOPIC
    )
    return messages.decode_records(records).select(
        "partition_id", "msg_offset", "reason", "text", "output_path"
    )


def _read_landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.earliest_snapshots(read_table(spark, data_dir, "snapshot_files"))


def _read_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_history").select(*RUN_KEY).distinct()


def _compute_title_stats(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return boards.aggregate_title_stats(
        project_rank_title(spark, data_dir, as_of), ["feed_id"]
    )


def _read_report_titles(
    spark: SparkSession, data_dir: str, layout: str = reports.CURRENT
) -> DataFrame:
    report_files = reports.find_reports(
        read_table(spark, data_dir, "result_files"), [layout]
    )
    return reports.with_titles(report_files).withColumnRenamed("file_id", "source_id")


def _round_trip_outbox(records: DataFrame) -> DataFrame:
    outbox = Outputs(new_temp_folder(records.sparkSession, "outbox")).outbox
    outbox.append_new(records)
    return outbox.read().select(
        *RUN_KEY,
        "topic",
        *(col(name).cast("string").alias(name) for name in ("key", "value")),
    )
