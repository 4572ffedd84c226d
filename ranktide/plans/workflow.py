"""End-to-end pipeline from captured rankings to published messages: load, rank, render and publish."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ranktide.operators import boards, messages
from ranktide.operators import captures as capture_ops
from ranktide.operators import snapshots as snapshot_ops
from ranktide.operators.boards import DEFAULT_RULES, LeaderboardRules
from ranktide.operators.captures import DEFAULT_FORMAT, PageFormat
from ranktide.operators.recency import get_visible_partitions
from ranktide.operators.skew import prefilter_with_bloom
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import HistoryTable
from ranktide.sources.hourly_table import hours_of
from ranktide.sources.inputs import ensure_min_partitions
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import materialize, scratch_folder


def process_pages(
    pages: DataFrame,
    history: HistoryTable,
    outputs: Outputs,
    rules: LeaderboardRules = DEFAULT_RULES,
    page_format: PageFormat = DEFAULT_FORMAT,
) -> None:
    """Publish one message per unpublished run in ``pages``: a digest on success or an alert on failure.

    If a retry succeeds after the alert was published, the run is loaded and ranked without a second message.
    """
    with scratch_folder(history.spark, "pages") as scratch_dir:
        captures = materialize(
            capture_ops.parse_captures(ensure_min_partitions(pages), page_format),
            scratch_dir,
        )
        outputs.quarantine.append_new(capture_ops.invalid_captures(captures))
        snapshots = capture_ops.capture_snapshots(captures)
        history.load(snapshots)
        alerts = outputs.outbox.missing(
            messages.build_alert_records(capture_ops.failed_runs(captures)), RUN_KEY
        )
        unpublished_runs = outputs.outbox.missing(snapshots, RUN_KEY)
        pending_runs = (
            unpublished_runs.select(*RUN_KEY)
            .union(outputs.boards.missing(snapshots).select(*RUN_KEY))
            .distinct()
        )
        nested_boards = _write_boards(
            pending_runs, history, outputs, rules, scratch_dir
        )
        outputs.outbox.append(
            digest_records(nested_boards, unpublished_runs).unionByName(alerts)
        )


def resume_pending_runs(
    files: DataFrame,
    history: HistoryTable,
    outputs: Outputs,
    rules: LeaderboardRules = DEFAULT_RULES,
) -> None:
    """Load the runs in ``files`` that are missing from the history and publish digests for those runs only.

    The history does not distinguish loaded runs from completed ones, so new runs are claimed before loading.
    On restart, only claims that are still open are processed.
    """
    with scratch_folder(history.spark, "resume") as scratch_dir:
        new_snapshots = materialize(
            history.missing(snapshot_ops.earliest_snapshots(files)), scratch_dir
        )
        if not new_snapshots.isEmpty():
            outputs.set_aside.append_new(snapshot_ops.unusable_files(files))
            outputs.claims.add(new_snapshots)
            history.load(new_snapshots, skip_loaded=False)
        claimed_runs = outputs.claims.open_runs()
        if claimed_runs is not None:
            unpublished_runs = materialize(
                outputs.outbox.missing(claimed_runs, RUN_KEY), scratch_dir
            )
            outputs.outbox.append(
                digest_records(
                    _write_boards(
                        unpublished_runs, history, outputs, rules, scratch_dir
                    ),
                    unpublished_runs,
                )
            )
            outputs.claims.close()


def get_visible_history(runs: DataFrame, history: HistoryTable) -> DataFrame:
    """Read the history needed to rank ``runs``. A Bloom filter avoids shuffling a whole hour for one late run."""
    visible_partitions = get_visible_partitions(runs)
    return prefilter_with_bloom(
        history.read(hours_of(visible_partitions)), visible_partitions
    )


def digest_records(nested_boards: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a digest record for each leaderboard, with its run's ``source_id`` for lineage."""
    titles = nested_boards.select(*RUN_KEY, col("lines.title").alias("titles"))
    return messages.build_digest_records(
        titles.join(runs.select(*RUN_KEY, "source_id"), list(RUN_KEY))
    )


def _write_boards(
    runs: DataFrame,
    history: HistoryTable,
    outputs: Outputs,
    rules: LeaderboardRules,
    scratch_dir: SharedPath,
) -> DataFrame:
    """Rank loaded ``runs`` and write missing leaderboards, so each report exists before its message is published."""
    ranked_df = boards.boards_for_runs(
        get_visible_history(runs, history), runs.select(*RUN_KEY), rules
    )
    nested_boards = materialize(boards.collect_boards_per_run(ranked_df), scratch_dir)
    outputs.boards.add(nested_boards)
    return nested_boards
