"""Test streaming jobs one micro-batch at a time, covering boundary cases, mid-batch failures and replays."""

import json

from ranktide import schemas
from ranktide.sources.history import HistoryTable
from ranktide.streaming.changes import ChangedDigestsJob
from ranktide.streaming.delivery import (
    DeliveryJob,
    DeduplicateDigestsJob,
    make_text_sender,
)
from ranktide.streaming.job import replay
from ranktide.streaming.loading import LeaderboardJob, PagesToMessagesJob
from ranktide.streaming.monitors import CurrentListsJob, NewTitlesJob, InactiveFeedsJob
from ranktide.streaming.windows import ClosedWindowsJob, SlidingBoardsJob
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_history_df,
    make_page_html,
    collect_rows,
    make_run_rows,
    make_snapshot_file_row,
    stopping_at,
)


def process_with_restarts(job_factory, batch_df, batch_id, get_failure_point):
    """Inject a failure before the batch's last write, then replay the batch twice, each time with a new job."""
    job = job_factory()
    with stopping_at(*get_failure_point(job)):
        job.process(job.prepare(batch_df), batch_id)
    for _ in range(2):
        job = job_factory()
        job.process(job.prepare(batch_df), batch_id)
    return job


def advance(job_class, folder, batch_id, *runs):
    batch_df = create_history_df(folder.spark, *runs)
    return process_with_restarts(
        lambda: job_class(folder),
        batch_df,
        batch_id,
        lambda job: (job.state, "replace"),
    )


def record(offset, text, path="p", partition=0):
    """Build a synthetic message log row."""
    value = json.dumps({"text": text, "output_path": path}).encode()
    return "recent_topics", partition, offset, at("05:00"), 1, None, value


def test_leaderboard_excludes_files_that_arrived_later(spark, folder):
    landing_files = [
        make_snapshot_file_row(1, at("05:10"), "b"),
        make_snapshot_file_row(2, at("05:00"), "a", delay=20),
    ]
    job = process_with_restarts(
        lambda: LeaderboardJob(folder, HistoryTable(folder / "history")),
        create_df(
            spark,
            schemas.SNAPSHOT_FILES,
            [*landing_files, make_snapshot_file_row(3, at("05:20"), "c")],
        ),
        0,
        lambda job: (job.history, "append"),
    )
    expected = [
        (at("05:00"), "a"),
        (at("05:10"), "b"),
        *((at("05:20"), title) for title in "abc"),
    ]
    assert_same_rows(
        collect_rows(job.outputs.boards.read(), "run_ts", "title"), expected
    )
    assert job.history.read().count() == 3


def test_retried_run_emits_one_alert_then_one_digest(spark, folder):
    valid_html = make_page_html(at("05:00"), "a")
    attempts = [
        (1, None),
        (2, None),
        (2, None),
        (2, valid_html),
        (2, None),
        (2, valid_html),
    ]
    rows = [
        (source_id, 1, at("05:00"), attempt, at("05:05"), html)
        for source_id, (attempt, html) in enumerate(attempts)
    ]
    job = process_with_restarts(
        lambda: PagesToMessagesJob(folder, HistoryTable(folder / "history")),
        create_df(spark, schemas.RANKING_PAGES, rows),
        0,
        lambda job: (job.history, "append"),
    )
    assert_same_rows(
        collect_rows(job.outputs.published(), "source_id", "kind"),
        [(1, "alert"), (3, "digest")],
    )
    assert [
        table.read().count()
        for table in (job.history, job.outputs.boards, job.outputs.quarantine)
    ] == [1, 1, 4]


def test_delivery_is_at_least_once_and_in_offset_order(spark, folder, tmp_path):
    sent_path = tmp_path / "sent.txt"

    def connect():
        def send(text):
            with sent_path.open("a") as sink:
                sink.write(text)

        return send

    commit = (1, "kakao_message_server", "recent_topics", 0, 2, at("04:00"))
    commits_df = create_df(spark, schemas.CONSUMER_COMMITS, [commit])
    records = [
        record(9, "c"),
        record(1, "old"),
        record(2, "a"),
        record(5, None),
        record(4, "b"),
        record(4, "b"),
    ]
    job = process_with_restarts(
        lambda: DeliveryJob(folder, commits_df, make_text_sender(connect)),
        create_df(spark, schemas.MESSAGE_LOG, records),
        0,
        lambda job: (job.handled, "append"),
    )
    assert sent_path.read_text() == "abcabc"
    assert collect_rows(job.rejects.read(), "msg_offset", "reason") == [
        (5, "bad_fields")
    ]


def test_digests_are_deduplicated_across_restarts(spark, folder):
    for batch_id, records in enumerate(
        [[record(1, "first")], [record(2, "again"), record(3, "other", "q")]]
    ):
        job = DeduplicateDigestsJob(folder)
        job.process(
            job.prepare(create_df(spark, schemas.MESSAGE_LOG, records)), batch_id
        )
    assert_same_rows(collect_rows(job.outbox.read(), "text"), [("first",), ("other",)])


def test_change_detection_compares_with_last_accepted_report(spark, folder):
    def make_report(file_id, time, title):
        path = f"output/recent_topics/{at(time):%Y-%m-%d_%H-%M-%S}/part.csv"
        return file_id, 1, path, at("09:00"), f"header\n{title},1,1\n"

    second_batch = [
        make_report(2, "05:00", "late"),
        make_report(3, "05:20", "a"),
        make_report(4, "05:30", "b"),
        make_report(5, "05:40", "a"),
    ]
    for batch_id, reports in enumerate([[make_report(1, "05:10", "a")], second_batch]):
        batch_df = create_df(spark, schemas.RESULT_FILES, reports)
        job = process_with_restarts(
            lambda: ChangedDigestsJob(folder),
            batch_df,
            batch_id,
            lambda job: (job.last_seen, "replace"),
        )
    assert_same_rows(
        collect_rows(job.outputs.outbox.read(), "source_id"), [(1,), (4,), (5,)]
    )


def test_sliding_boards_evict_closed_windows_and_quarantine_late_rows(folder):
    advance(
        SlidingBoardsJob,
        folder,
        0,
        make_run_rows(at("05:00"), "a", delay=30),
        make_run_rows(at("05:50"), "a", delay=30),
    )
    late_rows = make_run_rows(at("05:00"), "x", delay=100)
    out_of_order_rows = make_run_rows(at("04:00"), "y")
    job = advance(SlidingBoardsJob, folder, 1, late_rows, out_of_order_rows)
    pct_by_window_end = dict(collect_rows(job.boards(), "window_end", "appearance_pct"))
    assert job.boards().count() == 11
    assert [pct_by_window_end[at(time)] for time in ("05:50", "06:00", "06:50")] == [
        16.7,
        33.3,
        16.7,
    ]
    assert min(collect_rows(job.state.read(), "window_end")) == (at("06:20"),)
    assert_same_rows(job.late_rows.read(), late_rows + out_of_order_rows)


def test_closed_windows_are_correct_after_spark_replays_batch(spark, folder, tmp_path):
    job = ClosedWindowsJob(folder / "job")

    def ingest_runs(*runs):
        create_history_df(spark, *runs).write.parquet(
            str(folder / "inbox"), mode="append"
        )
        job.start(
            spark.readStream.schema(schemas.HISTORY).parquet(str(folder / "inbox"))
        ).awaitTermination()

    ingest_runs(make_run_rows(at("05:00"), "a"), make_run_rows(at("05:50"), "a"))
    for commit_file in tmp_path.glob("job/checkpoint/commits/*1*"):
        commit_file.unlink()
    ingest_runs(make_run_rows(at("06:30"), "a"))
    assert sorted(collect_rows(job.boards.read(), "appearance_pct")) == [
        (16.7,)
    ] * 5 + [(33.3,)]


def test_closed_windows_include_early_rows_and_quarantine_late_rows(spark, folder):
    job = ClosedWindowsJob(folder)
    late_rows = make_run_rows(at("05:00"), "x", delay=31)
    early_rows = make_run_rows(at("05:00"), "e", delay=-5)
    far_future_rows = make_run_rows(at("23:00"), "f", delay=-1080)
    on_time_runs = make_run_rows(at("05:00"), "p", delay=30), make_run_rows(
        at("05:40"), "q"
    )
    replay(
        job,
        create_history_df(spark, early_rows, far_future_rows, late_rows, *on_time_runs),
        "loaded_at",
    )
    assert sorted(collect_rows(job.boards.read(), "window_end", "title")) == [
        (at("05:10"), "e"),
        (at("05:10"), "p"),
    ]
    assert_same_rows(job.late_rows(), late_rows)


def test_current_lists_merge_a_load_split_across_batches(spark, folder):
    load_rows = make_run_rows(at("05:10"), ["c", "b", "a", "c"])
    batches = [
        load_rows[2:] + make_run_rows(at("05:00"), [None], feed=2),
        make_run_rows(at("05:00"), "x", delay=90),
        load_rows[:2],
    ]
    for batch_id, rows in enumerate(batches):
        job = CurrentListsJob(folder)
        job.process(create_history_df(spark, rows), batch_id)
    assert_same_rows(
        collect_rows(job.lists.read(), "feed_id", "titles"),
        [(1, ["c", "b", "a"]), (2, [])],
    )


def test_new_titles_use_best_rank_and_expire_from_state_after_one_hour(folder):
    load_rows = make_run_rows(at("05:00"), "aba")
    advance(NewTitlesJob, folder, 0, load_rows[1:])
    job = advance(
        NewTitlesJob,
        folder,
        1,
        load_rows[:1],
        make_run_rows(at("06:00"), "a"),
        make_run_rows(at("07:00:01"), "a"),
    )
    expected = [
        (1, "a", at("05:03"), 1),
        (1, "b", at("05:03"), 2),
        (1, "a", at("07:03:01"), 1),
    ]
    assert_same_rows(job.events(), expected)
    assert collect_rows(job.state.read(), "title") == [("a",)]


def test_alert_is_stored_while_feed_is_inactive_and_updated_on_recovery(folder):
    job = advance(
        InactiveFeedsJob,
        folder,
        0,
        make_run_rows(at("05:00"), "a"),
        make_run_rows(at("05:40"), "a", feed=2),
    )
    assert collect_rows(job.alerts()) == [(1, at("05:03"), None, 2400)]
    job = advance(InactiveFeedsJob, folder, 1, make_run_rows(at("06:10"), "a"))
    assert collect_rows(job.alerts()) == [(1, at("05:03"), at("06:13"), 4200)]
