"""Tests for batch job outputs, crash recovery and idempotency."""

from datetime import timedelta
from unittest import mock

import pytest

from ranktide import schemas
from ranktide.operators import boards
from ranktide.operators.captures import PageFormat, parse_captures
from ranktide.plans import expiry, loading, maintenance, publishing, workflow
from ranktide.plans.revisions import PublishedBoards
from ranktide.plans.title_totals import TitleTotals, daily_tallies
from ranktide.sources.csv_snapshots import CsvSnapshotStore
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import HistoryTable
from ranktide.sources.hourly_table import HourlyTable
from ranktide.sources.inputs import read_table
from ranktide.sources.outputs import Outputs
from tests.support import (
    BASE_DATE,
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


@pytest.fixture
def history(folder):
    return HistoryTable(folder / "history")


@pytest.fixture
def outputs(folder):
    return Outputs(folder / "out")


@pytest.fixture
def pages(spark):
    unsorted_html = make_page_html(at("05:00"), ["a,b", 'say "hi"']).replace(
        ">1<", ">10<"
    )
    rows = [
        (1, 1, at("05:00"), 1, at("05:01"), None),
        (2, 1, at("05:00"), 2, at("05:06"), unsorted_html),
        (3, 1, at("05:10"), 1, at("05:11"), "<h1>502</h1>"),
    ]
    return create_df(spark, schemas.RANKING_PAGES, rows)


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in path.rglob("*") if file.is_file()}


def test_extract_writes_one_sorted_file_per_hour_and_supports_run_lookup(
    spark, pages, folder, outputs, tmp_path
):
    runs = [
        (feed, at(time_str)) for feed in range(2, 30) for time_str in ("05:20", "06:00")
    ]
    extra_rows = [
        (10 + n, *run, 1, run[1], make_page_html(run[1], ["NA", ""]))
        for n, run in enumerate(runs)
    ]
    for _ in range(2):
        loading.extract_snapshot_files(
            pages.union(create_df(spark, schemas.RANKING_PAGES, extra_rows)),
            folder / "in",
            outputs,
        )
    first_file, _ = sorted(tmp_path.glob("in/*/*.csv"))
    assert [
        line.rsplit(",", 3)[0] for line in first_file.read_text().splitlines()[:5]
    ] == [
        "time,rank,title,feed_id,run_id",
        '2023-09-02 14:00:00,2,"say ""hi""",1,2023-09-02_05-00-00',
        '2023-09-02 14:00:00,10,"a,b",1,2023-09-02_05-00-00',
        "2023-09-02 14:20:00,1,NA,2,2023-09-02_05-20-00",
        "2023-09-02 14:20:00,2,,2,2023-09-02_05-20-00",
    ]
    snapshot_df = CsvSnapshotStore(folder / "in").find(7, "2023-09-02_06-00-00")
    assert collect_rows(snapshot_df, "time", "rank", "title") == [
        (at("15:00"), 1, "NA"),
        (at("15:00"), 2, None),
    ]
    assert len(snapshot_df.inputFiles()) == 1


def test_extract_writes_one_sorted_file_per_run_and_quarantines_whole_captures(
    pages, folder, outputs, tmp_path
):
    loading.extract_snapshot_files(
        pages, folder / "landing", outputs, file_per_run=True
    )
    (file,) = get_file_mtimes(tmp_path / "landing")
    assert file == tmp_path / "landing/1/input/topics/2023-09-02_05-00-00.csv"
    assert (
        file.read_text()
        == 'time,rank,title\n2023-09-02 14:00:00,2,"say ""hi"""\n2023-09-02 14:00:00,10,"a,b"\n'
    )
    quarantined = collect_rows(
        outputs.quarantine.read(), "capture_id", "reason", "html"
    )
    assert_same_rows(
        quarantined, [(1, "no_page", None), (3, "bad_caption", "<h1>502</h1>")]
    )


def test_parses_custom_page_format_with_legacy_midnight_handling(spark):
    html = make_page_html(at("15:05"), "a").replace("rank-text", "term")
    pages_df = create_df(
        spark, schemas.RANKING_PAGES, [(1, 1, at("15:05"), 1, at("15:06"), html)]
    )
    parsed_df = parse_captures(
        pages_df, PageFormat(title_class="term", fix_midnight=False)
    )
    assert collect_rows(parsed_df, "reason", "entries") == [
        (None, [(at("12:05") + timedelta(days=1), 1, "a")])
    ]


def test_load_files_is_idempotent(spark, history, outputs):
    misnamed_file = (3, 1, "input/topics/latest.csv", at("05:20"), "h\n1,2,3")
    file_rows = [
        make_snapshot_file_row(1, at("05:10"), "b"),
        make_snapshot_file_row(2, at("05:20"), ""),
        misnamed_file,
    ]
    history.append(create_history_df(spark, make_run_rows(at("05:00"), "a")))
    for _ in range(2):
        loading.load_files(
            create_df(spark, schemas.SNAPSHOT_FILES, file_rows), history, outputs
        )
    assert_same_rows(
        history.read(),
        make_run_rows(at("05:00"), "a") + make_run_rows(at("05:10"), "b"),
    )
    assert_same_rows(
        collect_rows(outputs.set_aside.read(), "file_id", "reason"),
        [(2, "no_rows"), (3, "bad_name")],
    )


def test_staging_overwrites_previous_snapshots(spark):
    for file_row in make_snapshot_file_row(
        1, at("05:00"), "ab"
    ), make_snapshot_file_row(2, at("05:10"), "c"):
        loading.stage_snapshots(create_df(spark, schemas.SNAPSHOT_FILES, [file_row]))
    assert collect_rows(spark.table(loading.STAGING_VIEW), "run_ts", "entries") == [
        (at("05:10"), [(at("14:10"), 1, "c")])
    ]


def test_successful_retry_writes_leaderboard_without_second_message(
    pages, history, outputs
):
    workflow.process_pages(pages.where("capture_id = 1"), history, outputs)
    workflow.process_pages(pages.where("capture_id <= 2"), history, outputs)
    assert sorted(collect_rows(outputs.boards.read(), "position", "title")) == [
        (1, 'say "hi"'),
        (2, "a,b"),
    ]
    assert collect_rows(outputs.published(), "text") == [("Failure occurs",)]


def test_workflow_recovers_from_crash_without_duplicates(pages, history, outputs):
    with stopping_at(outputs.outbox, "append"):
        workflow.process_pages(pages, history, outputs)
    for _ in range(2):
        workflow.process_pages(pages, history, outputs)
    path = "output/recent_topics/2023-09-02_05-00-00"
    published = collect_rows(outputs.published(), "key", "source_id", "output_path")
    assert_same_rows(published, [(None, 2, path), (None, 3, None)])
    assert sorted(collect_rows(outputs.boards.find(1, path), "position", "title")) == [
        (1, 'say "hi"'),
        (2, "a,b"),
    ]
    assert (history.read().count(), outputs.quarantine.read().count()) == (2, 2)


def test_resume_loses_no_messages_after_crash_at_any_stage(
    spark, history, outputs, tmp_path
):
    history.append(create_history_df(spark, make_run_rows(at("05:00"), "a")))
    file_rows = [
        make_snapshot_file_row(1, at("05:00"), "x"),
        make_snapshot_file_row(2, at("05:10"), "ba"),
    ]
    files_df = create_df(spark, schemas.SNAPSHOT_FILES, file_rows)
    for crash_point in [
        (history, "append"),
        (outputs.boards, "add"),
        (outputs.outbox, "append"),
    ]:
        with stopping_at(*crash_point):
            workflow.resume_pending_runs(files_df, history, outputs)
    workflow.resume_pending_runs(files_df, history, outputs)
    ((run_ts, text),) = collect_rows(outputs.published(), "run_ts", "text")
    assert (run_ts, text.splitlines()[2:]) == (at("05:10"), [" 1.  a", " 2.  b"])
    assert (history.read().count(), outputs.boards.read().count()) == (3, 2)

    mtimes_before = get_file_mtimes(tmp_path)
    with mock.patch.object(
        HourlyTable, "read", autospec=True, side_effect=HourlyTable.read
    ) as mock_read:
        workflow.resume_pending_runs(files_df, history, outputs)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert mock_read.call_args_list == [mock.call(history, ["2023-09-02_05-00-00"])]


def test_only_changed_legacy_digests_are_published(spark, odd_dir, outputs):
    for _ in range(2):
        comparison_df = publishing.publish_changed_digests(
            read_table(spark, odd_dir, "result_files"), outputs
        )
    records = collect_rows(outputs.outbox.read(), "feed_id", "topic", "value")
    assert_same_rows(
        [record[:1] for record in records],
        collect_rows(comparison_df.where("changed"), "feed_id"),
    )
    assert all(
        topic == "kakao_alarm" and value.decode().startswith("[최근 2시간")
        for _, topic, value in records
    )
    publishing.publish_changed_digests(
        read_table(spark, odd_dir, "result_files"), outputs, skip_unchanged=False
    )
    assert outputs.outbox.read().count() == comparison_df.count() > len(records)


def test_messages_are_partitioned_by_route_and_rejects_keep_raw_bytes(
    spark, odd_dir, folder, tmp_path
):
    routed_df = publishing.route_messages(
        read_table(spark, odd_dir, "message_log"), folder / "routes"
    )
    routes = {path.name for path in (tmp_path / "routes").glob("route=*")}
    assert routes == {"route=alert", "route=digest", "route=legacy", "route=reject"}
    assert (b"\xff",) in collect_rows(
        routed_df.where("reason = 'bad_utf8'"), "msg_value"
    )


def test_upsert_recovers_from_crash_and_leaves_other_partitions_unchanged(
    spark, history, tmp_path
):
    unchanged_rows = make_run_rows(at("04:00"), "a") + make_run_rows(at("05:00"), "bb")
    history.append(
        create_history_df(spark, unchanged_rows, make_run_rows(at("05:10"), "cd"))
    )
    mtimes_before = get_file_mtimes(tmp_path / "history/hour_key=2023-09-02_04-00-00")
    file_rows = [
        make_snapshot_file_row(1, at("05:10"), "x"),
        make_snapshot_file_row(2, at("05:10"), "y", delay=9),
    ]
    files_df = create_df(spark, schemas.SNAPSHOT_FILES, file_rows)
    with stopping_at(SharedPath, "move_to", 3):
        maintenance.replace_recrawled_runs(files_df, history)
    maintenance.replace_recrawled_runs(files_df, history)
    assert_same_rows(
        history.read(), unchanged_rows + make_run_rows(at("05:10"), "y", delay=9)
    )
    assert (
        get_file_mtimes(tmp_path / "history/hour_key=2023-09-02_04-00-00")
        == mtimes_before
    )


def test_compaction_logs_removed_rows_once_and_leaves_one_file(
    spark, history, folder, tmp_path
):
    initial_rows = make_run_rows(at("05:00"), ["a", None])
    reloaded_rows = make_run_rows(at("05:00"), "b", delay=8)
    for rows in (initial_rows, initial_rows, initial_rows, reloaded_rows):
        history.append(create_history_df(spark, rows))
    audit_log = maintenance.removed_rows_log(folder / "removed")
    with stopping_at(SharedPath, "move_to", 2):
        maintenance.compact_history(history, audit_log)
    for _ in range(2):
        maintenance.compact_history(history, audit_log)
    assert_same_rows(history.read(), initial_rows)
    assert_same_rows(
        audit_log.read(), [(*row, 2) for row in initial_rows] + [(*reloaded_rows[0], 1)]
    )
    assert len(list(tmp_path.glob("history/hour_key=*/*.orc"))) == 1


def test_midnight_repair_is_idempotent(spark, odd_dir, folder):
    first_pass_df = maintenance.repair_midnight_times(
        read_table(spark, odd_dir, "topic_history"), folder / "once"
    ).read()
    second_pass_df = maintenance.repair_midnight_times(
        first_pass_df, folder / "twice"
    ).read()
    assert not first_pass_df.where("repaired").isEmpty()
    assert second_pass_df.where("repaired").isEmpty()


def test_migration_fails_on_row_loss_and_leaves_no_table(spark, folder):
    history_df = create_history_df(spark, make_run_rows(at("05:00"), "ab"))
    with mock.patch.object(
        HistoryTable, "read", return_value=history_df.limit(1)
    ), pytest.raises(RuntimeError):
        maintenance.convert_to_local_hours(history_df, folder / "local")
    assert folder.children() == []


def test_totals_resume_from_first_unmerged_day(spark, folder):
    late_rows = make_run_rows(at("04:00"), "ba", delay=24 * 60)
    history_df = create_history_df(
        spark,
        make_run_rows(at("05:00"), "a"),
        late_rows,
        make_run_rows(at("05:00") + timedelta(days=2), "a"),
    )
    with stopping_at(TitleTotals, "merge_day", 2):
        TitleTotals(folder).catch_up(history_df)
    totals = TitleTotals(folder)
    totals.merge_day(BASE_DATE.date(), daily_tallies(history_df))
    totals.catch_up(history_df, before=BASE_DATE.date() + timedelta(days=2))
    expected = [
        (1, "a", 2, 1.5, at("04:00"), at("05:00"), 2),
        (1, "b", 1, 1.0, at("04:00"), at("04:00"), 1),
    ]
    assert_same_rows(totals.read(), expected)


def test_totals_read_each_row_once_for_any_number_of_days(spark, folder):
    history_df = create_history_df(
        spark,
        *(make_run_rows(at("05:00") + timedelta(days=day), "ab") for day in range(4))
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    totals = TitleTotals(folder)
    totals.catch_up(history_df.mapInArrow(count_rows, history_df.schema))
    assert rows_read.value == 8
    assert sorted(collect_rows(totals.read(), "title", "batches")) == [
        ("a", 4),
        ("b", 4),
    ]


@pytest.mark.parametrize(
    "stop", [(SharedPath, "move_to", 2), (SharedPath, "write_text")]
)
def test_expiry_recovers_from_crash_and_merges_late_rows(
    spark, history, folder, tmp_path, stop
):
    retained_rows = make_run_rows(at("16:00"), "z")
    summary = expiry.daily_summary(folder / "summary")
    history.append(
        create_history_df(
            spark,
            make_run_rows(at("14:50"), ["a", None]),
            make_run_rows(at("15:00"), "ba"),
            retained_rows,
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "history/hour_key=2023-09-02_16-00-00")
    with stopping_at(*stop):
        expiry.expire_history(history, summary, "2023-09-02_16-00-00")
    for late_rows in (
        make_run_rows(at("14:00"), "a"),
        make_run_rows(at("15:10"), "a"),
        [],
    ):
        history.append(create_history_df(spark, late_rows))
        expiry.expire_history(history, summary, "2023-09-02_16-00-00")
    today = BASE_DATE.date()
    tomorrow = BASE_DATE.date() + timedelta(days=1)
    expected = [
        (today, "a", 2, 2),
        (today, None, 1, 2),
        (tomorrow, "a", 2, 3),
        (tomorrow, "b", 1, 1),
    ]
    assert_same_rows(
        collect_rows(summary.read(), "local_day", "title", "row_count", "rank_sum"),
        expected,
    )
    assert_same_rows(history.read(), retained_rows)
    assert (
        get_file_mtimes(tmp_path / "history/hour_key=2023-09-02_16-00-00")
        == mtimes_before
    )


def test_expiry_deletes_files_only_from_tables_created_by_current_process(
    spark, folder, tmp_path
):
    for location in folder / "given", folder.unique_child("made"):
        HistoryTable(location).append(
            create_history_df(spark, make_run_rows(at("05:00"), "a"))
        )
        expiry.expire_history(
            HistoryTable(location), expiry.daily_summary(location / "_summary"), "2024"
        )
    assert [
        file.relative_to(tmp_path).parts[:2] for file in tmp_path.rglob("*.orc")
    ] == [("given", "_expired")]


def test_revised_leaderboards_match_full_recompute(spark, folder):
    history_df = create_history_df(
        spark,
        make_run_rows(at("05:00"), "ab", delay=40),
        make_run_rows(at("05:10"), "b"),
        make_run_rows(at("08:00"), "abc"),
        make_run_rows(at("08:00"), "a", delay=50) * 60,
    )
    published = PublishedBoards(folder)
    published.record(history_df)
    assert sorted(
        collect_rows(published.revise(history_df), "run_ts", "position", "change")
    ) == [
        (at("05:10"), 1, "update"),
        (at("05:10"), 2, "insert"),
        (at("08:00"), 1, "update"),
        (at("08:00"), 2, "delete"),
        (at("08:00"), 3, "delete"),
    ]
    assert published.revise(history_df).isEmpty()
    stored_df = published.table.read().drop("hour_key")
    assert_same_rows(
        stored_df,
        collect_rows(boards.boards_for_all_runs(history_df), *stored_df.columns),
    )
