"""Check query edge cases on small tables against hand-calculated results."""

import json
from datetime import timedelta
from unittest import mock

import pytest

from ranktide import schemas
from ranktide.operators import recency
from ranktide.queries import audits, boards, messages, relations, reports, trends
from tests.support import (
    BASE_DATE,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    make_run_rows,
    make_snapshot_file_row,
)

TODAY = BASE_DATE.date()
TOMORROW = BASE_DATE.date() + timedelta(days=1)
ALERT = ("Failure occurs", None)


@pytest.fixture
def on(spark, tmp_path):
    """Provide a function that writes input tables and returns the query arguments needed to read them.

    Its positional arguments are per-run lists of rows, concatenated into ``topic_history``.
    """

    def write_tables(*runs, **tables):
        for name, rows in (
            tables | {"topic_history": [row for run in runs for row in run]}
        ).items():
            create_df(spark, schemas.INPUT_TABLES[name], rows).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return spark, str(tmp_path)

    return write_tables


def run(time, titles, feed=1, delay=3, ranks=None, **overrides):
    """Build rows with ``make_run_rows``, optionally overriding ``ranks`` or ``page_time``."""
    rows = make_run_rows(at(time), titles, feed, delay)
    ranks = ranks or [row[3] for row in rows]
    return [
        (*row[:2], overrides.get("page_time", row[2]), rank, *row[4:])
        for row, rank in zip(rows, ranks, strict=True)
    ]


def record(offset, time, text, path, partition=0, feed=1):
    """Build a synthetic message log row."""
    value = json.dumps({"text": text, "output_path": path}).encode()
    return "recent_topics", partition, offset, at(time), feed, None, value


def report(
    file_id, time, lines, folder="output/recent_topics", written="09:00", feed=1
):
    return (
        file_id,
        feed,
        f"{folder}/{at(time):%Y-%m-%d_%H-%M-%S}/part.csv",
        at(written),
        "\n".join(["header", *lines]),
    )


def test_snapshot_audit(on):
    invalid_run = run("05:10", ["a", "a", None, "b"], ranks=[1, 11, 2, None]) + run(
        "05:10", "a", delay=9, page_time=None
    )
    expected = [
        (1, at("05:00"), 10, 1, 1, 0, 0, 0, 0, True),
        (1, at("05:10"), 5, 2, 1, 3, 8, 1, 2, False),
    ]
    assert_same_rows(
        audits.snapshot_audit(*on(run("05:00", "abcdefghij"), invalid_run)), expected
    )


def test_off_schedule_run_does_not_fill_scheduled_slot(on):
    landing_files = make_snapshot_file_row(1, at("00:20"), ""), make_snapshot_file_row(
        2, at("00:10"), "a", feed=2
    )
    missed_df = audits.missed_runs(
        *on(
            run("00:03", "a"),
            run("00:10:01", "a"),
            run("00:30", "a"),
            snapshot_files=landing_files,
        )
    )
    expected = [
        (
            1,
            at(time),
            run_id,
            f"input/topics/{run_id}.csv",
            f"output/recent_topics/{run_id}",
        )
        + ("2023-09-02_00-00-00", "2023-09-01_23-00-00", has_landing_file)
        for time, run_id, has_landing_file in [
            ("00:10", "2023-09-02_00-10-00", False),
            ("00:20", "2023-09-02_00-20-00", True),
        ]
    ]
    assert_same_rows(missed_df, expected)


def test_landing_file_gets_first_matching_status(on):
    files = [
        (
            1,
            1,
            "input/topics/2023-02-30_05-00-00.csv",
            at("05:00"),
            "h\r\nx,1,a\r\n\r\n",
        )
    ]
    files += [
        make_snapshot_file_row(2, at("05:00"), ""),
        make_snapshot_file_row(3, at("05:00"), "a"),
    ]
    files += [make_snapshot_file_row(4, at("05:10"), "", delay=0)]
    files += [
        make_snapshot_file_row(6, at("05:10"), "a"),
        make_snapshot_file_row(5, at("05:10"), ["a", ""]),
    ]
    status_df = audits.landing_file_status(*on(run("05:00", "a"), snapshot_files=files))
    assert sorted(
        collect_rows(status_df, "file_id", "row_count", "damaged_rows", "status")
    ) == [
        (1, 1, 1, "bad_name"),
        (2, 0, 0, "no_rows"),
        (3, 1, 0, "already_loaded"),
        (4, 0, 0, "no_rows"),
        (5, 2, 1, "pending"),
        (6, 1, 0, "superseded"),
    ]


@pytest.mark.parametrize("sorted_at_once", [30, 2_000])
def test_sixty_row_limit_can_fall_on_run_boundary_or_mid_run(on, sorted_at_once):
    runs = (
        run("04:00", "a" * 30),
        run("05:50", "a" * 30),
        run("05:55", "a"),
        run("07:00", "a", page_time=None),
    )
    mispartitioned_rows = [(*row[:5], "elsewhere", row[6]) for row in run("11:00", "a")]
    with mock.patch.object(recency, "MAX_SORTED_AT_ONCE", sorted_at_once):
        coverage_df = audits.window_coverage(*on(*runs, mispartitioned_rows))
    assert sorted(collect_rows(coverage_df)) == [
        (1, at("04:00"), 30, 30, 1, 0, False),
        (1, at("05:50"), 60, 60, 2, 6600, False),
        (1, at("05:55"), 61, 60, 3, 6900, True),
        (1, at("07:00"), 1, 1, 0, None, False),
        (1, at("11:00"), 0, 0, 0, None, False),
    ]


def test_clock_offsets_use_lower_median_and_tolerate_exactly_thirty_minutes(on):
    offsets = {"05:00": -1701, "05:10": 100, "05:20": 200, "05:30": 1900}
    runs = (
        run(time, "ab", page_time=at(time) + timedelta(seconds=offset))
        for time, offset in offsets.items()
    )
    null_page_time_run = run("05:00", "a", 2, page_time=None)
    assert collect_rows(audits.clock_offsets(*on(*runs, null_page_time_run))) == [
        (1, 4, -1701, 100, 1900, 1)
    ]


def test_stale_feed_requires_three_identical_lists_regardless_of_gaps(on):
    stale_runs = [
        run(time, ["a", None], page_time=at("14:00")) * 2
        for time in ("05:00", "05:10", "08:00")
    ]
    other_runs = [run(time, [None, "a"]) for time in ("08:10", "08:20")] + [
        run(f"09:{tens}0", "b") for tens in range(3)
    ]
    expected = [
        (1, at("05:00"), at("08:00"), 3, True),
        (1, at("09:00"), at("09:20"), 3, False),
    ]
    assert_same_rows(audits.frozen_sources(*on(*stale_runs, *other_runs)), expected)


def test_consumer_lag_with_rewound_out_of_range_and_missing_commits(on):
    log = [
        record(offset, f"05:{offset}", *ALERT, partition)
        for partition in range(3)
        for offset in (10, 20, 20, 40)
    ]
    commits = [(0, 41, "06:00"), (0, 30, "07:00"), (0, 20, "07:00"), (1, 99, "06:00")]
    commits = [
        (n, "g", "recent_topics", *commit[:2], at(commit[2]))
        for n, commit in enumerate(commits)
    ]
    lag_df = messages.consumer_lag(*on(message_log=log, consumer_commits=commits))
    expected = [
        (0, 20, 41, 2, at("05:20")),
        (1, 99, 41, 0, None),
        (2, None, 41, 3, at("05:10")),
    ]
    assert_same_rows(lag_df, [("g", "recent_topics", *row) for row in expected])


def test_only_a_digest_ends_an_outage(on):
    log = [record(1, "05:00", *ALERT)] * 2 + [
        record(2, "05:05", None, "invalid"),
        record(1, "06:10", *ALERT, 1),
    ]
    log += [
        record(3, "06:20", "digest", "p"),
        record(4, "06:20", *ALERT),
        record(5, "07:00", "digest", "p", feed=None),
    ]
    expected = [
        (1, 1, 2, at("05:00"), at("06:10"), at("06:20")),
        (1, 2, 1, at("06:20"), at("06:20"), None),
    ]
    assert_same_rows(messages.alert_outages(*on(message_log=log)), expected)


def test_board_is_recovered_from_latest_digest_revision(on):
    path = "output/recent_topics/2023-09-02_05-00-00"
    revised_text = "1.  heading\ntime\n 7.  1.  a \n8. one space\n10.  "
    log = [
        record(9, "05:04", "h\nt\n 1.  old", path),
        record(1, "05:05", revised_text, path, 1),
        record(2, "06:00", *ALERT),
    ]
    expected = [(1, at("05:00"), 1, "1.  a "), (1, at("05:00"), 2, None)]
    assert_same_rows(messages.boards_from_messages(*on(message_log=log)), expected)


def test_daily_trends_split_at_local_midnight_and_count_runs_without_titles(on):
    runs = (
        run("14:20", [None]),
        run("14:30", "aba"),
        run("14:40", "ca", ranks=[None, 4]),
        run("14:59:59", [None]),
    )
    assert sorted(collect_rows(trends.daily_trends(*on(*runs, run("15:00", "a"))))) == [
        (1, TODAY, 1, "a", 2, 50.0, 2.5),
        (1, TODAY, 2, "b", 1, 25.0, 2.0),
        (1, TODAY, 3, "c", 1, 25.0, None),
        (1, TOMORROW, 1, "a", 1, 100.0, 1.0),
    ]


def test_cross_feed_trends(on):
    runs = (
        run("05:00", "ab") * 2,
        run("05:10", "ba"),
        run("05:00", "b", 2),
        run("05:59", [None], 3),
    )
    expected = [
        (at("05:00"), 1, "b", 3, 2, 75.0, 4 / 3),
        (at("05:00"), 2, "a", 2, 1, 50.0, 1.5),
    ]
    assert_same_rows(trends.cross_feed_trends(*on(*runs)), expected)


def test_unregistered_feed_and_null_category_default_to_unknown(on):
    feeds = [(1, "https://example.com", "north", None)]
    segments_df = trends.segment_trends(
        *on(run("05:00", "a"), run("05:00", "a", 2, ranks=[4]), feeds=feeds)
    )
    assert sorted(
        collect_rows(
            segments_df,
            "level",
            "area",
            "category",
            "listings",
            "feed_count",
            "avg_rank",
        )
    ) == [
        ("all", "*", "*", 2, 2, 2.5),
        ("area", "north", "*", 1, 1, 1.0),
        ("area", "unknown", "*", 1, 1, 4.0),
        ("both", "north", "unknown", 1, 1, 1.0),
        ("both", "unknown", "unknown", 1, 1, 4.0),
        ("category", "*", "unknown", 2, 2, 2.5),
    ]


def test_rising_titles_rank_new_title_first_on_tie_and_skip_hour_after_gap(on):
    runs = (
        run("05:00", "ac"),
        run("06:00", "abc") * 2,
        run("06:10", "a"),
        run("07:00", [None]),
        run("08:00", "z"),
    )
    expected = [(at("06:00"), 1, "b", 1, 0, 1), (at("06:00"), 2, "a", 2, 1, 1)]
    assert_same_rows(trends.rising_titles(*on(*runs)), expected)


def test_decay_has_one_hour_half_life_and_reference_time_ignores_invalid_ranks(on):
    runs = (
        run("04:00", "aa"),
        run("04:30", "b"),
        run("05:00", "a", ranks=[10]),
        run("09:00", "c", ranks=[11]),
    )
    expected = [(1, at("05:00"), 1, "b", 10 * 0.5**0.5), (1, at("05:00"), 2, "a", 6.0)]
    assert_same_rows(trends.decayed_trends(*on(*runs)), expected)


def test_movements_and_turnover_compare_with_previous_ranked_run(on):
    query_args = on(
        run("05:00", "abcd"),
        run("06:00", "x", ranks=[None]),
        run("15:00", "bace"),
        run("15:10", "bace") * 2,
    )
    movements_df = trends.rank_movements(*query_args).where("minute(run_ts) = 0")
    assert sorted(
        collect_rows(
            movements_df,
            "title",
            "previous_run_ts",
            "rank_num",
            "previous_rank",
            "movement",
        )
    ) == [
        ("a", at("05:00"), 2, 1, "down"),
        ("b", at("05:00"), 1, 2, "up"),
        ("c", at("05:00"), 3, 3, "same"),
        ("d", at("05:00"), None, 4, "out"),
        ("e", at("05:00"), 4, None, "new"),
    ]
    assert_same_rows(
        trends.list_turnover(*query_args), [(1, TOMORROW, 2, 1, 1, 1, 2 / 7)]
    )


def test_gap_of_exactly_twenty_minutes_does_not_split_session(on):
    ranks = {"05:40": 3, "06:00": 2, "06:20": 2, "06:40:01": None}
    sessions_df = trends.title_stays(
        *on(*(run(time, "a", ranks=[rank]) for time, rank in ranks.items()))
    )
    single_run_session = (1, "a", at("06:40:01"), at("06:40:01"), 1, None, None)
    assert_same_rows(
        sessions_df,
        [(1, "a", at("05:40"), at("06:20"), 3, 2, at("06:00")), single_run_session],
    )


def test_peak_hour_tie_resolves_to_earliest_hour(on):
    single_feed_runs = [run(time, "a") for time in ("04:00", "04:10", "04:20")]
    multi_feed_runs = [
        run(time, "aa", feed, ranks=[8, 9])
        for time in ("05:50", "06:00")
        for feed in (2, 3)
    ]
    expected = [("a", at("04:00"), at("06:00"), 7, 3, 3, 5.0, at("05:00"), 2)]
    assert (
        collect_rows(trends.title_lifecycle(*on(*single_feed_runs, *multi_feed_runs)))
        == expected
    )


def test_tied_feeds_both_lead_but_neither_counts_as_origin(on):
    query_args = on(run("05:00", "abx"), run("05:00", "a", 2), run("05:10", "b", 2))
    assert sorted(collect_rows(relations.feed_lead_lag(*query_args))) == [
        (1, 2, 2, 0, 0.0),
        (2, 2, 1, 0, 300.0),
    ]
    # Feed 2 transfers all of its score and feed 1 transfers half, so each iteration
    # updates feed 2's score x to 0.075 + 0.425 * (1 - x).
    fixed_point = 0.5 / 1.425
    follower_score = fixed_point + (0.5 - fixed_point) * 0.425**20
    assert_same_rows(
        relations.feed_influence(*query_args),
        [(1, 1, 1 - follower_score), (2, 0, follower_score)],
    )


def test_title_strength_excludes_tied_ranks_from_comparisons(on):
    winner = loser = 1.0
    for _ in range(20):
        winner, loser = (
            wins / (2 / (strength + 1) + 2 / (winner + loser))
            for wins, strength in [(3, winner), (1, loser)]
        )
    strengths_df = relations.title_strength(
        *on(run("05:00", "aba"), run("05:10", "ab"), run("05:20", "ac", ranks=[1, 1]))
    )
    assert_same_rows(strengths_df, [("a", 2, 2, winner), ("b", 2, 0, loser)])


def test_two_hour_trends_use_latest_partitions_per_feed_even_if_not_adjacent(on):
    runs = (
        run("01:00", "old"),
        run("03:00", ["a", None]),
        run("07:00", "ba"),
        run("01:00", "r", 2, ranks=[None]),
    )
    expected = [
        (1, "a", 2, 1.5),
        (1, "b", 1, 1.0),
        (1, None, 0, 2.0),
        (2, "r", 1, None),
    ]
    assert_same_rows(boards.two_hour_trends(*on(*runs)), expected)


def test_rerun_reads_full_current_and_previous_hour(on):
    rerun_df = boards.recent_trends_rerun(
        *on(run("04:00", "a"), run("04:50", "aaa", ranks=[2, 3, 3]), run("06:00", "b"))
    )
    assert sorted(collect_rows(rerun_df)) == [
        (1, at("04:00"), 1, "a", 66.7, 2.3),
        (1, at("06:00"), 1, "b", 16.7, 1.0),
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(on):
    windows_df = boards.sliding_trends(
        *on(run("05:00", "a"), run("05:59:59", "a", ranks=[2]))
    )
    scores = {
        f"{end:%H:%M}": metrics
        for end, *metrics in collect_rows(
            windows_df, "window_end", "count_title", "avg_rank"
        )
    }
    expected = {f"05:{tens}0": [1, 1.0] for tens in range(1, 6)} | {
        f"06:{tens}0": [1, 2.0] for tens in range(1, 6)
    }
    assert scores == expected | {"06:00": [2, 1.5]}


def test_stored_reports(on):
    files = [
        report(1, "05:00", ["NA,116.7,2.5"]),
        report(2, "05:10", ["NA,50,1"]),
        report(3, "05:40", []),
    ]
    files += [
        report(5, "05:20", ['"a,""b",x'], written="08:00"),
        report(4, "05:20", ["written later,1,1"]),
    ]
    files += [
        report(6, "05:00", [",007,3"], "result/popular_topic"),
        report(7, "05:00", [], feed=2),
    ]
    query_args = on(result_files=files)
    assert collect_rows(reports.nth_latest_run(*query_args)) == [
        (1, at("05:20"), 1, 'a,"b', None, None)
    ]
    expected_changes = [
        (1, at("05:00"), None),
        (1, at("05:20"), at("05:10")),
        (1, at("05:40"), at("05:20")),
    ]
    expected_changes += [(2, at("05:00"), None)]
    assert_same_rows(
        collect_rows(
            reports.digest_changed(*query_args), "feed_id", "run_ts", "previous_run_ts"
        ),
        expected_changes,
    )
    assert sorted(collect_rows(reports.result_history_scan(*query_args))) == [
        (1, "current", at("05:00"), 1, "NA", 116.7, None, 2.5),
        (1, "current", at("05:10"), 1, "NA", 50.0, None, 1.0),
        (1, "current", at("05:20"), 1, 'a,"b', None, None, None),
        (1, "legacy", at("05:00"), 1, None, None, 7, 3.0),
    ]
