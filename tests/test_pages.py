"""Validate page queries against Python's HTML parser and a sequential reference workflow."""

from collections import defaultdict

import pytest

from ranktide.queries import pages, steps, streams
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows

ALERT = ("Failure occurs", None)


@pytest.fixture(scope="module")
def captures(odd_dir):
    rows = sorted(
        read_table_rows(odd_dir, "ranking_pages"),
        key=lambda page: (page["fetched_at"], page["capture_id"]),
    )
    return [brute_force.parse_capture(page) for page in rows]


@pytest.fixture(scope="module")
def runs(captures):
    captures_by_run = defaultdict(list)
    for capture in captures:
        captures_by_run[capture["feed_id"], capture["run_ts"]].append(capture)
    return captures_by_run


@pytest.fixture(scope="module")
def lists(captures):
    lists_by_feed = defaultdict(dict)
    for capture in captures:
        if not capture["reason"]:
            lists_by_feed[capture["feed_id"]].setdefault(
                capture["run_ts"], capture["entries"]
            )
    return lists_by_feed


def test_extract_ranked_list(spark, sample_dir):
    expected = [
        (
            page["capture_id"],
            page["feed_id"],
            *brute_force.extract_page_texts(page["html"]),
        )
        for page in read_table_rows(sample_dir, "ranking_pages")
    ]
    assert_same_rows(pages.extract_ranked_list(spark, sample_dir), expected)


def test_caption_times(spark, odd_dir, captures):
    expected = [
        (
            c["capture_id"],
            c["caption"],
            *(
                brute_force.parse_caption_time(c["caption"], fix_midnight)
                for fix_midnight in (True, False)
            ),
        )
        for c in captures
    ]
    assert_same_rows(pages.caption_times(spark, odd_dir), expected)
    assert_same_rows(
        steps.snapshot_time(spark, odd_dir), [(row[0], row[2]) for row in expected]
    )


def test_caption_steps(spark, odd_dir, captures):
    expected_fields = [
        (c["capture_id"], *brute_force.parse_caption_parts(c["caption"]))
        for c in captures
    ]
    expected_hours = [
        (
            row[0],
            *row[4:6],
            *(
                brute_force.hour_of_day(*row[4:6], fix_midnight)
                for fix_midnight in (True, False)
            ),
        )
        for row in expected_fields
    ]
    assert_same_rows(steps.caption_fields(spark, odd_dir), expected_fields)
    assert_same_rows(steps.meridiem_to_24h(spark, odd_dir), expected_hours)


def test_entry_steps(spark, odd_dir, captures):
    expected_ranks = [
        (c["capture_id"], index, r, brute_force.integer(r))
        for c in captures
        for index, r in enumerate(c["ranks"])
    ]
    expected_pairs = [
        (c["capture_id"], index, *entry)
        for c in captures
        for index, entry in enumerate(c["entries"])
    ]
    assert_same_rows(steps.text_to_int(spark, odd_dir), expected_ranks)
    assert_same_rows(steps.zip_rank_title(spark, odd_dir), expected_pairs)


def test_pages_to_snapshot_files(spark, odd_dir, lists):
    expected = [
        (feed, run_ts, *entry)
        for feed in lists
        for run_ts in lists[feed]
        for entry in lists[feed][run_ts]
    ]
    assert_same_rows(pages.pages_to_snapshot_files(spark, odd_dir), expected)


def test_failed_run_alerts(spark, odd_dir, runs):
    expected = [
        (*run, len(attempts), attempts[-1]["reason"], "recent_topics", *ALERT)
        for run, attempts in runs.items()
        if all(capture["reason"] for capture in attempts)
    ]
    assert {row[3] for row in expected} == {
        "no_page",
        "bad_caption",
        "bad_rank",
        "no_entries",
    }
    assert_same_rows(pages.failed_run_alerts(spark, odd_dir), expected)


def test_pages_to_messages(spark, odd_dir, runs, lists):
    expected = [
        (
            feed,
            run_ts,
            "recent_topics",
            *(
                brute_force.build_message(lists[feed], run_ts)
                if run_ts in lists[feed]
                else ALERT
            ),
        )
        for feed, run_ts in runs
    ]
    assert_same_rows(pages.pages_to_messages(spark, odd_dir), expected)


def test_stream_pages_to_messages(spark, odd_dir, captures):
    loaded_by_feed = defaultdict(dict)
    alerted_runs = set()
    expected = []
    for capture in captures:
        feed, run_ts = run = capture["feed_id"], capture["run_ts"]
        if run_ts in loaded_by_feed[feed]:
            continue
        if not capture["reason"]:
            loaded_by_feed[feed][run_ts] = capture["entries"]
            expected.append(
                (
                    capture["capture_id"],
                    *run,
                    "digest",
                    *brute_force.build_message(loaded_by_feed[feed], run_ts),
                )
            )
        elif capture["attempt"] >= 2 and run not in alerted_runs:
            alerted_runs.add(run)
            expected.append((capture["capture_id"], *run, "alert", *ALERT))
    assert_same_rows(streams.stream_pages_to_messages(spark, odd_dir), expected)
