"""Tests for leaderboard rules against hand-computed examples."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, second

from ranktide.functions.times import timestamp_ntz_lit
from ranktide.operators import boards
from ranktide.operators.boards import LEADERBOARD_COLUMNS, LeaderboardRules
from ranktide.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    at,
    create_history_df,
    collect_rows,
    make_run_rows,
)

LISTS = {
    "04:50": "ZYXWVUTSRQ",
    "05:10": "ZABCDEFGHI",
    "05:20": "ABCDEFGHIJ",
    "05:30": "ABDCEFGHIJ",
    "05:40": "ABLCDEFGHK",
    "05:50": "BALDCEFGHK",
    "06:00": "BLACDEFGKM",
    "06:10": "LBADCEFMKN",
}

# C and D tie, and L's mean rank of 2.25 rounds to 2.3. Z falls outside the two-hour window or the 60-row limit.
BOARD_AT_0610 = [
    (1, "B", 100.0, 1.7),
    (2, "A", 100.0, 1.8),
    (3, "C", 100.0, 4.2),
    (4, "D", 100.0, 4.2),
    (5, "E", 100.0, 5.7),
    (6, "F", 100.0, 6.7),
    (7, "G", 83.3, 7.6),
    (8, "L", 66.7, 2.3),
    (9, "H", 66.7, 8.5),
    (10, "K", 66.7, 9.5),
]


@pytest.fixture(scope="module")
def history(spark):
    return create_history_df(
        spark,
        *(make_run_rows(at(time_str), titles) for time_str, titles in LISTS.items())
    )


def collect_board_at(history_df, time_str, **options):
    return sorted(
        collect_rows(
            boards.boards_as_of(history_df, at(time_str), **options),
            *LEADERBOARD_COLUMNS
        )
    )


def test_leaderboard_matches_worked_example(history):
    assert collect_board_at(history, "06:10") == BOARD_AT_0610


def test_backfill_matches_as_of_leaderboard_for_each_run(history):
    backfill_rows = collect_rows(
        boards.boards_for_all_runs(history), "run_ts", *LEADERBOARD_COLUMNS
    )
    assert_same_rows(
        backfill_rows,
        [
            (at(time_str), *row)
            for time_str in LISTS
            for row in collect_board_at(history, time_str)
        ],
    )


def test_backfill_applies_custom_rules_regardless_of_row_order(spark, odd_dir):
    rules = LeaderboardRules(snapshots=2, list_size=4, board_size=3)
    history_df = read_table(spark, odd_dir, "topic_history")
    as_of = history_df.where(second("run_ts") == 31).agg(F.max("run_ts")).first()[0]
    backfill_df = boards.boards_for_all_runs(history_df.repartition(7), rules).where(
        col("run_ts") == timestamp_ntz_lit(as_of)
    )
    backfill_rows = collect_rows(backfill_df, "feed_id", *LEADERBOARD_COLUMNS)
    as_of_df = boards.boards_as_of(history_df, as_of, rules).where(
        col("feed_id").isin({row[0] for row in backfill_rows})
    )
    assert backfill_rows
    assert_same_rows(
        backfill_rows, collect_rows(as_of_df, "feed_id", *LEADERBOARD_COLUMNS)
    )


def test_later_runs_in_same_hour_are_included_only_when_unbounded(history):
    assert collect_board_at(history, "06:00", bounded=False) == BOARD_AT_0610
    assert collect_board_at(history, "06:00")[0] == (1, "A", 100.0, 1.7)


def test_lookback_extends_beyond_one_hour_after_missed_runs(spark):
    sparse_df = create_history_df(
        spark, make_run_rows(at("05:00"), "A"), make_run_rows(at("06:50"), "B")
    )
    assert collect_board_at(sparse_df, "06:50") == [
        (1, "A", 16.7, 1.0),
        (2, "B", 16.7, 1.0),
    ]


def test_duplicates_are_counted_and_null_titles_score_zero(spark):
    duplicated_df = create_history_df(
        spark, make_run_rows(at("05:00"), ["A", None]) * 7
    )
    assert collect_board_at(duplicated_df, "05:00") == [
        (1, "A", 116.7, 1.0),
        (2, None, 0.0, 2.0),
    ]


def test_snapshot_truncated_by_row_limit_keeps_top_ranks(spark):
    history_df = create_history_df(
        spark, make_run_rows(at("05:00"), "ABC"), make_run_rows(at("05:10"), "X" * 58)
    )
    assert [row[1] for row in collect_board_at(history_df, "05:10")] == ["X", "A", "B"]
