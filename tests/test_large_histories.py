"""Test that full-history jobs minimize shuffles and return the same rows regardless of partitioning."""

import gzip
import io
import random
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from ranktide import schemas
from ranktide.analytics import audits, movements, stories, strength
from ranktide.functions.times import HOUR, timestamp_ntz_lit
from ranktide.learning import anomalies, examples, suggestions
from ranktide.operators import boards, listings, shares, skew
from ranktide.plans import maintenance, publishing, reporting, workflow
from ranktide.sources.history import HistoryTable
from ranktide.sources.outputs import Outputs
from ranktide.streaming.monitors import CurrentListsJob
from ranktide.streaming.windows import ClosedWindowsJob, SlidingBoardsJob
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_history_df,
    minutes,
    collect_rows,
    make_run_rows,
    make_snapshot_file_row,
)


def make_overnight_runs() -> list[list[tuple]]:
    """Generate runs for three feeds from 22:00 to 01:50. The third feed has the longest lists."""
    rng = random.Random(5)
    run_times = [at("22:00") + minutes(10 * step) for step in range(24)]
    return [
        make_run_rows(run_ts, rng.sample("abcdefgh", 2 + feed), feed=feed)
        for run_ts in run_times
        for feed in (1, 2, 3)
    ]


@pytest.fixture
def night(spark):
    return create_history_df(spark, *make_overnight_runs())


def patch_daily_row_limit():
    return mock.patch.object(shares, "MAX_ROWS_PER_DAY", 50)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(df) -> int:
    return get_query_plan(df).count("Exchange hashpartitioning")


@contextmanager
def written_plans():
    """Capture the query plan of each DataFrame written inside the ``with`` block."""
    plans = []

    def with_plan_capture(method):
        def write(writer, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            return method(writer, *args, **kwargs)

        return write

    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "save")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield plans


def test_task_count_scales_with_row_count(spark):
    assert [
        shares.estimate_task_count(spark, n * shares.ROWS_PER_TASK)
        for n in (0, 1, 5, 1000)
    ] == [2, 4, 8, 1000]


def test_suggestions_do_not_auto_broadcast_title_tables(spark, night):
    feeds_df = create_df(
        spark,
        schemas.FEEDS,
        [(feed, "https://example.com", None, "news") for feed in (1, 2, 3)],
    )
    with written_plans() as plans:
        suggestions.suggest_incoming_titles(night, feeds_df)
    assert plans and not re.search(r"BroadcastHashJoin \[[^\]]*title#", "".join(plans))


def test_strengths_are_exact_across_chunks_without_per_iteration_joins(night):
    comparisons = [
        (winner[4], loser[4])
        for run in make_overnight_runs()
        for winner, loser in combinations(run, 2)
    ]
    wins, expected = Counter(winner for winner, _ in comparisons), dict.fromkeys(
        "abcdefgh", 1.0
    )
    for _ in range(3):
        terms = {
            t: sum(
                1 / (expected[a] + expected[b]) for a, b in comparisons if t in (a, b)
            )
            for t in expected
        }
        expected = {
            title: (wins[title] + 1) / (2 / (previous + 1) + terms[title])
            for title, previous in expected.items()
        }
    with written_plans() as plans, mock.patch.object(strength, "_SHELF_BITS", 1):
        strengths_df = strength.estimate_title_strength(night, iterations=3)
    assert_same_rows(collect_rows(strengths_df, "title", "strength"), expected.items())
    assert not any("Join" in plan for plan in plans[-4:-1])


def test_closed_windows_job_keeps_only_open_window_state_and_writes_each_board_once(
    spark, folder, tmp_path
):
    job = ClosedWindowsJob(folder / "job")

    def process_runs(*runs):
        create_history_df(spark, *runs).write.parquet(
            str(folder / "inbox"), mode="append"
        )
        query = job.start(
            spark.readStream.schema(schemas.HISTORY).parquet(str(folder / "inbox"))
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]

    process_runs(
        make_run_rows(at("01:00"), "a"),
        make_run_rows(at("05:00"), "b"),
        make_run_rows(at("05:50"), "c"),
    )
    assert min(collect_rows(job.state.read(), "window_end")) == (at("05:30"),)
    for commit in tmp_path.glob("job/checkpoint/commits/*0*"):
        commit.unlink()
    process_runs(
        make_run_rows(at("05:00"), ["out of order"]), make_run_rows(at("06:00"), "d")
    )
    expected = [(at("01:10") + minutes(10 * step), "a") for step in range(6)]
    expected += [
        (at("05:10"), "b"),
        (at("05:20"), "b"),
        (at("05:30"), "b"),
        (at("05:30"), "out of order"),
    ]
    assert_same_rows(collect_rows(job.boards.read(), "window_end", "title"), expected)


def test_boards_shuffle_each_input_once_and_look_back_across_midnight(spark, night):
    as_of = at("23:50") + minutes(20)
    runs_df = create_df(
        spark,
        "feed_id bigint, run_ts timestamp_ntz",
        [(feed, as_of) for feed in (1, 2, 3)],
    )
    ranked_df = boards.boards_for_runs(night, runs_df)
    expected_df = boards.boards_as_of(night, as_of)
    assert count_shuffles(boards.collect_boards_per_run(ranked_df)) == 2
    assert_same_rows(
        collect_rows(ranked_df, *expected_df.columns), collect_rows(expected_df)
    )


def test_anti_join_is_exact_when_prefilter_exceeds_capacity(spark):
    excluded_keys_df = spark.range(0, 300, 3).select(col("id").cast("int"))
    with mock.patch.object(skew, "MAX_BROADCAST_KEYS", 2):
        assert_same_rows(
            skew.anti_join(spark.range(300), excluded_keys_df),
            [(n,) for n in range(300) if n % 3],
        )


def test_sliding_boards_finalize_without_shuffle_and_handle_skewed_feeds(folder, night):
    single_batch_job = SlidingBoardsJob(folder / "whole")
    split_job = SlidingBoardsJob(folder / "split")
    with written_plans() as plans:
        single_batch_job.process(night, 0)
    *_, finalize_plan, _ = plans
    assert "settle#" in finalize_plan and "Exchange" not in finalize_plan
    in_first_batch = col("run_ts") < timestamp_ntz_lit(at("23:55"))
    with patch_daily_row_limit():
        split_job.process(night.where(in_first_batch), 0)
    split_job.process(night.where(~in_first_batch), 1)
    assert_same_rows(split_job.boards(), collect_rows(single_batch_job.boards()))


def test_restart_prunes_unrelated_feeds_when_pending_runs_exceed_broadcast_limit(
    spark, folder
):
    table = HistoryTable(folder)
    table.append(
        create_history_df(
            spark, *(make_run_rows(at("05:00"), "a", feed=feed) for feed in range(100))
        )
    )
    runs_df = create_df(
        spark,
        "feed_id bigint, run_ts timestamp_ntz",
        [(feed, at("05:10")) for feed in range(5)],
    )
    with mock.patch.object(skew, "MAX_BROADCAST_KEYS", 4):
        visible_feeds = {
            feed
            for (feed,) in collect_rows(
                workflow.get_visible_history(runs_df, table), "feed_id"
            )
        }
    assert visible_feeds >= set(range(5)) and len(visible_feeds) < 10


def test_written_reports_are_repartitioned_before_aggregation(folder, night):
    reporting.backfill_boards(night, folder / "reports")
    outputs = Outputs(folder / "out")
    with written_plans() as plans:
        publishing.publish_written_reports(folder / "reports", outputs)
    assert "collect_list" not in plans[-1].rpartition("Exchange")[2]
    assert outputs.published().count() == len(make_overnight_runs())


def test_audit_avoids_row_expansion_and_handles_skewed_feeds(spark):
    history_df = create_history_df(
        spark,
        *make_overnight_runs(),
        make_run_rows(at("22:00"), ["a", "a", None], feed=3, delay=9)
    )
    audit_df = audits.audit_snapshots(history_df)
    assert "Expand" not in get_query_plan(audit_df) and count_shuffles(audit_df) == 1
    with patch_daily_row_limit():
        assert_same_rows(audits.audit_snapshots(history_df), collect_rows(audit_df))


def test_turnover_partitions_by_day_and_handles_skewed_feeds(night):
    turnover_df = movements.compute_list_turnover(night)
    assert re.search(
        r"hashpartitioning\(feed_id#\w+, day#\w+, \d+\), REPARTITION_BY_NUM",
        get_query_plan(turnover_df),
    )
    with patch_daily_row_limit():
        assert_same_rows(
            movements.compute_list_turnover(night), collect_rows(turnover_df)
        )


def test_movements_partition_by_day_and_look_back_across_days_without_runs(spark):
    first_ts = at("23:40")
    second_ts = at("23:50")
    third_ts = at("05:00") + 72 * HOUR
    history_df = create_history_df(
        spark,
        make_run_rows(first_ts, "ab"),
        make_run_rows(second_ts, "bab"),
        make_run_rows(third_ts, "bc"),
    )
    movements_df = movements.compute_rank_movements(history_df)
    assert re.search(
        r"hashpartitioning\(feed_id#\w+, day#\w+, \d+\), REPARTITION_BY_NUM",
        get_query_plan(movements_df),
    )
    expected = [(second_ts, "a", "down"), (second_ts, "b", "up")]
    expected += [
        (third_ts, "a", "out"),
        (third_ts, "b", "same"),
        (third_ts, "c", "new"),
    ]
    assert_same_rows(
        collect_rows(movements_df, "run_ts", "title", "movement"), expected
    )


def test_examples_use_two_shuffles_and_handle_skewed_feeds(night):
    cutoff = at("23:00") + 3 * HOUR
    train_df, _ = examples.split_examples(night, cutoff, minutes(30))
    assert count_shuffles(train_df) == 2
    with patch_daily_row_limit():
        assert_same_rows(
            examples.split_examples(night, cutoff, minutes(30))[0],
            collect_rows(train_df),
        )


def test_examples_compute_reach_and_labels_without_joins(spark):
    initial_runs = [make_run_rows(at("03:40"), "a", feed=feed) for feed in (1, 2, 3)]
    history_df = create_history_df(
        spark,
        *initial_runs,
        make_run_rows(at("04:10"), "a"),
        make_run_rows(at("04:40"), "b")
    )
    _, scoring_df = examples.split_examples(history_df, at("03:00"), HOUR)
    assert "Join" not in get_query_plan(scoring_df)
    actual = collect_rows(
        scoring_df.where("feed_id = 1 AND title = 'a'"),
        "run_ts",
        "reach",
        "growth",
        "observed",
        "later_rank",
    )
    assert_same_rows(
        actual,
        [(at("03:40"), 2.0, 2.0, True, None), (at("04:10"), 1.0, -1.0, None, None)],
    )


def test_sessionization_uses_one_shuffle_and_handles_skewed_feeds(night):
    sessions_df = movements.sessionize_titles(night)
    assert (
        count_shuffles(sessions_df) == 1
        and "Aggregate" not in get_query_plan(sessions_df).rpartition("Exchange")[2]
    )
    with patch_daily_row_limit():
        assert_same_rows(movements.sessionize_titles(night), collect_rows(sessions_df))


def test_story_groups_count_runs_across_days_without_round_robin_shuffle(spark):
    runs = [
        make_run_rows(at("23:30") + minutes(10 * step), "abc" if step else "ab")
        for step in range(6)
    ]
    with written_plans() as plans:
        groups_df = stories.story_groups(create_history_df(spark, *runs))
    assert "RoundRobin" not in "".join(plans)
    assert_same_rows(groups_df, [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)])


def test_low_cooccurrence_pairs_are_filtered_before_title_join(spark):
    title_lists = ["ab"] * 6 + ["ac"] * 5 + ["c"]
    runs = [
        make_run_rows(at("23:30") + minutes(10 * step), titles)
        for step, titles in enumerate(title_lists)
    ]
    with written_plans() as plans:
        related_df = stories.related_titles(create_history_df(spark, *runs))
    assert re.search(r"Filter .*\(runs#\w+ >= 6\)", plans[-1])
    assert_same_rows(related_df, [("a", 1, "b", 6, 6 / 11), ("b", 1, "a", 6, 6 / 11)])


def test_title_reach_counts_distinct_feeds_from_sessions(spark):
    runs = [
        make_run_rows(at("04:00") + minutes(10 * step), "za" if step == 6 else "z")
        for step in range(12)
    ]
    runs += [
        make_run_rows(at(time_of_day), "a", feed=2)
        for time_of_day in ("05:00", "05:25", "05:45", "06:05")
    ]
    with written_plans() as plans, mock.patch.object(anomalies, "_ABRUPT_SHARE", 2):
        anomalies_df = anomalies.detect_anomalous_trends(
            create_history_df(spark, *runs), max_rarity=2
        )
    assert not re.search(r"(LocalTableScan|ExistingRDD) ?\[[^\]]*title#", plans[-1])
    assert_same_rows(
        collect_rows(anomalies_df, "feed_id", "kind", "other_feeds"),
        [(1, "pushed", 1), (1, "removed", 1)],
    )


def test_older_loads_are_prefiltered_before_current_lists_join(folder, night):
    job = CurrentListsJob(folder)
    with written_plans() as plans, mock.patch.object(skew, "MAX_BROADCAST_KEYS", 1):
        job.process(night, 0)
    assert re.search(r"BroadcastHashJoin .*_word#.*LeftSemi", plans[-1])
    expected = [
        (run[0][0], [row[4] for row in run]) for run in make_overnight_runs()[-3:]
    ]
    assert_same_rows(collect_rows(job.lists.read(), "feed_id", "titles"), expected)


def test_runs_not_recrawled_bypass_join(spark, folder):
    table = HistoryTable(folder)
    table.append(
        create_history_df(
            spark, *(make_run_rows(at("05:00"), "aa", feed=feed) for feed in (1, 2))
        )
    )
    files_df = create_df(
        spark, schemas.SNAPSHOT_FILES, [make_snapshot_file_row(1, at("05:00"), "b")]
    )
    with written_plans() as plans:
        maintenance.replace_recrawled_runs(files_df, table)
    assert re.search(r"BroadcastHashJoin .*_word#.*LeftAnti", plans[-1])
    assert_same_rows(
        collect_rows(table.read(), "feed_id", "title"), [(1, "b"), (2, "a"), (2, "a")]
    )


def test_backfill_is_gzipped_unless_compression_is_disabled(spark, folder, tmp_path):
    history_df = create_history_df(spark, make_run_rows(at("05:00"), "ab"))
    reporting.backfill_boards(history_df, folder / "packed")
    reporting.backfill_boards(history_df, folder / "plain", compress=False)
    (gzip_file,), (csv_file,) = tmp_path.glob("packed/*/*.csv.gz"), tmp_path.glob(
        "plain/*/*.csv"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == csv_file.read_bytes()


def test_training_examples_are_shuffled_by_hour_with_hashed_titles(spark):
    initial_runs = [make_run_rows(at("03:50"), "a", feed=feed) for feed in range(1, 70)]
    later_runs = [
        make_run_rows(at("04:20"), "bcdefghijklma"),
        make_run_rows(at("04:25"), "a"),
        make_run_rows(at("04:50"), "b"),
    ]
    train_df, _ = examples.split_examples(
        create_history_df(spark, *initial_runs, *later_runs), at("06:00"), minutes(30)
    )
    assert (
        dict(train_df.dtypes)["title"] == "bigint"
        and "posexplode" not in get_query_plan(train_df).partition("Exchange")[2]
    )
    expected = [
        (at("03:50"), 1, 5.0, 2.0, None, 11),
        (at("04:20"), 11, 1.0, -2.0, 1, None),
    ]
    expected += [
        (at("04:20"), min(rank, 11), 1.0, 1.0, None, 1 if rank == 1 else None)
        for rank in range(1, 13)
    ]
    assert_same_rows(
        collect_rows(
            train_df, "run_ts", "rank_num", "reach", "growth", "lag_1", "later_rank"
        ),
        expected,
    )


def test_hash_title_resolves_collisions(spark):
    titles_df = create_df(spark, "title string", [("a",), ("b",), (None,)])
    original_hash = xxhash64
    with mock.patch.object(
        F,
        "xxhash64",
        lambda seed, text: when(seed > 0, original_hash(seed, text)).otherwise(7),
    ):
        hashes = dict(
            collect_rows(titles_df.select("title", listings.hash_title(titles_df)))
        )
    assert hashes[None] is None and len(set(hashes.values())) == 3
