"""Check the results and query plans of the operators that handle skewed keys and long lists."""

import math
import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations, pairwise
from statistics import median_low
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    input_file_name,
    lit,
    sequence,
    struct,
    when,
)

from ranktide.analytics import stories, strength
from ranktide.operators import (
    boards,
    captures,
    graphs,
    messages,
    pairs,
    recency,
    skew,
    windows,
)
from ranktide.operators.sets import similar_sets
from ranktide.queries import boards_sql, relations_sql
from ranktide.queries.catalog import all_queries
from ranktide.sources.history import HistoryTable
from ranktide.sources.hourly_table import hours_of
from ranktide.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    create_history_df,
    minutes,
    collect_rows,
    make_run_rows,
)


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_boards_as_of_prunes_to_two_partitions_and_limits_before_single_shuffle(
    spark, folder, capsys
):
    table = HistoryTable(folder)
    table.append(
        create_history_df(
            spark, *(make_run_rows(at(f"0{hour}:00"), "a") for hour in range(4))
        )
    )
    board_df = boards.boards_as_of(table.read(), at("02:10"))
    after_shuffle, before_shuffle = get_query_plan(board_df, capsys).split("Exchange")
    assert "60, Final" in after_shuffle and "60, Partial" in before_shuffle
    formatted_plan = get_query_plan(board_df, capsys, "formatted")
    assert (
        "IN (2023-09-02_01-00-00,2023-09-02_02-00-00)]"
        in formatted_plan.split("PartitionFilters")[1].splitlines()[0]
    )
    assert "loaded_at" not in formatted_plan


def test_two_hour_totals_prune_partitions_and_aggregate_before_shuffle(
    spark, folder, capsys
):
    table = HistoryTable(folder)
    retired_feed_rows = make_run_rows(at("00:00"), "r", feed=2)
    table.append(
        create_history_df(
            spark,
            retired_feed_rows,
            *(make_run_rows(at(f"0{hour}:00"), "a") for hour in (0, 1, 2, 4)),
        )
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        totals_df = boards.aggregate_latest_partitions(table.read())
        plan_lines = get_query_plan(totals_df, capsys).splitlines()
        formatted_plan = get_query_plan(totals_df, capsys, "formatted")
        assert sorted(collect_rows(totals_df)) == [(1, "a", 2, 1.0), (2, "r", 1, 1.0)]
    plan_nodes = [
        node
        for line in plan_lines
        for node in ("Exchange", "Aggregate", "FileScan")
        if node in line
    ]
    assert "Exchange" in plan_nodes and ("Exchange", "FileScan") not in pairwise(
        plan_nodes
    )
    partition_filters = [
        scan.splitlines()[0] for scan in formatted_plan.split("PartitionFilters")[1:]
    ]
    assert partition_filters and all(
        "(2023-09-02_00-00-00,2023-09-02_02-00-00,2023-09-02_04-00-00)" in f
        for f in partition_filters
    )


def test_pages_and_messages_are_parsed_once_without_python_udfs(spark, odd_dir, capsys):
    pages_plan = get_query_plan(
        captures.parse_captures(read_table(spark, odd_dir, "ranking_pages")), capsys
    )
    messages_plan = get_query_plan(
        messages.recover_boards(read_table(spark, odd_dir, "message_log")), capsys
    )
    assert (pages_plan.count("script|style"), messages_plan.count("from_json")) == (
        1,
        1,
    )
    assert "Python" not in pages_plan + messages_plan and "Exchange" not in pages_plan


def test_join_summary_uses_skew_join_between_aggregations_on_join_key(spark, capsys):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    )
    skew_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive_advisoryPartitionSizeInBytes": "20k",
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "20k",
        "adaptive_skewJoin_skewedPartitionFactor": "1.5",
    }
    with settings(spark, **skew_conf):
        result_df = (
            skew.join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key", "id")
            .max("count")
        )
        assert len(result_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(result_df, capsys)


def test_large_partition_is_split_across_files_without_splitting_runs(spark, folder):
    entry = struct(
        col("run_ts").alias("page_time"),
        lit(1).alias("rank_num"),
        F.hex("id").alias("title"),
    )
    snapshots_df = (
        spark.range(0, 4000, 1, 8)
        .selectExpr(
            "id",
            "id AS feed_id",
            "TIMESTAMP_NTZ'2023-09-02' AS run_ts",
            "'2023-09-02_00-00-00' AS hour_key",
        )
        .withColumns({"loaded_at": col("run_ts"), "entries": array_repeat(entry, 10)})
    )
    with settings(
        spark,
        adaptive_advisoryPartitionSizeInBytes="10k",
        files_maxRecordsPerFile="4999",
    ):
        HistoryTable(folder).load(snapshots_df)
    feed_files = (
        HistoryTable(folder)
        .read()
        .select("feed_id", input_file_name().alias("file"))
        .distinct()
        .collect()
    )
    assert len(feed_files) == 4000 and len({row["file"] for row in feed_files}) > 1


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregate_matches_window_partitioned_by_key(spark, backwards):
    rng = random.Random(1)
    rows = [
        (rng.randrange(3), at("00:00") + minutes(7 * n), rng.choice([None, 1, 5]))
        for n in range(200)
    ]
    df = create_df(spark, "key int, time timestamp_ntz, value int", rows)
    key_window = Window.partitionBy("key").orderBy(
        desc("time") if backwards else "time"
    )
    expected_df = df.withColumn(
        "total",
        F.sum("value").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    result_df = skew.with_running_aggregate(
        df,
        "total",
        F.sum,
        col("value"),
        keys=["key"],
        order=["time"],
        backwards=backwards,
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_prefilter_is_skipped_above_broadcast_key_limit(spark):
    assert skew.prefilter_by_keys(spark.range(9), spark.range(3)).count() == 3
    with mock.patch.object(skew, "MAX_BROADCAST_KEYS", 2):
        assert skew.prefilter_by_keys(spark.range(9), spark.range(3)).count() == 9


def test_sliding_rankings_match_sql_when_large_windows_are_split(spark, odd_dir):
    ranked_df = windows.sliding_rankings(
        read_table(spark, odd_dir, "topic_history"), max_rows_per_hour=150
    )
    assert_matches_sql(ranked_df, odd_dir, boards_sql.SLIDING_TRENDS)


@pytest.mark.parametrize("limit", [0, 100])
@pytest.mark.parametrize("name", ["recent_trends_all_runs", "revise_late_boards"])
def test_results_are_independent_of_staged_merge_threshold(spark, odd_dir, name, limit):
    with mock.patch.object(recency, "MAX_SORTED_AT_ONCE", limit):
        assert_matches_sql(
            all_queries()[name](spark, odd_dir),
            odd_dir,
            getattr(boards_sql, name.upper()),
        )


@pytest.mark.parametrize("analysis", [stories.related_titles, stories.story_groups])
def test_results_are_independent_of_long_list_threshold(spark, odd_dir, analysis):
    result_df = analysis(read_table(spark, odd_dir, "topic_history"), max_short_list=9)
    assert_matches_sql(
        result_df, odd_dir, getattr(relations_sql, analysis.__name__.upper())
    )


def test_repeated_long_list_avoids_pair_explosion(spark):
    runs_df = create_history_df(
        spark,
        *(make_run_rows(at("05:00") + minutes(10 * step), "a") for step in range(8)),
    )
    history_df = runs_df.withColumn(
        "title", explode(sequence(lit(10_000), lit(49_999)).cast("array<string>"))
    )
    assert collect_rows(
        stories.story_groups(history_df).groupBy("story", "story_size").count()
    ) == [("10000", 40_000, 40_000)]
    related_df = stories.related_titles(history_df).where("title IN ('10002', '49999')")
    expected = [("10002", f"1000{n}") for n in (0, 1, 3, 4, 5)] + [
        ("49999", f"1000{n}") for n in range(5)
    ]
    assert_same_rows(collect_rows(related_df, "title", "related_title"), expected)


def test_lower_median_is_exact_across_buckets(spark):
    rng = random.Random(2)
    values = {
        key: [rng.randrange(-9, 9) * 1500 for _ in range(key)] for key in range(1, 30)
    }
    histogram = [
        (key, value, weight)
        for key in values
        for value, weight in Counter(values[key]).items()
    ]
    medians_df = skew.lower_median(
        create_df(spark, "key int, value bigint, n bigint", histogram),
        ["key"],
        "value",
        "n",
    )
    assert_same_rows(medians_df, [(key, median_low(values[key])) for key in values])


def test_tiling_counts_each_pair_once(spark):
    rng = random.Random(3)
    lists = [sorted(rng.sample(range(30), size)) for size in (1, 2, 3, 7, 20, 30)] * 2
    rows = [
        (feed, at("05:00"), member)
        for feed, members in enumerate(lists)
        for member in members
    ]
    pairs_df = pairs.long_list_pairs(
        create_df(spark, "feed_id int, run_ts timestamp_ntz, id bigint", rows),
        tile_size=2,
    )
    pair_counts_df = pairs_df.groupBy("a", "b").agg(F.sum("runs"))
    expected = Counter(pair for members in lists for pair in combinations(members, 2))
    assert_same_rows(
        pair_counts_df, [(*pair, run_count) for pair, run_count in expected.items()]
    )


def test_long_list_pairs_are_generated_only_when_a_title_enters(spark):
    lists = [
        sorted((step + position) % 50 for position in range(40)) for step in range(60)
    ]
    rows = [
        (1, at("20:00") + minutes(10 * step), member)
        for step, members in enumerate(lists)
        for member in members
    ]
    pairs_df = pairs.long_list_pairs(
        create_df(spark, "feed_id int, run_ts timestamp_ntz, id bigint", rows),
        tile_size=8,
    )
    expected = Counter(pair for members in lists for pair in combinations(members, 2))
    assert_same_rows(
        pairs_df.groupBy("a", "b").agg(F.sum("runs")),
        [(*pair, run_count) for pair, run_count in expected.items()],
    )
    assert pairs_df.count() < expected.total() / 10


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_prefix_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(4)
    sets = [{0, *rng.sample(range(12), rng.randrange(9))} for _ in range(70)]
    members_df = create_df(
        spark,
        "set_id bigint, item int",
        [(n, item) for n, items in enumerate(sets) for item in items],
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    expected = [
        (*pair, pair[2] / pair[3])
        for pair in overlaps
        if pair[2] / pair[3] >= threshold
    ]
    assert expected
    assert_same_rows(similar_sets(members_df, threshold), expected)


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
    ]
    components_df = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 299, 300), (1000, 1099, 100), (2000, 2001, 2)])


def test_title_strength_matches_sql_without_generating_pairs(spark, odd_dir):
    strengths_df = strength.estimate_title_strength(
        read_table(spark, odd_dir, "topic_history"), max_short_list=0
    )
    assert_matches_sql(strengths_df, odd_dir, relations_sql.TITLE_STRENGTH)


@pytest.mark.parametrize(("low", "high"), [(2, 2), (1, 10), (1e-8, 1e6)])
def test_exponential_series_approximates_reciprocal_within_tolerance(low, high):
    series = strength.reciprocal_as_exponentials(low, high)
    for x in (low * (high / low) ** (step / 200) for step in range(201)):
        assert sum(
            weight * math.exp(-rate * x) for weight, rate in series
        ) * x == pytest.approx(1, abs=1e-13)


def test_boards_for_runs_filters_entries_once_and_skips_runs_without_entries(
    spark, capsys
):
    null_entry_row = (
        2,
        at("05:00"),
        None,
        None,
        None,
        "2023-09-02_05-00-00",
        at("05:03"),
    )
    history_df = create_history_df(
        spark,
        make_run_rows(at("05:00"), "a"),
        [null_entry_row],
        make_run_rows(at("05:10"), "b", feed=3),
    )
    runs_df = create_df(
        spark,
        "feed_id bigint, run_ts timestamp_ntz",
        [(feed, at("05:00")) for feed in (1, 2, 3, 4)],
    )
    ranked_df = boards.boards_for_runs(history_df, runs_df)
    assert get_query_plan(ranked_df, capsys).count("filter(entries") == 1
    assert_same_rows(collect_rows(ranked_df, "feed_id", "title"), [(1, "a"), (2, None)])


def test_import_detects_mispartitioned_runs_from_partition_min_and_max(
    spark, folder, capsys
):
    partition_hours = {
        "04:00": 4,
        "05:00": 4,
        "06:00": 6,
        "06:59:59": 6,
        "07:59:59": 8,
        "08:30": 8,
    }
    rows = [
        (1, at(time), None, 1, "a", f"2023-09-02_0{hour}-00-00", at(time))
        for time, hour in partition_hours.items()
    ]
    with mock.patch(
        "ranktide.sources.history.hours_of", wraps=hours_of
    ) as hours_of_spy:
        HistoryTable(folder).import_rows(create_history_df(spark, rows))
    (mixed_partitions_df,) = hours_of_spy.call_args.args
    assert hours_of(mixed_partitions_df) == [
        "2023-09-02_04-00-00",
        "2023-09-02_08-00-00",
    ]
    assert (
        "substring"
        in get_query_plan(mixed_partitions_df, capsys).partition("Exchange")[0]
    )
