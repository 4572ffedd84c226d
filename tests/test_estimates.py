"""Validate sketches against exact counts and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ranktide import schemas
from ranktide.analytics import sketches
from ranktide.functions.times import timestamp_ntz_lit
from ranktide.learning import anomalies, forecasts, shapes, suggestions
from ranktide.queries import estimates
from ranktide.queries.estimates import DEFAULT_CUTOFF
from ranktide.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_history_df,
    minutes,
    collect_rows,
    make_run_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "topic_history")


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_table_rows(sample_dir, "topic_history")


@pytest.fixture(scope="module")
def lists(rows):
    """Return each ranked title's best rank per run, clamped to [1, 11]."""
    ranks_by_run = defaultdict(dict)
    for row in rows:
        if row["title"] is not None and row["rank_num"] is not None:
            ranks = ranks_by_run[row["feed_id"], row["run_ts"]]
            ranks[row["title"]] = min(
                ranks.get(row["title"], 11), max(row["rank_num"], 1)
            )
    return dict(ranks_by_run)


def compute_outcomes(lists, horizon, outcome_fn):
    """Apply ``outcome_fn`` to each listing's rank after ``horizon``; use None if the feed has no list at that time."""
    future_ranks = {
        (feed, run_ts): lists.get((feed, run_ts + horizon)) for feed, run_ts in lists
    }
    return {
        (*run, title): future_ranks[run] and outcome_fn(future_ranks[run].get(title))
        for run in lists
        for title in lists[run]
    }


def mean_squared_error(pairs):
    return np.mean(
        [(actual - predicted) ** 2 for actual, predicted in pairs if actual is not None]
    )


def test_distinct_title_counts_are_within_five_percent(spark, sample_dir, rows):
    titles_by_period = defaultdict(list)
    first_day = min(row["run_ts"] for row in rows).replace(hour=0, minute=0, second=0)
    for row in rows:
        hour = row["run_ts"].replace(minute=0, second=0)
        for period in [
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("all", first_day),
        ]:
            titles_by_period[period] += (
                [row["title"]] if row["title"] is not None else []
            )
    result = collect_rows(estimates.approx_distinct_titles(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*period, len(titles)) for period, titles in titles_by_period.items()],
    )
    assert all(
        row[3] == pytest.approx(len(set(titles_by_period[row[:2]])), rel=0.05, abs=2)
        for row in result
    )


def test_frequent_titles_meet_error_bounds_with_more_titles_than_counters(
    spark, history
):
    rare_titles_df = spark.range(150_000).select(
        timestamp_ntz_lit(datetime(2024, 2, 28)).alias("run_ts"),
        F.hex("id").alias("title"),
    )
    high_cardinality_df = (
        history.select("run_ts", "title").unionByName(rare_titles_df).coalesce(2)
    )
    counts = Counter(
        ((run_ts + timedelta(hours=9)).date(), title)
        for run_ts, title in collect_rows(high_cardinality_df.dropna())
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    reported = {
        (day, title): rest
        for day, title, *rest in collect_rows(
            sketches.find_frequent_titles(high_cardinality_df)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * daily_totals[key[0]]
    } <= set(reported)
    for key, (day_rows, estimate) in reported.items():
        assert day_rows == daily_totals[key[0]]
        assert abs(estimate - counts[key]) <= 0.001 * day_rows <= counts[key]


def test_load_delay_quantile_rank_error_is_within_half_a_percent(
    spark, sample_dir, rows
):
    delays_by_hour = defaultdict(list)
    for row in rows:
        delays_by_hour[row["hour_key"]].append(
            (row["loaded_at"] - row["run_ts"]).total_seconds()
        )
    result = collect_rows(estimates.approx_load_delay(spark, sample_dir))
    assert len(result) == len(delays_by_hour)
    for hour, row_count, late_rows, *quantiles in result:
        delays = np.array(delays_by_hour[hour])
        assert (row_count, late_rows) == (len(delays), (delays > 600).sum())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value in delays
                and (delays < value).mean() - 0.005
                <= probability
                <= (delays <= value).mean() + 0.005
            )


def test_survival_model_beats_base_rate(spark, sample_dir, lists):
    survived = compute_outcomes(lists, minutes(60), lambda rank: rank is not None)
    train_labels = [
        value
        for key, value in survived.items()
        if key[1] + minutes(60) < DEFAULT_CUTOFF and value is not None
    ]
    base_rate = np.mean(train_labels)
    result = collect_rows(estimates.predict_title_survival(spark, sample_dir))
    expected = [
        (*key, value) for key, value in survived.items() if key[1] >= DEFAULT_CUTOFF
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] <= 1 for row in result)
    assert mean_squared_error(row[3:] for row in result) <= 0.9 * mean_squared_error(
        (row[3], base_rate) for row in result
    )


def test_rank_forecast_beats_persistence_baseline(spark, sample_dir, lists):
    actual = compute_outcomes(lists, minutes(30), lambda rank: rank or 11)
    result = collect_rows(estimates.forecast_rank(spark, sample_dir))
    expected = [
        (*key, lists[key[:2]][key[2]], value)
        for key, value in actual.items()
        if key[1] >= DEFAULT_CUTOFF
    ]
    assert_same_rows([row[:5] for row in result], expected)
    assert all(1 <= row[5] <= 11 for row in result)
    assert mean_squared_error(row[4:] for row in result) <= 0.9 * mean_squared_error(
        (row[4], row[3]) for row in result
    )


@pytest.mark.parametrize("model", [forecasts.predict_survival, forecasts.forecast_rank])
def test_forecasts_do_not_leak_future_data(history, model):
    until_noon = col("run_ts") <= timestamp_ntz_lit(
        DEFAULT_CUTOFF + timedelta(hours=12)
    )
    with_future = collect_rows(model(history, DEFAULT_CUTOFF).where(until_noon))
    without_future = collect_rows(model(history.where(until_noon), DEFAULT_CUTOFF))
    assert_same_rows(
        [(*row[:3], row[-1]) for row in with_future],
        [(*row[:3], row[-1]) for row in without_future],
    )


@pytest.mark.parametrize("cutoff", ["04:00", "07:00"])
def test_forecasts_handle_empty_or_constant_training_data(spark, cutoff):
    constant_rank_df = create_history_df(
        spark,
        *(make_run_rows(at("05:00") + minutes(30 * step), "a") for step in range(6)),
    )
    assert (
        0.5
        <= forecasts.predict_survival(constant_rank_df, at(cutoff)).first()[
            "probability"
        ]
        < 1
    )
    assert (
        forecasts.forecast_rank(constant_rank_df, at(cutoff)).first()["predicted_rank"]
        == 1
    )


def test_session_shapes_are_exact_and_clusters_are_compact(spark, sample_dir, lists):
    sessions = defaultdict(list)
    for (feed, run_ts), ranks in sorted(lists.items()):
        for title, rank in ranks.items():
            if not sessions[feed, title] or run_ts - sessions[feed, title][-1][-1][
                0
            ] > minutes(20):
                sessions[feed, title].append([])
            sessions[feed, title][-1].append((run_ts, rank))

    def mean_rank_per_quarter(session):
        return (
            np.mean(
                [r for i, (_, r) in enumerate(session) if 4 * i // len(session) == q]
            ).item()
            for q in range(4)
        )

    result = collect_rows(estimates.cluster_stay_shapes(spark, sample_dir))
    expected = [
        (*key, session[0][0], *mean_rank_per_quarter(session))
        for key in sessions
        for session in sessions[key]
        if len(session) >= 8
    ]
    assert_same_rows([row[:7] for row in result], expected)

    points = np.array([row[3:7] for row in result])
    labels = np.array([row[7] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(4)]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.95
    assert (
        np.choose(labels, distances).sum()
        <= 0.45 * ((points - points.mean(0)) ** 2).sum()
    )


@pytest.mark.parametrize("runs", [7, 8])
def test_clustering_handles_fewer_shapes_than_clusters(spark, runs):
    constant_rank_df = create_history_df(
        spark,
        *(make_run_rows(at("05:00") + minutes(10 * step), "a") for step in range(runs)),
    )
    assert collect_rows(shapes.cluster_session_shapes(constant_rank_df), "cluster") == [
        (0,)
    ] * (runs - 7)


def test_detects_injected_anomalies_with_few_false_positives(spark, history, lists):
    start = datetime(2024, 2, 28, 10)
    run_times = [start + minutes(10 * step) for step in range(-3, 40)]
    feeds = [
        feed
        for feed in range(1, 21)
        if sum((feed, run_ts) in lists for run_ts in run_times) > 40
    ][:5]

    def make_trend_rows(feed, title, ranks):
        return [
            make_run_rows(start + minutes(10 * step), [title] * rank, feed)[-1]
            for step, rank in enumerate(ranks)
        ]

    rise, fall = [10, 8, 6, 4, 2], [2, 4, 6, 8, 10]
    injected_trends = [
        make_trend_rows(feeds[0], "advert", [1] * 20 + fall),
        make_trend_rows(feeds[1], "scandal", rise + [1] * 15),
    ]
    injected_trends += [
        make_trend_rows(feed, "scandal", rise + [1] * 20 + fall)
        for feed in feeds
        if feed != feeds[1]
    ]
    anomalies_df = anomalies.detect_anomalous_trends(
        history.unionByName(create_history_df(spark, *injected_trends))
    )
    detected = collect_rows(anomalies_df, "feed_id", "title", "kind")
    expected = [(feeds[0], "advert", "pushed"), (feeds[1], "scandal", "removed")]
    assert_same_rows(
        [row for row in detected if row[1] in ("advert", "scandal")], expected
    )
    assert len(detected) < 0.02 * len(lists)


def test_suggestions_beat_popularity_baseline_on_held_out_hours(
    spark, sample_dir, history, rows
):
    first_seen = {}
    for row in sorted(rows, key=lambda row: row["run_ts"]):
        first_seen.setdefault((row["feed_id"], row["title"]), row["run_ts"])
    feeds_df = read_table(spark, sample_dir, "feeds")
    window = timedelta(hours=2)
    hits = baseline_hits = 0
    for as_of in (DEFAULT_CUTOFF + timedelta(hours=hour) for hour in (2, 8, 14, 20)):
        upcoming = {
            key
            for key, first_ts in first_seen.items()
            if as_of < first_ts <= as_of + window
        }
        seen = {key for key, first_ts in first_seen.items() if first_ts <= as_of}
        recent_counts = Counter(
            title
            for (_, title), first_ts in first_seen.items()
            if as_of - window < first_ts <= as_of
        )
        suggested = set(
            collect_rows(
                suggestions.suggest_incoming_titles(history, feeds_df, as_of, size=2),
                "feed_id",
                "title",
            )
        )
        assert not suggested & seen
        hits += len(suggested & upcoming)
        for feed in {feed for feed, _ in suggested}:
            popular = [
                (feed, title)
                for title, _ in recent_counts.most_common()
                if (feed, title) not in seen
            ]
            baseline_hits += len(upcoming.intersection(popular[:2]))
    assert hits >= max(10, 1.5 * baseline_hits)


def test_finds_leader_even_when_many_feeds_always_precede_it(spark):
    runs = []
    for index in range(12):
        start, titles = at("00:00") + timedelta(hours=3 * index), [f"title {index}"]
        runs += [
            make_run_rows(start, titles, feed=100 + 9 * index + offset)
            for offset in range(9)
        ]
        runs += [
            make_run_rows(start + minutes(10), titles, feed=1),
            make_run_rows(start + minutes(20), titles, feed=2),
        ]
        runs += [make_run_rows(start + minutes(10), ["its own"], feed=2)]
    feeds_df = create_df(spark, schemas.FEEDS, [])
    suggestions_df = suggestions.suggest_incoming_titles(
        create_history_df(spark, *runs), feeds_df, start + minutes(10)
    )
    assert collect_rows(suggestions_df.where("feed_id = 2"), "title", "leader_id") == [
        ("title 11", 1)
    ]


def test_suggests_next_titles_when_feed_already_has_top_category_trends(spark):
    top_titles = [f"leading {index}" for index in range(30)]
    runs = [
        make_run_rows(at("05:00"), top_titles, feed=1),
        make_run_rows(at("05:00"), [*top_titles, "x", "y", "z"], feed=2),
    ]
    feeds_df = create_df(
        spark,
        schemas.FEEDS,
        [(feed, "https://example.com", None, "news") for feed in (1, 2)],
    )
    suggestions_df = suggestions.suggest_incoming_titles(
        create_history_df(spark, *runs), feeds_df, size=2
    )
    assert sorted(collect_rows(suggestions_df, "feed_id", "title")) == [
        (1, "x"),
        (1, "y"),
    ]
