"""Test source mixing against its token targets and a numerical integral of the weight schedules."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array_size, col, format_string, lit, map_from_arrays

from ranktide.llm.curriculum import (
    Mixture,
    capped_share,
    diverging_tiers,
    plan_mixture,
    training_order,
)
from ranktide.llm.queries import source_mixture
from ranktide.llm.words import count_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def create_token_counts_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    )


@pytest.mark.parametrize(
    "rows",
    [[(1, 90, 64), (2, 30, 30), (3, 6, 6), (0, 50, 0)], [(1, 10, 10), (1, 0, 0)]],
)
def test_capped_share_redistributes_excess(spark, rows):
    sources = spark.createDataFrame(rows, "weight long, cap long, expected long")
    share = capped_share(sources, 100, col("weight"), col("cap"))
    assert sources.where(share != col("expected")).collect() == []


def test_targets_follow_source_order_and_are_capped_at_three_epochs(spark):
    counts = {"Z": 600, "a": 100, "é": 10, "😀": 0, None: 290}
    rows = [
        (None, "😀", None),
        *(
            (i // 2, source, 10)
            for source, count in counts.items()
            for i in range(count)
        ),
    ]
    plan = plan_mixture(
        create_token_counts_df(spark, rows), col("tokens"), Mixture(diverging_tiers)
    ).collect()
    targets = {"Z": 6700 / 3, "a": 3000, "é": 300, "😀": 0, None: 13400 / 3}
    assert len(plan) == len(rows)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        epoch_counts = [len(row.positions) for row in plan if row.source == source]
        assert (
            abs(10 * sum(epoch_counts) - target) <= 5
            and max(epoch_counts) - min(epoch_counts) <= 1
            and max(epoch_counts) <= 3
        )


def test_training_order_follows_weight_schedules(spark):
    schedules = {"fading": [4, 1, 0, 0], "steady": [1, 1, 1, 1], "late": [0, 0, 3, 6]}
    rng = random.Random(1)
    rows = [(i, rng.choice(list(schedules)), rng.randint(1, 20)) for i in range(6000)]
    schedule_map = map_from_arrays(lit(list(schedules)), lit(list(schedules.values())))
    docs = create_token_counts_df(spark, rows)
    mixture = Mixture(lambda _, name: [schedule_map[name][knot] for knot in range(4)])
    order = training_order(docs, col("tokens"), mixture).collect()
    assert (
        order == training_order(docs.repartition(7), col("tokens"), mixture).collect()
    )
    assert [row.position for row in order] == sorted(row.position for row in order)

    tokens = np.array([row.tokens for row in order])
    assert (
        np.abs(np.cumsum(tokens) - tokens / 2 - [row.position for row in order]).max()
        <= 25
    )
    times = np.linspace(0, 3, 30_000)
    integrals = {
        name: np.cumsum(np.interp(times, range(4), weights))
        for name, weights in schedules.items()
    }
    total_integral = sum(integrals.values())
    scale = sum(size for _, _, size in rows) / total_integral[-1]
    for name, integral in integrals.items():
        cumulative_tokens = np.cumsum(tokens * [row.source == name for row in order])
        assert (
            np.abs(
                cumulative_tokens
                - np.interp(np.cumsum(tokens), total_integral * scale, integral * scale)
            ).max()
            <= 40
        )


def test_sources_meet_targets_despite_long_documents(spark):
    rng = random.Random(2)
    rows = [
        (i, f"{i // 40:02}", rng.randint(30, 90) if i % 40 else 700)
        for i in range(30 * 40)
    ]
    plan = plan_mixture(
        create_token_counts_df(spark, rows),
        col("tokens"),
        Mixture(diverging_tiers, budget=1.1),
    ).collect()
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        epoch_counts = {len(row.positions) for row in source_rows}
        min_remaining_size = min(
            row.size for row in source_rows if len(row.positions) == min(epoch_counts)
        )
        assert max(epoch_counts) - min(epoch_counts) == 1 and min_remaining_size <= 90
        assert (
            abs(
                sum(row.size * len(row.positions) for row in source_rows)
                - source_rows[0].target
            )
            <= min_remaining_size / 2
        )
        positions = [position for row in source_rows for position in row.positions]
        assert len(set(positions)) == len(positions)


def test_edge_case_texts_empty_table_and_negative_weights(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("source", lit(None))
    plan = collect_by_id(
        plan_mixture(docs, count_words("text"), Mixture(diverging_tiers))
    )
    assert [(plan[i].size, len(plan[i].positions)) for i in range(8)] == [
        (0, 0)
    ] * 3 + [(1, 1)] * 3 + [(3, 1), (1, 1)]
    assert (
        training_order(
            create_token_counts_df(spark, []), col("tokens"), Mixture(diverging_tiers)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="null or negative"):
        plan_mixture(docs, lit(1), Mixture(lambda *_: [lit(1), lit(-1)]))


def test_handles_unique_source_per_document(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), format_string("%05d", "id").alias("source")
    )
    plan = plan_mixture(docs, lit(10), Mixture(diverging_tiers, budget=2))
    assert (
        plan.where(array_size("positions") == 1 + col("doc_id") % 3).count() == 30_000
    )


def test_query_meets_token_targets(spark, sample_dir):
    actual = collect_by_id(source_mixture(spark, sample_dir))
    docs = read_sample_rows("documents")
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc in docs
    }
    assert {doc_id: row.size for doc_id, row in actual.items()} == sizes
    sources = sorted({doc["source"] for doc in docs})
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    for source, weight in weights.items():
        source_rows = [actual[doc["doc_id"]] for doc in docs if doc["source"] == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.01
        )
