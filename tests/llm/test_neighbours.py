"""Test LSH probe order against exhaustive enumeration, and nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ranktide.llm.neighbours import SearchSettings, find_nearest_neighbours
from ranktide.llm.queries import nearest_vectors
from ranktide.llm.stable_hashing import HashTables
from tests.llm.corpora import (
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def recall(neighbours: list, vectors: np.ndarray, query_step: int) -> float:
    """Return recall@10, asserting that every query has ten rows in rank order with exact distances."""
    hits = []
    for query_id in range(0, len(vectors), query_step):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(
            *sorted(tuple(row) for row in neighbours if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            set(zip(scores, ids))
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += np.isin(np.argsort(distances, kind="stable")[:10], ids).tolist()
    assert len(neighbours) == len(hits)
    return np.mean(hits)


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    tables = HashTables.draw(8, 2, 5, 40, seed=1)
    vector = np.random.default_rng(2).standard_normal((1, 8))
    offsets = np.tensordot(vector, tables.directions, 1)[0] % 1
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    for table, query_bucket in enumerate(tables.buckets(vector)[0]):
        costs = (
            (perturbations == -1) * offsets[table] ** 2
            + (perturbations == 1) * (1 - offsets[table]) ** 2
        ).sum(axis=1)
        expected = (
            query_bucket + perturbations[np.argsort(costs)[:40]] @ tables.factors[table]
        )
        assert tables.probe_sequences(vector)[0, table].tolist() == expected.tolist()


def test_fitted_tables_scan_few_rows_of_clustered_data():
    rng = np.random.default_rng(3)
    vectors = np.repeat(
        rng.standard_normal((300, 32)), 20, axis=0
    ) + 0.2 * rng.standard_normal((6000, 32))
    queries = vectors[::60]
    ground_truth = [
        vectors[np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]]
        for query in queries
    ]
    tables = HashTables.draw(32, 4, 31, 512, seed=0).fitted_to(
        0.98, queries[:50], ground_truth[:50]
    )
    buckets = tables.buckets(vectors)
    assert tables.recall(queries[50:], ground_truth[50:]) >= 0.9
    assert (
        np.mean(
            [
                np.isin(buckets, probes).any(axis=1).mean()
                for probes in tables.probe_sequences(queries)
            ]
        )
        < 0.02
    )


def test_recall_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = np.tile(
        rng.standard_normal((50, 16)), (30, 1)
    ) + 0.3 * rng.standard_normal((1500, 16))
    vectors[::3], vectors[10] = vectors[0], 1e30
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours = find_nearest_neighbours(
        embeddings_df,
        col("vec_id") % 10 == 0,
        settings=SearchSettings(cell_values=8_000),
    ).collect()
    assert recall(neighbours, vectors, 10) >= 0.9
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 30] == list(
        range(0, 30, 3)
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (3, [1.0, 500.0]),
        (None, [1.0, 0.0]),
    ]
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows + list(enumerate(invalid_vectors, 10))),
        expr("vec_id = 0 OR vec_id > 9"),
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 500.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    assert find_nearest_neighbours(embeddings(spark, rows), lit(True)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_recall(spark, scale):
    rows = sorted(read_sample_rows("embeddings", scale), key=lambda row: row["vec_id"])
    neighbours = nearest_vectors(spark, str(get_sample_folder(scale))).collect()
    assert recall(neighbours, np.array([row["embedding"] for row in rows]), 100) >= 0.9
