"""Test ProbMinHash and near-duplicate clustering against reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.crowded_buckets import prune_candidates
from ranktide.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ranktide.llm.probminhash import Shingles
from ranktide.llm.queries import duplicate_classes
from ranktide.llm.words import GOLDEN_RATIO, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
)


def shingles(texts: list[str], size: int) -> Shingles:
    return Shingles.of_texts(pa.array(texts, pa.string()), size)


def compute_shingle_weights(text: str | None, size: int = 5) -> dict:
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
    ).T
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def compute_expected_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    weights, clusters = {
        doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    shingle_sets = {doc_id: set(doc_weights) for doc_id, doc_weights in weights.items()}
    total_weights = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }
    for a, b in combinations(texts, 2):
        shared_weight = sum(
            weights[a][shingle] for shingle in shingle_sets[a] & shingle_sets[b]
        )
        if (
            shared_weight > total_weights[a] / 2
            and clusters[a] != clusters[b]
            and similarity(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return words


@given(
    st.lists(
        st.lists(st.sampled_from("abcd"), min_size=1, max_size=25).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
@settings(deadline=None)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    doc_shingles = shingles(texts, 2)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(
            compute_shingle_weights(texts[a], 2), compute_shingle_weights(texts[b], 2)
        )
        assert doc_shingles.similarity(a, b) == pytest.approx(expected)
        assert doc_shingles.similarity_ceilings()[a, b] >= expected - 1e-12


def test_signatures_estimate_weighted_similarity():
    doc_shingles = shingles(
        ["a " * 400 + "b c d", "a b c " + "d " * 400, "a b c d", "x y"], 1
    )
    signatures = doc_shingles.signatures(4000)
    assert doc_shingles.similarity(0, 1) < 0.45
    for a, b in combinations(range(4), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            doc_shingles.similarity(a, b), abs=0.03
        )


def test_early_stopping_does_not_change_signatures():
    rng = random.Random(1)
    doc_shingles = shingles(
        [" ".join(generate_words(rng, length, 40)) for length in (1, 3, 30, 600)], 2
    )
    for row, signature in enumerate(doc_shingles.signatures(16)):
        hashes = doc_shingles.hashes[doc_shingles.rows == row]
        weights = doc_shingles.weights[doc_shingles.rows == row]
        bits = mix64(
            hashes + GOLDEN_RATIO * np.arange(1, 600, dtype=np.uint64)[:, None]
        )
        arrival_times = np.cumsum(
            -np.log(((bits >> 24) + 0.5) / 2**40) / weights, axis=0
        )
        registers = (bits & 0xFFFFFF) * 16 >> 24
        min_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(16)
        ]
        assert signature.tolist() == hashes[min_indices].tolist()


@pytest.mark.parametrize("cell_words", [200_000, 2_000])
def test_clusters_match_brute_force_with_skewed_buckets(spark, cell_words):
    rng = random.Random(2)
    base = generate_words(rng, 150)
    chain = [generate_words(rng, 150)]
    long_doc = generate_words(rng, 40_000)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(90)] + chain
    texts += [base[:60] + generate_words(rng, 6) for _ in range(9)]
    texts += [
        long_doc[:4000],
        apply_random_edits(rng, long_doc[:4000], 30),
        long_doc,
        [word.upper() for word in base],
    ]
    texts = [
        " ".join(words) for words in texts + [generate_words(rng, 3)] * 40
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateRules(cell_words=cell_words)
    )
    assert dict(clusters_df.collect()) == compute_expected_clusters(
        dict(enumerate(texts))
    )


def find_candidate_ids(
    spark, folder, bucket_docs: list[tuple[int, list[str]]]
) -> set[int]:
    """Put all (component, words) pairs in one bucket and return the node IDs that remain after pruning."""
    rows = [
        (node, component, " ".join(words))
        for node, (component, words) in enumerate(bucket_docs)
    ]
    nodes_df = spark.createDataFrame(rows, "node long, component long, text string")
    members_df = nodes_df.selectExpr("sign(node + 1) AS bucket", "node")
    return {
        row.node
        for row in prune_candidates(
            members_df, nodes_df, 5, 0.8 - 1e-9, 3_000, folder
        ).collect()
    }


def test_shared_passage_and_heavy_edits_yield_no_candidates(spark, folder):
    rng = random.Random(4)
    passage = generate_words(rng, 200)
    docs = [passage + generate_words(rng, 60) for _ in range(100)]
    near_duplicates = [
        (component, [*words, "twin"]) for component, words in enumerate(docs[:30])
    ]
    assert (
        find_candidate_ids(spark, folder, [*enumerate(docs), *near_duplicates]) == set()
    )
    variants = [
        (component, passage[:170] + generate_words(rng, 30))
        for component in range(1, 100)
    ]
    assert find_candidate_ids(spark, folder, [(0, passage), *variants]) == set()


def test_pruning_keeps_nodes_with_cross_component_matches(spark, folder):
    rng = random.Random(5)
    base = generate_words(rng, 80) + generate_words(rng, 6) * 4
    bucket_docs = [
        (
            rng.randrange(50),
            apply_random_edits(rng, base[rng.randrange(9) :], rng.randrange(7)),
        )
        for _ in range(80)
    ]
    pairs = combinations(
        enumerate(
            (component, compute_shingle_weights(" ".join(words)))
            for component, words in bucket_docs
        ),
        2,
    )
    matched_nodes = {
        node
        for (a, x), (b, y) in pairs
        if x[0] != y[0] and similarity(x[1], y[1]) >= 0.8
        for node in (a, b)
    }
    assert matched_nodes and matched_nodes <= find_candidate_ids(
        spark, folder, bucket_docs
    ) < set(range(80))


def test_threshold_is_inclusive_and_dedup_keeps_one_row_per_cluster(spark):
    words = generate_words(random.Random(3), 28)
    texts = [
        " ".join(part) for part in (words[:14], words[:12], words[14:], words[14:25])
    ]
    docs = documents(
        spark, [*texts, texts[0], texts[0], "z", None], [1, 2, 3, 4, 1, None, 7, 7]
    )
    assignment_counts = Counter(map(tuple, cluster_near_duplicates(docs).collect()))
    assert assignment_counts == {
        (1, 1): 2,
        (2, 1): 1,
        (3, 3): 1,
        (4, 4): 1,
        (None, None): 1,
        (7, 7): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.columns
    expected = [(1, texts[0]), (3, texts[2]), (4, texts[3]), (None, texts[0]), (7, "z")]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = compute_expected_clusters(
        {doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")}
    )
    actual = sorted(map(tuple, duplicate_classes(spark, sample_dir).collect()))
    assert actual == sorted(
        (doc_id, label, doc_id == label) for doc_id, label in expected.items()
    )
