"""Test the FM-index and repeated-passage removal against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.fm_index import FMIndex, WaveletTree
from ranktide.llm.queries import repeated_passages
from ranktide.llm.repeats import RepeatRules, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
)

PASSAGES = st.lists(st.lists(st.integers(1, 4), max_size=12), min_size=1, max_size=5)


def find_expected_repeats(texts: list, window: int) -> list[tuple[int, set[int], str]]:
    seen, results = set(), []
    for text in texts:
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                removed_positions,
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ),
            )
        )
    return results


def concatenate_passages(passages: list[list[int]]) -> np.ndarray:
    return np.array([symbol for passage in passages for symbol in (*passage, 0)])


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
@settings(deadline=None)
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    symbols = np.array(symbols)
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.arange(len(symbols)))
    assert ranks.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@given(PASSAGES, PASSAGES, st.integers(1, 3))
@settings(deadline=None)
def test_matching_statistics_match_brute_force(
    indexed_passages, query_passages, min_occurrences
):
    text = concatenate_passages(indexed_passages).tolist()
    stream = concatenate_passages(query_passages).tolist()

    def is_match(pattern: list[int]) -> bool:
        return (
            0 not in pattern
            and sum(text[i : i + len(pattern)] == pattern for i in range(len(text)))
            >= min_occurrences
        )

    ends = range(len(stream))
    expected = [
        max(
            [n for n in range(1, min(end, 8) + 1) if is_match(stream[end - n : end])],
            default=0,
        )
        for end in ends
    ]
    lengths, _ = FMIndex(concatenate_passages(indexed_passages)).matching_statistics(
        concatenate_passages(query_passages), np.array(ends), 8, min_occurrences
    )
    assert lengths.tolist() == expected


@pytest.mark.parametrize(
    "rules",
    [
        RepeatRules(),
        RepeatRules(crowd=2, shard_passages=7),
        RepeatRules(5, 2, 20, 50),
        RepeatRules(1, 1),
    ],
)
def test_remove_repeats_matches_brute_force(spark, rules):
    rng = random.Random(1)
    shared_passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    texts = [
        generate_words(rng, 30)
        + shared_passage[rng.randrange(25) : rng.randrange(35, 61)]
        + generate_words(rng, 9)
        for _ in range(60)
    ]
    texts += [
        generate_words(rng, period) * (90 // period)
        for period in (1, 2, 5, 14, 15, 19, 20, 21, 44)
    ]
    texts += [generate_words(rng, 400, vocabulary=2) for _ in range(12)]
    texts += [
        long_doc,
        long_doc[-20:],
        long_doc[100:119],
        shared_passage,
        shared_passage,
        [word.upper() for word in shared_passage],
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)

    actual = collect_by_id(remove_repeats(documents(spark, texts), rules))
    for doc_id, (n_words, removed_positions, deduplicated_text) in enumerate(
        find_expected_repeats(texts, rules.window)
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_removed, row.text) == (
            n_words,
            len(removed_positions),
            deduplicated_text,
        )
        assert [i for start, end in row.removed for i in range(start, end)] == sorted(
            removed_positions
        )


def test_duplicate_rows_and_null_ids(spark):
    text = " ".join(generate_words(random.Random(2), 25))
    rows = remove_repeats(
        documents(spark, [text] * 4 + ["short"], [None, 5, 5, 6, 5])
    ).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in rows) == [
        (0, 0),
        (5, 0),
        (5, 0),
        (5, 0),
        (6, 25),
    ]
    assert remove_repeats(documents(spark, [text], [None])).first().text == text
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    actual = collect_by_id(repeated_passages(spark, sample_dir))
    for doc, (n_words, removed_positions, deduplicated_text) in zip(
        docs, find_expected_repeats([doc["text"] for doc in docs], 20)
    ):
        assert actual[doc["doc_id"]][1:] == (
            n_words,
            len(removed_positions),
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
