"""Test benchmark overlap detection against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from ranktide.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_contamination,
)
from ranktide.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def words_of(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(
    texts: list, items: list, window: int = 13
) -> list[tuple[int, list[int], list[str]]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        results.append(
            (len(words), sorted(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return results


@pytest.mark.parametrize("rules", [OverlapRules(), OverlapRules(window=6, gram=2)])
def test_spans_and_items_match_brute_force(spark, rules):
    rng = random.Random(1)
    items = [
        generate_words(rng, length) for length in (1, 2, 7, 12, 13, 14, 40, 90)
    ] + [generate_words(rng, 30, 2), ["ÉTÉ", "été"] * 9]
    texts = [
        generate_words(rng, 20)
        + item[rng.randrange(3) : rng.randrange(10, 50)]
        + rng.choice([[], generate_words(rng, 1), item])
        for item in items * 8
    ]
    texts += [
        generate_words(rng, 3000, 2),
        generate_words(rng, 100_000) + items[6],
        items[9] * 4,
    ]
    texts = [
        rng.choice([" ", ", ", "_"]).join(rng.choice([w, w.upper()]) for w in words)
        for words in texts
    ]
    texts += EDGE_CASE_TEXTS
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(items, 5)]
    items += [
        (None, items[6][1]),
        (None, "one"),
        (100, items[6][1]),
        (5, items[7][1]),
        items[3],
        (1, None),
        (2, "?"),
    ]

    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items), rules)
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        compute_expected_contamination(texts, items, rules.window)
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            i for start, end in row.spans for i in range(start, end)
        ] == hit_positions
        assert row.contaminated == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_drops_rows_at_five_percent_overlap_regardless_of_doc_id(spark):
    rng = random.Random(2)
    item = generate_words(rng, 13)
    at_threshold, below_threshold = (
        " ".join(item + generate_words(rng, n_filler)) for n_filler in (247, 248)
    )
    docs = documents(
        spark,
        [
            at_threshold,
            below_threshold,
            at_threshold,
            below_threshold,
            below_threshold,
            None,
        ],
        [1, 1, None, None, None, 2],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item))]))
    assert clean_df.columns == docs.columns
    expected = [
        (0, below_threshold),
        (0, below_threshold),
        (1, below_threshold),
        (2, None),
    ]
    assert sorted((row.doc_id or 0, row.text) for row in clean_df.collect()) == expected


def test_drop_contaminated_matches_brute_force_without_joining_clean_text(
    spark, sample_dir, capsys
):
    docs = read_sample_rows("documents")
    items = [(item["item_id"], item["text"]) for item in read_sample_rows("benchmark")]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "note", lit(None)
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    doc_overlaps = zip(
        docs, compute_expected_contamination([doc["text"] for doc in docs], items)
    )
    clean_ids = sorted(
        doc["doc_id"]
        for doc, (n_words, hit_positions, _) in doc_overlaps
        if not hit_positions or 20 * len(hit_positions) < n_words
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == clean_ids and len(
        clean_ids
    ) < len(docs)
    clean_df.explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect() == [(0, 2, 0, [], [], False)]


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows("documents")
    items = [(item["item_id"], item["text"]) for item in read_sample_rows("benchmark")]
    actual = collect_by_id(benchmark_overlap(spark, sample_dir))
    for doc, (n_words, hit_positions, item_ids) in zip(
        docs, compute_expected_contamination([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:5] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
        )
    assert any(row.contaminated for row in actual.values())
