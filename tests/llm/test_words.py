"""Tests for tokenization, hashing and winnowing against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from ranktide.llm import batches
from ranktide.llm.bitmaps import HashBitmap, filter_by_bitmap
from ranktide.llm.words import (
    SPLIT_ON_PUNCTUATION_LOWER,
    SPLIT_ON_WHITESPACE,
    Words,
    gram_hashes,
)

TEXTS = st.lists(
    st.none() | st.text("abcABZ09 \t\n\x0b\x00_-é\u00a0😀", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    patterns = {
        SPLIT_ON_WHITESPACE: rb"[^\x20\x09-\x0D]+",
        SPLIT_ON_PUNCTUATION_LOWER: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for translation, pattern in patterns.items():
        encoded = [(text or "").encode() for text in texts]
        expected = [
            re.findall(
                pattern, text if translation == SPLIT_ON_WHITESPACE else text.lower()
            )
            for text in encoded
        ]
        words = Words.split(pa.array(["cut off", *texts], pa.string())[1:], translation)
        assert words.phrases(np.arange(len(texts)), 0, words.counts) == [
            b" ".join(row_words) for row_words in expected
        ]
        all_words = [word for row_words in expected for word in row_words]
        assert (
            len(set(zip(all_words, words.hashes)))
            == len(set(all_words))
            == len(set(words.hashes))
        )


@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=30), max_size=4),
    st.integers(1, 4),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_winnow_assigns_each_window_to_one_passage_by_min_ngram_hash(
    texts, ngram_size, extra_words
):
    window_size = ngram_size + extra_words
    words = Words.split(
        pa.array([" ".join(text) for text in texts], pa.string()), SPLIT_ON_WHITESPACE
    )
    ngram_hashes = gram_hashes(words.hashes, ngram_size)
    seen = []
    for fingerprint, row, start, window_count in zip(
        *words.winnow(window_size, ngram_size)
    ):
        starts = range(start, start + window_count)
        assert (
            len({tuple(texts[row][offset : offset + window_size]) for offset in starts})
            == window_count
        )
        assert all(
            ngram_hashes[words.bounds[row] + offset :][: extra_words + 1]
            .min()
            .view(np.int64)
            == fingerprint
            for offset in starts
        )
        seen += [(row, offset) for offset in starts]
    assert seen == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["a"] * 600 + ["b" * (2 * batches.CHUNK_BYTES), None, "c"])
    assert list(batches.chunk_slices(texts)) == [
        slice(0, 512),
        slice(512, 600),
        slice(600, 601),
        slice(601, 603),
    ]


def test_both_bitmap_filters_have_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    members_df = hashes_df.where("id < 1000")
    table = hashes_df.toArrow()
    candidate_ids = set(
        table["id"].to_numpy()[
            HashBitmap.of(members_df, "hash").may_hold(table["hash"].to_numpy())
        ]
    )
    assert candidate_ids == {
        row.id for row in filter_by_bitmap(hashes_df, members_df, "hash").collect()
    }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1010
