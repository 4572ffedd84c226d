"""Check queries that normalise Unicode against reference results computed with ``unicodedata``."""

import unicodedata
from collections import defaultdict
from itertools import groupby

import pytest

from ranktide.queries import trends
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def listed(odd_dir):
    rows = read_table_rows(odd_dir, "topic_history")
    return {
        (row["feed_id"], row["run_ts"], row["title"])
        for row in rows
        if row["title"] is not None
    }


def normalise_title(title):
    return unicodedata.normalize("NFKC", title).lower()


def test_keyword_trends(spark, odd_dir, listed):
    keywords_by_hour = defaultdict(lambda: defaultdict(list))
    for feed, run_ts, title in listed:
        for is_word, chars in groupby(
            normalise_title(title), lambda char: unicodedata.category(char)[0] in "LN"
        ):
            if is_word:
                keywords_by_hour[run_ts.replace(minute=0, second=0)][
                    "".join(chars)
                ].append(((feed, run_ts), title))
    expected = []
    for hour, keywords in keywords_by_hour.items():
        counts = [
            (word, *(len(set(column)) for column in zip(*occurrences, strict=True)))
            for word, occurrences in keywords.items()
        ]
        top_keywords = sorted(counts, key=lambda row: (-row[1], -row[2], row[0]))[:10]
        expected += [
            (hour, position, *row) for position, row in enumerate(top_keywords, start=1)
        ]
    assert_same_rows(trends.keyword_trends(spark, odd_dir), expected)


def test_title_spellings(spark, odd_dir, listed):
    spelling_counts = defaultdict(lambda: defaultdict(int))
    for _, _, title in listed:
        spelling_counts["".join(normalise_title(title).split())][title] += 1
    expected = [
        (
            title,
            normalised,
            min(spellings.items(), key=lambda item: (-item[1], item[0]))[0],
            listing_count,
            len(spellings),
        )
        for normalised, spellings in spelling_counts.items()
        for title, listing_count in spellings.items()
        if normalised and len(spellings) > 1
    ]
    assert {"a", "가", "fin"} <= {row[1] for row in expected}
    assert_same_rows(trends.title_spellings(spark, odd_dir), expected)
