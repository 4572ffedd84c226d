"""Test template automata against regular expressions, and the license catalogue on sample notices."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.licenses import scan_licenses
from ranktide.llm.queries import license_notices
from ranktide.llm.templates import Automata
from ranktide.llm.words import SPLIT_ON_PUNCTUATION_LOWER, Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
)

# Generates (template, equivalent regex) pairs. The regex expects a space after each word.
TEMPLATES = st.recursive(
    st.sampled_from(
        [("a", "a "), ("B,", "b "), ("c", "c "), ("<any:2>", "(?:. ){1,2}")]
    ),
    lambda inner: inner.map(lambda x: (f"[{x[0]}]", f"(?:{x[1]})?"))
    | st.builds(lambda x, y: (f"{x[0]} {y[0]}", x[1] + y[1]), inner, inner)
    | st.builds(lambda x, y: (f"({x[0]}|{y[0]})", f"(?:{x[1]}|{y[1]})"), inner, inner),
    max_leaves=8,
)

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 * the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
 * of conditions and the following disclaimer. - Redistributions in binary form must reproduce the above copyright
 * notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
 * with the distribution. 3. Neither the name of {} nor the names of its contributors may be used to endorse or promote
 * products derived from this software without specific prior written permission."""


@given(TEMPLATES, st.lists(st.lists(st.sampled_from("abcd"), max_size=9), max_size=3))
@settings(deadline=None, max_examples=300)
def test_automaton_matches_equivalent_regex(template, texts):
    expected = []
    for row, words in enumerate(texts):
        for start in range(len(words)):
            ends = range(start + 1, len(words) + 1)
            ends = [
                end
                for end in ends
                if re.fullmatch(template[1], " ".join(words[start:end]) + " ")
            ]
            expected += [(0, row, start, end) for end in ends[-1:]]
    words = Words.split(
        pa.array([" ".join(text) for text in texts], pa.string()),
        SPLIT_ON_PUNCTUATION_LOWER,
    )
    assert list(zip(*Automata([template[0]]).search(words))) == expected


@pytest.mark.parametrize(
    "template", ["a [b", "a ]", "(a]", "a | b", "<name>", "<name:0>"]
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError, match="in template"):
        Automata([template])


def test_notices_match_only_with_required_wording(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the License)": {
            "apache",
            "apache-2.0",
        },
        "licensed under APACHE LICENSE v2": {"apache", "apache-2.0"},
        "Licensed under the Apache License, Version 1.1": {"apache"},
        "under the terms of the GNU Lesser General Public License, version 3": {
            "gpl",
            "lgpl-3.0",
        },
        "released under the\nMIT-license. All rights reserved": {
            "mit",
            "mit-notice",
            "all-rights-reserved",
        },
        "submit license, mit licenses, mit élicense": set(),
        "it ends with MIT": set(),
        "License is how it starts": set(),
        BSD_LICENSE_TEXT.format("Made Up & Sons, Ltd."): {"bsd-3-clause"},
        BSD_LICENSE_TEXT.format(""): set(),
        BSD_LICENSE_TEXT.format("Made Up").replace("must retain", "may retain"): set(),
    }
    actual = collect_by_id(
        scan_licenses(
            documents(spark, list(cases)).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert [
        {match.label for match in actual[i].matches} for i in range(len(cases))
    ] == list(cases.values())
    assert (actual[1].coverage, actual[2].coverage) == (1, 2 / 8)


def test_edge_case_rows(spark):
    assert {
        (*row.matches, row.coverage)
        for row in scan_licenses(documents(spark, EDGE_CASE_TEXTS)).collect()
    } == {(0.0,)}
    rows = scan_licenses(
        documents(spark, ["word " * 300_000 + "mit license"] * 2, [None, None])
    ).collect()
    assert [row.matches for row in rows] == [[("mit", 300_000, 300_002)]] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    phrases = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    actual = collect_by_id(license_notices(spark, sample_dir))
    for doc in read_sample_rows("documents"):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower()
        )
        ngrams = (
            (i, b" ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
        )
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        row = actual[doc["doc_id"]]
        labels = sorted(set(matches.values()))
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
