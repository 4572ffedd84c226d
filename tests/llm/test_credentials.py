"""Tests for secret detection: fixed patterns against Python's ``re``, and randomness tests on random and non-random tokens.

All keys and passwords here are synthetic, and most come from a seeded generator.
"""

import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql.functions import col

from ranktide.llm.credentials import (
    compute_fdr_thresholds,
    find_secrets,
    redact_secrets,
)
from ranktide.llm.queries import secret_spans
from ranktide.llm.randomness import ENCODINGS, infer_encoding, log_p_random
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
)

CREDENTIAL_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

NON_RANDOM_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "org/example/project/src/main/resources",
    "THE_LONGEST_CONSTANT_OF_THEM_ALL",
    "2024-01-01-2024-01-02-2024-01-03",
    "0123456789ABCDEF0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 40,
]


def find_expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in CREDENTIAL_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_tokens(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(rng.choice(ENCODINGS).alphabet, k=rng.randint(24, 90)))
        for _ in range(count)
    ]


def test_known_spans_match_python_regex(spark):
    rng = random.Random(2)
    fragments = [
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "TOKEN",
        "api_key",
        "apikey",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "😀",
    ]
    fragments += [
        "abcde",
        "=hunter2",
        "AKIA",
        "AKIA" + "X7" * 8,
        "Q" * 15,
        "0123456789abcdef",
        "deadbee",
        "0",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    actual = collect_by_id(find_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (
            row.known
            == find_expected_spans(text)
            == [span for span in row.spans if span.kind != "random"]
        )


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    token = col("text")
    log_p_values = (
        documents(spark, generate_random_tokens(3000))
        .select(log_p_random(token, infer_encoding(token)))
        .collect()
    )
    for alpha in 0.01, 0.1, 0.5:
        assert abs(np.mean(np.exp(log_p_values) <= alpha) - alpha) <= 0.02 + alpha / 8


def test_flags_only_random_tokens(spark):
    tokens = generate_random_tokens(300)
    actual = collect_by_id(
        find_secrets(
            documents(spark, [f"é {token}." for token in tokens + NON_RANDOM_TOKENS])
        )
    )
    flagged = [
        ("random", 2, 2 + len(token)) in actual[i].spans
        for i, token in enumerate(tokens + NON_RANDOM_TOKENS)
    ]
    assert sum(flagged[:300]) >= 295 and not any(flagged[300:])


def test_fdr_thresholds_match_sort_based_benjamini_hochberg(spark):
    rng = random.Random(3)
    grades_by_stratum = dict(
        enumerate(
            [int(16 * rng.expovariate(rate)) for _ in range(400)]
            for rate in (0.1, 0.4, 9)
        )
    )
    expected = {}
    for stratum, grades in grades_by_stratum.items():
        for rank, grade in enumerate(sorted(grades, reverse=True), 1):
            if math.exp(-grade / 16) <= 0.05 * rank / len(grades):
                expected[stratum] = grade
    df = spark.createDataFrame(
        [(s, grade) for s, grades in grades_by_stratum.items() for grade in grades],
        "stratum int, grade int",
    )
    assert (
        dict(compute_fdr_thresholds(df, 0.05).collect()) == expected
        and len(expected) == 2
    )


def test_redaction_merges_spans_and_preserves_other_content(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    cases = {
        f'😀 token = "{key}" and {key}': '😀 #" and #',
        f"{key}\nsecret:abcdef": "#\n#",
        f"é{key}é " * 3000: "é#é " * 3000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(
        spark, list(cases) * 2, [None] * len(cases) + list(range(len(cases)))
    )
    redacted = redact_secrets(docs, mask="#")
    actual = collect_by_id(redacted)
    assert redacted.columns == docs.columns and redacted.count() == 2 * len(cases)
    assert [actual[i].text for i in range(len(cases))] == list(cases.values())
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_matches_brute_force(spark, sample_dir):
    actual = collect_by_id(secret_spans(spark, sample_dir))
    for doc in read_sample_rows("documents"):
        row, spans = actual[doc["doc_id"]], find_expected_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in CREDENTIAL_RULES]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert bool(row.spans) == bool(spans)
