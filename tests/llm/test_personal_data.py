"""Test fixed PII patterns against Python regexes, and bootstrapping on a corpus with synthetic context cues."""

import hashlib
import random
import re

from ranktide.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from ranktide.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_known_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    # Synthetic addresses and numbers, concatenated at random.
    fragments = [
        "a@b.example",
        "x_y%z@m.example.org",
        "192.0.2.1",
        "1.2.3.256",
        "0000000000001.2.3.4",
        "4111111111111111",
    ]
    fragments += [
        "4111-1111 1111-1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "+12 34",
    ]
    fragments += ["😀", "é", *"@._- +7\n", " and "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    actual = collect_by_id(find_personal_data(documents(spark, texts)))
    assert [actual[i].known for i in range(len(texts))] == [
        find_expected_spans(text) for text in texts
    ]


def test_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000 + ".",
        "7 " * 150_000 + "7a",
        "+1" + "-" * 300_000,
    ]
    assert {
        row[1:] == ([], [])
        for row in find_personal_data(
            documents(spark, EDGE_CASE_TEXTS + repetitive_texts)
        ).collect()
    } == {True}
    long_pii_texts = ["é 192.0.2.1 " * 20_000, "a@" + "b." * 100_000]
    rows = find_personal_data(documents(spark, long_pii_texts, [None, None])).collect()
    expected = [
        [("email", 0, 200_001)],
        [("ip", 12 * i + 2, 12 * i + 11) for i in range(20_000)],
    ]
    assert sorted(row.known for row in rows) == expected
    assert find_personal_data(documents(spark, [])).collect() == []


def test_bootstrapping_discovers_new_identifiers_from_context_cues(spark):
    rng = random.Random(2)
    # All identifiers are synthetic.
    lines = [f"Contact me: user{i}@mail.example" for i in range(30)]
    lines += [f"contact me: handle_{i}x" for i in range(6)] + [
        f"skype handle_{i}x" for i in range(6)
    ]
    lines += ["Skype live_77abc", "unannounced, handle_0x"]
    lines += (
        [f"the user{i}@mail.example" for i in range(9)]
        + ["the ISBN-12345"]
        + ["the end"] * 50
    )
    lines += ["ask same@mail.example"] * 20 + ["ask order_4711"]
    texts = [
        " ".join([*generate_words(rng, 4), line, *generate_words(rng, 3)])
        for line in lines
    ]

    def discover_identifiers(iterations: int) -> list[str]:
        rows = find_personal_data(
            documents(spark, texts), BootstrapSettings(iterations)
        ).collect()
        return sorted(
            texts[row.doc_id][span.start : span.end]
            for row in rows
            for span in row.discovered
        )

    handles = sorted([f"handle_{i}x" for i in range(6)] * 2 + ["handle_0x"])
    assert discover_identifiers(1) == handles
    assert discover_identifiers(3) == [*handles, "live_77abc"]
    docs = documents(spark, [*texts, None])
    redacted_df = redact_personal_data(docs, mask="#")
    expected = [re.sub(r"\S+@\S+|handle_\w+|live_\w+", "#", text) for text in texts]
    assert redacted_df.columns == docs.columns and [
        row.text for row in sorted(redacted_df.collect())
    ] == [*expected, None]


def test_query_plan_has_no_python_udfs_or_text_shuffle(spark, sample_dir, capsys):
    personal_data_spans(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan)
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan and "row#" not in plan
    )


def test_query_matches_brute_force_and_does_not_flag_clean_documents(spark, sample_dir):
    actual = collect_by_id(personal_data_spans(spark, sample_dir))
    for doc in read_sample_rows("documents"):
        spans = find_expected_spans(doc["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        assert actual[doc["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
