"""Test PPM code lengths against a reference implementation, and language identification on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ranktide.llm.language import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)
from ranktide.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

TRAINING_SAMPLES = [
    ("the cat sat on the mat and the dog sat on the log", "en"),
    ("the end of the story", "en"),
    ("the end of the story", "en"),
    ("die Katze saß auf der Matte und der Hund daneben", "de"),
    ("nothing is learned from this", None),
    ("12345", "xx"),
    (None, "yy"),
]


def create_labelled_df(spark, samples=TRAINING_SAMPLES):
    rows = [(None if i == 0 else i, *sample) for i, sample in enumerate(samples)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def compute_reference_bits(
    training_texts: list[str], text: str, order: int, min_count: int = 1
) -> float:
    """Return the code length in bits under PPM method C, tracking each excluded byte explicitly."""
    counts = defaultdict(Counter)
    for sample in training_texts:
        data = b"\xff" * order + sample.encode()
        for i in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[i - depth : i]][data[i]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = {
                byte: count
                for byte, count in counts[data[i - depth : i]].items()
                if count >= min_count
            }
            if not byte_counts:
                continue
            total_count = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(total_count / byte_counts.get(data[i], len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference(spark, order):
    model = train_language_model(create_labelled_df(spark), order)
    texts = ["the cat", "", "der Hund saß", "zzz 漢字 the\x00", "t"]
    assert model.languages == ("de", "en")
    for text, actual in zip(texts, model.coder.code_lengths(pa.array(texts))):
        training_sets = (
            [sample for sample, label in TRAINING_SAMPLES if label == lang]
            for lang in model.languages
        )
        assert actual.tolist() == pytest.approx(
            [compute_reference_bits(samples, text, order) for samples in training_sets]
        )


def test_pruned_tree_matches_reference_without_rare_ngrams(spark):
    samples = TRAINING_SAMPLES[:3]
    bits = train_language_model(
        create_labelled_df(spark, samples), 3, max_grams=30
    ).coder.code_lengths(pa.array(["the cat"]))[0, 0]
    candidates = [
        compute_reference_bits([text for text, _ in samples], "the cat", 3, min_count)
        for min_count in range(2, 12)
    ]
    assert any(bits == pytest.approx(candidate) for candidate in candidates)


def test_edge_case_texts(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "the dog", "der Hund", "42"])
    model = train_language_model(create_labelled_df(spark))
    predictions = collect_by_id(identify_languages(docs, model))
    assert {
        doc_id for doc_id, row in predictions.items() if row[1:] == ("und", 0.0, None)
    } == {0, 1, 2, 3, 10}
    assert (predictions[8].lang, predictions[9].lang) == ("en", "de")
    assert all(0 <= row.score <= 1 for row in predictions.values())
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert {8, 9} <= set(collect_by_id(filtered_df)) <= {4, 5, 8, 9}


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    model = train_language_model(
        create_labelled_df(spark, [("same text", lang) for lang in ("c", "a", "b")])
    )
    docs = documents(spark, ["same", "same"], [None, None])
    assert [row[1:3] for row in identify_languages(docs, model).collect()] == [
        ("a", pytest.approx(1 / 3))
    ] * 2
    assert filter_identified_languages(docs, model).count() == 0


def test_empty_training_set_or_input(spark):
    empty_model = train_language_model(create_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), empty_model).first().lang
        == "und"
    )
    assert list(
        collect_by_id(
            filter_identified_languages(documents(spark, ["text", "1"]), empty_model)
        )
    ) == [0]
    assert (
        identify_languages(
            documents(spark, []), train_language_model(create_labelled_df(spark))
        ).collect()
        == []
    )


def test_accuracy_with_small_training_sample(spark):
    docs = spark.read.parquet(str(get_sample_folder() / "documents.parquet"))
    predictions = collect_by_id(
        identify_languages(
            docs, train_language_model(docs, sample_bytes=40_000, max_grams=8_000)
        )
    )
    assert sum(
        predictions[doc["doc_id"]].lang == doc["lang"]
        for doc in read_sample_rows("documents")
    ) >= 0.95 * len(predictions)


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    docs = read_sample_rows("documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.99 * len(held_out)
