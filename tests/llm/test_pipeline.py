"""Test that the result of every pipeline stage is reflected in the final output."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_words,
    get_sample_folder,
)


def write_tables(folder, docs: list[dict], items: list[dict]) -> str:
    for name, rows in ("documents", docs), ("benchmark", items):
        table = pa.Table.from_pylist(
            rows, pq.read_schema(get_sample_folder() / f"{name}.parquet")
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["mine"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(generate_words(rng, 100)) for _ in range(40)]
    benchmark_text = " ".join(generate_words(rng, 30))
    # The token is not a real credential.
    text_with_secret = f"{' '.join(generate_words(rng, 100))} token={hashlib.sha1(b'made up').hexdigest()}"
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        f"{clean_texts[1]} wg",
        f"{benchmark_text} {' '.join(generate_words(rng, 50))}",
        *EDGE_CASE_TEXTS[:4],
    ]
    docs = [
        {"doc_id": i, "text": text, "lang": "xx" if i % 9 else None}
        for i, text in enumerate(texts)
    ]
    docs += [docs[2], {"doc_id": None, "text": " ".join(generate_words(rng, 100_000))}]
    folder = write_tables(tmp_path, docs, [{"item_id": 1, "text": benchmark_text}])

    stage_input = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = stage_input.dtypes
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stage_input, folder).write.parquet(f"{folder}/{name}")
        stage_input = spark.read.parquet(f"{folder}/{name}")
        assert stage_input.dtypes == expected_dtypes
        row_counts.append(stage_input.count())
    assert row_counts == [46, 43, 42, 42]

    actual = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert set(actual) == {*range(41), None}
    assert [actual[i].text for i in range(40)] == clean_texts and actual[
        40
    ].text.endswith(" [REDACTED]")
    assert all(
        (row.n_chars, row.key, row.epoch) == (len(row.text), "mine", 0)
        for row in actual.values()
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [2, 2, 3]),
        ("near_dedup", [-1, 0, 2, 3]),
        ("decontamination", [-1, 0, 1, 2, 2, 3]),
        ("secret_scan", [-1, 0, 1, 2, 2, 3]),
        ("source_mixing", [2, 2, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, tmp_path, name, expected):
    duplicate_doc = {"doc_id": 2, "text": "some words", "lang": "xx"}
    docs = [
        {},
        {"doc_id": 0},
        {"doc_id": 1, "text": ""},
        duplicate_doc,
        duplicate_doc,
        {"doc_id": 3, "text": "words " * 200_000},
    ]
    folder = write_tables(tmp_path, docs, [{}, {"item_id": 1, "text": ""}])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert (
        sorted(row.doc_id for row in result.fillna(-1, "doc_id").collect()) == expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
