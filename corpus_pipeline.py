"""Five-stage pipeline that turns raw documents into an ordered training sequence.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. Nulls, duplicate rows and empty tables are handled as documented by each operator.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ranktide.llm.credentials import redact_secrets
from ranktide.llm.curriculum import Mixture, diverging_tiers, training_order
from ranktide.llm.decontamination import drop_contaminated
from ranktide.llm.language import filter_identified_languages, train_language_model
from ranktide.llm.near_duplicates import drop_near_duplicates
from ranktide.llm.tables import read_corpus_table
from ranktide.llm.words import count_words
from ranktide.session import build_session
from ranktide.sources.workspace import materialize, scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the document labels and drop texts that match no language or have no letters."""
    return filter_identified_languages(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact copies and near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with its ``epoch`` and ``position``, in training order."""
    return training_order(docs, count_words("text"), Mixture(diverging_tiers))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage is materialized to shared storage, so losing an executor only requires recomputing part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus-pipeline") as scratch_dir:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = materialize(
                stage(spark, docs, sf_dir),
                scratch_dir if stage_number < len(STAGES) else None,
            )
        return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Write the training sequence of a corpus as Parquet files, in order."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).orderBy("position").write.parquet(
        arguments.output
    )
