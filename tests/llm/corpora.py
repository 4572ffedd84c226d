"""Small synthetic corpora for tests."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "a\x00b",
    "😀 ünï\u00a0cödé 漢字",
    "x" * 100_000,
]

# Column names that the operators also use, to test for name collisions.
CONFLICTING_COLUMNS = "key row node position size words lot score found scan spans known count rank bucket host".split()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with three partitions and conflicting columns. ``ids`` defaults to the text indices."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(get_sample_folder(scale) / f"{table}.parquet").to_pylist()


def get_sample_folder(scale: str = "sf0.01") -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "ghijklmnop")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
