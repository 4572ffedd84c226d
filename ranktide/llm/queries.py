"""Corpus queries: each takes ``(spark, data_dir)`` and runs one operator on a full table with production settings.

Texts and lists are replaced with digests so that two runs over a corpus are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    concat,
    crc32,
    get,
    sha2,
    sort_array,
)

from ranktide.llm import credentials, personal_data
from ranktide.llm.curriculum import Mixture, diverging_tiers, plan_mixture
from ranktide.llm.decontamination import find_contamination
from ranktide.llm.language import identify_languages, train_language_model
from ranktide.llm.licenses import FAMILIES, scan_licenses
from ranktide.llm.near_duplicates import cluster_near_duplicates
from ranktide.llm.neighbours import find_nearest_neighbours
from ranktide.llm.repeats import remove_repeats
from ranktide.llm.spans import Detector, count_kind, format_spans
from ranktide.llm.tables import read_corpus_table
from ranktide.llm.url_filter import ALLOW, BLOCK, UrlRules, classify_urls
from ranktide.llm.words import count_words

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized curriculum, ordered by first use."""
    plan = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"),
        count_words("text"),
        Mixture(diverging_tiers),
    )
    taken = (col("size") * array_size("positions")).alias("taken")
    plan = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        get("positions", 0).alias("first_position"),
    )
    return plan.orderBy(asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    preds = identify_languages(
        docs, train_language_model(docs.where(~held_out))
    ).withColumnRenamed("lang", "lang_pred")
    return preds.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100, with distance as ``score``."""
    neighbours = find_nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0
    )
    return neighbours.withColumnRenamed("distance", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    overlap = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to ``keep`` in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's license family mentions (its *base* labels) and list any other notices it contains."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    families = [family.label for family in FAMILIES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["label"].isin(families))
    ).select(
        "doc_id",
        "n_words",
        array_size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        col("coverage").alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document when only the first occurrence of each 20-word window is kept."""
    deduplicated = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII in each document: email and network addresses, card and phone numbers, and IDs detected by context."""
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_spans(
        detections.withColumn("spans", concat("known", "discovered")),
        personal_data.DETECTORS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in each document: password assignments, access keys, long hex strings and random-looking tokens."""
    detections = credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_spans(detections, credentials.DETECTORS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against ``URL_RULES``. Pages that match no rule are allowed."""
    rules = UrlRules.publish(
        spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def _summarize_spans(
    detections: DataFrame, detectors: tuple[Detector, ...]
) -> DataFrame:
    """Return per-kind counts and a digest of the fixed-pattern spans, plus a formatted list of all spans."""
    return detections.select(
        "doc_id",
        *(
            count_kind("known", detector.kind).alias(f"n_{detector.kind}")
            for detector in detectors
        ),
        sha2(format_spans("known"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
