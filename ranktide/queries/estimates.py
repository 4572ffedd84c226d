"""Approximate aggregation and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import sketches
from ranktide.learning import anomalies, forecasts, shapes, suggestions
from ranktide.plans import reporting
from ranktide.sources.inputs import read_table
from ranktide.sources.workspace import new_temp_folder

DEFAULT_CUTOFF = datetime(2024, 3, 1)


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title counts per hour, per day and overall from stored hourly sketches."""
    history = read_table(spark, data_dir, "topic_history")
    return sketches.distinct_titles(
        reporting.store_title_sketches(
            history, new_temp_folder(spark, "title-sketches")
        )
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent titles across all feeds without counting every title."""
    return sketches.find_frequent_titles(read_table(spark, data_dir, "topic_history"))


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion latency per hour, including how many rows miss the ten-minute interval."""
    return sketches.summarize_load_delays(read_table(spark, data_dir, "topic_history"))


def predict_title_survival(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each title listed at or after ``cutoff`` is on the list an hour later."""
    return forecasts.predict_survival(
        read_table(spark, data_dir, "topic_history"), cutoff
    )


def forecast_rank(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the rank 30 minutes ahead for each title listed at or after ``cutoff``."""
    return forecasts.forecast_rank(read_table(spark, data_dir, "topic_history"), cutoff)


def cluster_stay_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group longer title sessions into four clusters by rank trajectory."""
    return shapes.cluster_session_shapes(read_table(spark, data_dir, "topic_history"))


def detect_unnatural_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous sessions that suggest a title was artificially promoted or removed."""
    return anomalies.detect_anomalous_trends(
        read_table(spark, data_dir, "topic_history")
    )


def suggest_incoming_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which titles trending on other feeds each feed is likely to list next."""
    history = read_table(spark, data_dir, "topic_history")
    return suggestions.suggest_incoming_titles(
        history, read_table(spark, data_dir, "feeds")
    )
