"""Queries over the message log."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.analytics import messaging
from ranktide.operators import messages
from ranktide.plans import publishing
from ranktide.sources.inputs import read_table, ensure_min_partitions
from ranktide.sources.workspace import new_temp_folder


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record and route it to the digest, alert, legacy or reject output."""
    routed = publishing.route_messages(
        read_table(spark, data_dir, "message_log"), new_temp_folder(spark, "routes")
    )
    return routed.select(*messages.RECORD_KEY, "route", "reason", "text", "output_path")


def boards_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lost leaderboards from published digests."""
    return messages.recover_boards(
        ensure_min_partitions(read_table(spark, data_dir, "message_log"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and oldest pending message timestamp per consumer group and partition."""
    message_log = read_table(spark, data_dir, "message_log")
    return messaging.consumer_lag(
        message_log, read_table(spark, data_dir, "consumer_commits")
    )


def alert_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's failure alerts into outages with their recovery times."""
    return messaging.find_alert_outages(
        ensure_min_partitions(read_table(spark, data_dir, "message_log"))
    )
