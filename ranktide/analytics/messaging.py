"""Health metrics for the message topic and its consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    size,
    struct,
    when,
)

from ranktide.functions.times import MINUTE, floor_time
from ranktide.operators import messages
from ranktide.operators.skew import with_running_aggregate
from ranktide.sources.workspace import materialize

_OFFSETS_PER_BLOCK = 4096


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending record count and oldest pending timestamp per consumer group and partition.

    Offsets have gaps, so records must be counted. Counts are pre-aggregated per offset block and shared by all
    groups; each group only scans individual records in the block containing its committed offset.
    """
    partition_key = ["topic", "partition_id"]
    blocks = (
        log.select(*messages.RECORD_KEY, "appended_at")
        .groupBy(
            *partition_key, floor(col("msg_offset") / _OFFSETS_PER_BLOCK).alias("block")
        )
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("appended_at").alias("oldest"),
            collect_set(struct("msg_offset", "appended_at")).alias("records"),
        )
    )
    committed = messages.committed_offsets(commits)
    consumer_offsets = (
        committed.select("group_name", "topic")
        .distinct()
        .join(log.select(*partition_key).distinct(), "topic")
        .join(committed, ["group_name", *partition_key], "left")
    )
    next_offset = col("next_offset")
    pending_times = F.filter(
        "records", lambda record: record["msg_offset"] >= next_offset
    )["appended_at"]
    backlog = (
        when(
            next_offset > col("last_offset"),
            _backlog_struct(lit(0), lit(None).cast("timestamp_ntz")),
        )
        .when(
            next_offset > col("first_offset"),
            _backlog_struct(size(pending_times), array_min(pending_times)),
        )
        .otherwise(_backlog_struct(size("records"), col("oldest")))
    )
    return (
        blocks.join(consumer_offsets, partition_key)
        .withColumn("waiting", backlog)
        .groupBy("group_name", *partition_key, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum("waiting.records").alias("pending"),
            F.min("waiting.since").alias("oldest_pending_at"),
        )
    )


def find_alert_outages(log: DataFrame) -> DataFrame:
    """Group each feed's consecutive failure alerts into outages, taking the recovery time from the next digest."""
    decoded = messages.decode_feed_messages(log).select(
        "feed_id", *messages.LOG_ORDER, "route"
    )
    records = materialize(decoded.distinct())
    digest = when(col("route") == messages.DIGEST, struct(*messages.LOG_ORDER))
    minute = floor_time(col("appended_at"), MINUTE)
    with_recovery = with_running_aggregate(
        records,
        "recovery",
        F.min,
        digest,
        keys=["feed_id"],
        order=messages.LOG_ORDER,
        backwards=True,
        stretch=minute,
    )
    outages = materialize(
        with_recovery.where(col("route") == messages.ALERT)
        .groupBy("feed_id", "recovery")
        .agg(
            count("*").alias("alerts"),
            F.min("appended_at").alias("first_alert_at"),
            F.max("appended_at").alias("last_alert_at"),
            F.min(struct(*messages.LOG_ORDER)).alias("first_alert"),
        )
    )
    order = ["first_alert_at", "first_alert"]
    return with_running_aggregate(
        outages, "earlier", F.sum, lit(1), keys=["feed_id"], order=order
    ).select(
        "feed_id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("outage_no"),
        "alerts",
        "first_alert_at",
        "last_alert_at",
        col("recovery.appended_at").alias("recovered_at"),
    )


def _backlog_struct(record_count: Column, oldest_ts: Column) -> Column:
    return struct(record_count.alias("records"), oldest_ts.alias("since"))
