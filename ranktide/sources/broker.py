"""Kafka source and sink. Requires Spark's ``spark-sql-kafka`` package on the classpath.

Jobs never write to the broker directly. They append records to an outbox table, which can be checked for
duplicates, and the relay publishes each new record.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ranktide.functions.times import to_utc_ntz
from ranktide.operators.messages import DIGEST_TOPIC
from ranktide.sources.outputs import Outputs

FEED_HEADER = "feed_id"


def to_broker_records(outbox: DataFrame) -> DataFrame:
    """Convert outbox rows to Spark's Kafka sink schema. The key stays null, so the feed id is sent in a header."""
    header = struct(
        lit(FEED_HEADER).alias("key"),
        col("feed_id").cast("string").cast("binary").alias("value"),
    )
    return outbox.select("key", "value", "topic", array(header).alias("headers"))


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``message_log`` schema."""
    raw_feed_id = get(
        F.filter("headers", lambda header: header["key"] == FEED_HEADER), 0
    )["value"]
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("appended_at"),
        raw_feed_id.cast("string").try_cast("bigint").alias("feed_id"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def subscribe(
    spark: SparkSession, bootstrap_servers: str, topic: str = DIGEST_TOPIC
) -> DataFrame:
    """Stream a topic as ``message_log`` rows, starting at the earliest offset unless resuming from a checkpoint."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    return from_broker_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def relay_outbox(
    outputs: Outputs, options: Mapping[str, str], sink: str = "kafka", **trigger
) -> StreamingQuery:
    """Publish outbox records with at-least-once delivery.

    ``options`` are passed to the sink; Kafka requires ``kafka.bootstrap.servers``. Without a ``trigger``, the
    query processes the available records and stops.
    """
    outbox = outputs.outbox
    outbox.location.make_folder()
    reader = outbox.spark.readStream.schema(outbox.schema).option(
        "recursiveFileLookup", "true"
    )
    writer = (
        to_broker_records(reader.parquet(str(outbox.location)))
        .writeStream.format(sink)
        .options(**options)
    )
    checkpoint = str(outputs.folder / "relay_checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
