"""Consumers of the message topic."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from ranktide.functions.paths import parse_run_from_output_path
from ranktide.functions.times import hour_key
from ranktide.operators import messages
from ranktide.operators.skew import first_per_key, join_summary
from ranktide.schemas import MESSAGE_LOG
from ranktide.sources.folders import SharedPath
from ranktide.sources.hourly_table import HourlyTable, hours_of
from ranktide.sources.workspace import materialize
from ranktide.streaming.job import StreamJob

Sender = Callable[[DataFrame], None]

_OFFSET_COLUMNS = ("partition_id", "msg_offset")
_DELIVERED_SCHEMA = (
    "partition_id bigint, msg_offset bigint, appended_at timestamp_ntz, feed_id bigint, text string, "
    "output_path string, hour_key string"
)
_PROCESSED_OFFSETS_SCHEMA = "partition_id bigint, msg_offset bigint, hour_key string"
_UNKNOWN_RUN = "unknown"


def make_text_sender(connect: Callable[[], Callable[[str], None]]) -> Sender:
    """Create a sender for a chat client. ``connect`` runs once per task and returns a function that sends one text.

    A single task sends all texts of a broker partition, in offset order. As with any consumer, this ordering
    guarantee limits parallelism.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        send = None
        for row in rows:
            send = send or connect()
            send(row["text"])

    def send_batch(valid: DataFrame) -> None:
        ordered = (
            valid.select(*_OFFSET_COLUMNS, "text")
            .repartition("partition_id")
            .sortWithinPartitions(*_OFFSET_COLUMNS)
        )
        ordered.foreachPartition(send_partition)

    return send_batch


class DeliveryJob(StreamJob):
    """Delivers each valid message of a ``message_log`` stream to ``sender``, or to the ``outbox`` table by default.

    Partitions resume from the consumer group's offsets in ``commits``. Delivery is at-least-once: a record is marked
    as ``handled`` only after it is delivered or written to ``rejects``. The outbox ignores duplicates.
    """

    def __init__(
        self,
        folder: SharedPath,
        commits: DataFrame,
        sender: Sender | None = None,
        group: str = messages.SENDER_GROUP,
    ):
        super().__init__(folder)
        self.outbox = HourlyTable(folder / "outbox", _DELIVERED_SCHEMA, _OFFSET_COLUMNS)
        self.rejects = HourlyTable(
            folder / "rejects",
            f"{MESSAGE_LOG}, reason string, hour_key string",
            _OFFSET_COLUMNS,
        )
        self.handled = HourlyTable(
            folder / "handled", _PROCESSED_OFFSETS_SCHEMA, _OFFSET_COLUMNS
        )
        self._sender = sender
        group_commits = commits.where(
            (col("group_name") == group) & (col("topic") == messages.DIGEST_TOPIC)
        )
        self._resume_points = messages.committed_offsets(group_commits).select(
            "partition_id", "next_offset"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_topic_with_hour_key(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hours = hours_of(batch)
        pending = join_summary(
            self.handled.absent_from(batch, hours),
            self._resume_points,
            ["partition_id"],
            "left",
        ).where(col("next_offset").isNull() | (col("msg_offset") >= col("next_offset")))
        with self.scratch() as scratch:
            records = materialize(
                messages.decode_records(messages.deduplicate_records(pending)), scratch
            )
            is_reject = col("route") == messages.REJECT
            valid = records.where(~is_reject).select(*self.outbox.columns)
            rejects = records.where(is_reject)
            has_valid = not valid.isEmpty()
            has_rejects = not rejects.isEmpty()
            if has_valid and self._sender:
                self._sender(valid)
            elif has_valid:
                self.outbox.append(self.outbox.absent_from(valid, hours))
            if has_rejects:
                self.rejects.append(self.rejects.absent_from(rejects, hours))
            if has_valid or has_rejects:
                self.handled.append(records)


class DeduplicateDigestsJob(StreamJob):
    """Deduplicates a ``message_log`` stream, keeping the first digest per feed and ``output_path``.

    The ``outbox`` also serves as the deduplication state and never expires. It is partitioned by the run hour parsed
    from the path, so each batch is checked against only a few partitions.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.outbox = HourlyTable(
            folder / "outbox", _DELIVERED_SCHEMA, key=("feed_id", "output_path")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        digests = messages.decode_feed_messages(stream).where(
            col("route") == messages.DIGEST
        )
        run_hour = coalesce(
            hour_key(parse_run_from_output_path(col("output_path"))), lit(_UNKNOWN_RUN)
        )
        return digests.withColumn("hour_key", run_hour).select(*self.outbox.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.scratch() as scratch:
            self.outbox.append_new(
                materialize(
                    first_per_key(batch, self.outbox.key, messages.LOG_ORDER), scratch
                )
            )


class ArchiveJob(StreamJob):
    """Archives the topic's raw records, deduplicated, to preserve them beyond the broker's retention period."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.archive = HourlyTable(
            folder / "archive", f"{MESSAGE_LOG}, hour_key string", _OFFSET_COLUMNS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_topic_with_hour_key(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.archive.append_new(messages.deduplicate_records(batch))


def _filter_topic_with_hour_key(stream: DataFrame) -> DataFrame:
    topic_records = stream.where(col("topic") == messages.DIGEST_TOPIC)
    return topic_records.withColumn("hour_key", hour_key(col("appended_at")))
