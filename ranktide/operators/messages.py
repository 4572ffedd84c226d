"""Build records for publishing and decode records consumed from the broker.

An outgoing record has the broker's ``key``, ``value`` and ``topic`` columns. It also includes its run, its ``kind``
and the ``source_id`` of the originating capture or file, so a restarted job can tell what it has already published.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from ranktide.functions.digests import (
    ALERT_TEXT,
    DigestTemplate,
    parse_digest_titles,
    render_digest,
)
from ranktide.functions.envelopes import (
    decode_envelope,
    decode_plain_text,
    encode_envelope,
)
from ranktide.functions.fields import null_if_empty
from ranktide.functions.paths import output_path, parse_run_from_output_path
from ranktide.functions.times import hour_key
from ranktide.operators.skew import first_per_key
from ranktide.schemas import RUN_KEY

# The JSON message topic, the legacy plain-text topic, and the chat sender's consumer group.
DIGEST_TOPIC = "recent_topics"
LEGACY_TOPIC = "kakao_alarm"
SENDER_GROUP = "kakao_message_server"

DIGEST = "digest"
ALERT = "alert"
LEGACY = "legacy"
REJECT = "reject"

RECORD_KEY = ("topic", "partition_id", "msg_offset")
LOG_ORDER = ("appended_at", "partition_id", "msg_offset")


def build_digest_records(runs: DataFrame) -> DataFrame:
    """Build one JSON digest record per run from its ``titles``."""
    run_ts = col("run_ts")
    value = encode_envelope(render_digest(run_ts, col("titles")), output_path(run_ts))
    return _build_records(runs, DIGEST, DIGEST_TOPIC, value)


def build_alert_records(runs: DataFrame) -> DataFrame:
    """Build one JSON failure alert record per run."""
    return _build_records(
        runs, ALERT, DIGEST_TOPIC, encode_envelope(lit(ALERT_TEXT), lit(None))
    )


def build_plain_text_records(runs: DataFrame, template: DigestTemplate) -> DataFrame:
    """Build one record per run for the legacy topic, with the digest of its ``titles`` as plain UTF-8 text."""
    text = render_digest(col("run_ts"), col("titles"), template)
    return _build_records(runs, LEGACY, LEGACY_TOPIC, text.cast("binary"))


def decode_records(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add each record's ``route``, and either its ``text`` and ``output_path`` or a rejection ``reason``."""
    topic = col("topic")
    decoded = when(topic == DIGEST_TOPIC, decode_envelope(col(value))).when(
        topic == LEGACY_TOPIC, decode_plain_text(col(value))
    )
    reason = when(topic.isin(DIGEST_TOPIC, LEGACY_TOPIC), col("reason")).otherwise(
        "other_topic"
    )
    route = (
        when(col("reason").isNotNull(), REJECT)
        .when(topic == LEGACY_TOPIC, LEGACY)
        .when(col("output_path").isNull(), ALERT)
        .otherwise(DIGEST)
    )
    # Unpack with a generator so that predicate pushdown does not duplicate the JSON parsing in downstream filters.
    return (
        records.select("*", inline(array(decoded)))
        .withColumn("reason", reason)
        .withColumn("route", route)
    )


def deduplicate_records(message_log: DataFrame) -> DataFrame:
    """Deduplicate records that were fetched more than once, by topic, partition and offset."""
    return message_log.dropDuplicates(list(RECORD_KEY))


def decode_feed_messages(message_log: DataFrame) -> DataFrame:
    """Decode messages from known feeds, keeping only valid digests and alerts."""
    feed_records = message_log.where(
        (col("topic") == DIGEST_TOPIC) & col("feed_id").isNotNull()
    )
    return decode_records(feed_records).where(col("route") != REJECT)


def recover_boards(message_log: DataFrame) -> DataFrame:
    """Recover each run's ordered titles from its most recently published digest."""
    digests = (
        decode_feed_messages(message_log)
        .withColumn("run_ts", parse_run_from_output_path(col("output_path")))
        .where(col("run_ts").isNotNull())
    )
    latest_digests = first_per_key(digests, RUN_KEY, [desc(name) for name in LOG_ORDER])
    lines = latest_digests.select(
        *RUN_KEY, posexplode(parse_digest_titles(col("text"))).alias("at", "title")
    )
    return lines.select(
        *RUN_KEY,
        (col("at") + 1).alias("position"),
        null_if_empty(col("title")).alias("title"),
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if an earlier one was higher."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", "topic", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def _build_records(runs: DataFrame, kind: str, topic: str, value: Column) -> DataFrame:
    return runs.select(
        lit(None).cast("binary").alias("key"),
        value.alias("value"),
        lit(topic).alias("topic"),
        *RUN_KEY,
        lit(kind).alias("kind"),
        "source_id",
        hour_key(col("run_ts")).alias("hour_key"),
    )
