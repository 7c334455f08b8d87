"""Data quality jobs that deduplicate producer retries and monitor dropped records."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, sha2, unhex, unix_micros

from reelmood.operators.messages import hourly_funnel, judge_raw_messages
from reelmood.sources.tables import SnapshotTable
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, Broker
from reelmood.streaming.runner import (
    MicroBatch,
    StreamJob,
    each_batch,
    materialize_aggregate,
)

HEALTH_SCHEMA = (
    "hour_start timestamp, messages bigint, unreadable bigint, documents bigint, invalid bigint, "
    "unreviewed bigint, passed bigint"
)


def drop_retries(
    broker: Broker, clean_topic: str, checkpoint: str, topic: str = CLASSIFIED_TOPIC
) -> StreamJob:
    """Deduplicate non-null messages by ``sent_at`` and value, and forward them to ``clean_topic``.

    Retries can arrive arbitrarily late, so a 32-byte digest of each distinct message stays in state indefinitely.
    """
    messages = broker.stream(topic).filter(col("msg_value").isNotNull())
    digest = unhex(sha2(concat_ws(" ", unix_micros("sent_at"), "msg_value"), 256))
    hashed_messages = messages.select(
        "message_id", "sent_at", "msg_value", "headers", digest.alias("delivery")
    )
    is_first = arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    deduplicated_messages = hashed_messages.filter(is_first("delivery")).dropDuplicates(
        ["delivery"]
    )

    def publish_batch(batch: MicroBatch) -> None:
        broker.publish(clean_topic, batch.rows, batch.name)

    return each_batch(
        deduplicated_messages, publish_batch, checkpoint, large_state=True
    )


def health_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of hourly counts written by ``monitor_raw_topic``."""
    return SnapshotTable(spark, path, HEALTH_SCHEMA)


def monitor_raw_topic(
    broker: Broker, table: SnapshotTable, checkpoint: str, topic: str = RAW_TOPIC
) -> StreamJob:
    """Count the raw records that reach the classifier, and dropped records by reason, per hour of ``sent_at``."""
    raw_messages = broker.stream(topic).select("sent_at", "msg_value")
    return materialize_aggregate(
        hourly_funnel(judge_raw_messages(raw_messages)), table, checkpoint
    )


def _is_first_in_batch(deliveries: pa.Array) -> pa.Array:
    """Flag the first occurrence of each digest within an Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so a retry storm of one message would
    otherwise skew a single task.
    """
    return pc.equal(
        pc.index_in(deliveries, value_set=deliveries), np.arange(len(deliveries))
    )
