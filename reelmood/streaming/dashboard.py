"""Consumers of the five result topics that maintain the live chart data and its history."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import snapshots
from reelmood.operators.results import RESULT_TOPICS
from reelmood.sources.tables import SnapshotTable
from reelmood.sources.topics import Broker, header
from reelmood.streaming.runner import StreamJob, append_files, materialize_aggregate

CHART_SCHEMA = "topic string, name string, value int, year int, sent_at timestamp"
HISTORY_SCHEMA = "message_id bigint, name string, topic string, sent_at timestamp, value int, batch bigint"


def chart_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table that backs the five dashboard charts."""
    return SnapshotTable(spark, path, CHART_SCHEMA)


def maintain_chart_table(
    broker: Broker, table: SnapshotTable, checkpoint: str
) -> StreamJob:
    """Update each chart to its topic's latest snapshot. Late-arriving snapshots never overwrite newer ones."""
    latest_snapshots = snapshots.latest_snapshots(
        snapshots.decode_snapshots(broker.stream(*RESULT_TOPICS))
    )
    points = snapshots.chart_points(latest_snapshots).select(
        "topic", "name", "value", "year", "sent_at"
    )
    return materialize_aggregate(points, table, checkpoint)


def record_history(broker: Broker, folder: str, checkpoint: str) -> StreamJob:
    """Append all snapshot entries to a Parquet table, with the source ``batch`` ID when available."""
    entries = snapshots.explode_snapshot_entries(
        snapshots.decode_snapshots(broker.stream(*RESULT_TOPICS))
    )
    history = entries.select(
        "message_id", "name", "topic", "sent_at", "value", header("batch", "bigint")
    )
    return append_files(history, "parquet", folder, checkpoint)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``record_history``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(str(folder))
