"""Run streaming jobs, with micro-batch identifiers that are stable across restarts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmood.sources.tables import SnapshotTable
from reelmood.workspace import default_settings

DEFAULT_INTERVAL = "2 seconds"
# Use RocksDB to keep unbounded state off the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``name`` is unique and stable across replays."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that can be started, stopped and resumed from its checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start the query. ``settings`` apply only to this query and never override explicit session config."""
        spark_context = self.spark.sparkContext
        query_conf = dict(self.settings)
        if spark_context.master.startswith("local"):
            # Every batch processes every state partition, and Spark's default of 200 is sized for a cluster.
            query_conf["spark.sql.shuffle.partitions"] = str(
                spark_context.defaultParallelism
            )
        with default_settings(self.spark, query_conf):
            return self.writer.trigger(**trigger).start()


def each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamJob:
    """Build a job that calls ``handler`` on each micro-batch of ``stream``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so prefix them with the checkpointed query ID to keep names unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(process_batch)
    )
    return StreamJob(
        stream.sparkSession, writer, ROCKSDB_STATE_CONF if large_state else {}
    )


def materialize_aggregate(
    aggregate: DataFrame, table: SnapshotTable, checkpoint: str
) -> StreamJob:
    """Build a job that overwrites ``table`` with the complete output of a small aggregate after each batch."""
    return each_batch(
        aggregate, lambda batch: table.replace(batch.rows), checkpoint, "complete"
    )


def append_files(
    stream: DataFrame, file_format: str, folder: str, checkpoint: str
) -> StreamJob:
    """Build a job that appends each batch to ``folder``. The file sink's metadata log ensures exactly-once output."""
    writer = stream.writeStream.format(file_format).options(
        path=str(folder), checkpointLocation=str(checkpoint)
    )
    return StreamJob(stream.sparkSession, writer)


def start(*jobs: StreamJob, interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Run jobs concurrently until stopped, with a processing-time trigger of ``interval``."""
    return [job.start(processingTime=interval) for job in jobs]


def drain(*jobs: StreamJob) -> None:
    """Run jobs sequentially, each until it has processed all input available when it started."""
    for job in jobs:
        query = job.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
