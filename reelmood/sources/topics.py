"""Message topics backed by Kafka or by the file system.

Both backends return rows with ``MESSAGE_SCHEMA``. Publishing requires only ``msg_value``; the optional
``headers`` can record a message's lineage. Messages are never keyed. A stream starts at a position, which is
either ``earliest`` or an opaque, backend-specific string.
"""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    create_map,
    current_timestamp,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    shiftleft,
    transform,
    try_element_at,
)

from reelmood.sources.folders import Folder
from reelmood.sources.tables import AppendTable

RAW_TOPIC = "raw"
CLASSIFIED_TOPIC = "save"
EARLIEST = "earliest"
LATEST = "latest"

MESSAGE_SCHEMA = (
    "topic string, message_id bigint, sent_at timestamp, msg_key string, msg_value string, "
    "headers map<string,string>"
)
KAFKA_SCHEME = "kafka://"
# Per-core micro-batch size limits for a stream that is catching up on a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_MESSAGES_PER_CORE = 500_000


class Broker(ABC):
    """Interface for reading from and publishing to named topics."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in ``topics`` as a batch DataFrame."""

    @abstractmethod
    def stream(self, *topics: str, start: str = EARLIEST) -> DataFrame:
        """Read ``topics`` as a streaming DataFrame, beginning at position ``start``."""

    def position(self, topic: str, start: str) -> str:
        """Resolve ``start``, which may be ``latest``, to a stream position as of now."""
        return start

    @abstractmethod
    def position_after(self, checkpoint: str, batch_id: int) -> str:
        """Return the checkpointed position of a single-topic job at the end of batch ``batch_id``."""

    @abstractmethod
    def route(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish each row to the topic in its ``topic`` column.

        ``delivery`` is an idempotency key that lets a backend detect a replayed batch.
        """

    def publish(
        self, topic: str, messages: DataFrame, delivery: str | None = None
    ) -> None:
        """Publish every row to one topic."""
        self.route(messages.withColumn("topic", lit(topic)), delivery)


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Return a Kafka broker for ``kafka://host:port[,host:port]``, or else a folder broker rooted at ``address``."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(KAFKA_SCHEME))
    return FolderBroker(spark, address)


def headers(**values: Column) -> Column:
    """Build the ``headers`` column of an outgoing message."""
    map_args = (
        arg
        for name, value in values.items()
        for arg in (lit(name), value.cast("string"))
    )
    return create_map(*map_args).alias("headers")


def header(name: str, sql_type: str) -> Column:
    """Extract a message header as ``sql_type``, or null if it is missing or cannot be cast."""
    return try_element_at("headers", lit(name)).try_cast(sql_type).alias(name)


class FolderBroker(Broker):
    """A broker that stores topics as Parquet directories under ``root``. Writes are exactly-once per ``delivery``.

    ``mounts`` exposes external message logs as read-only topics. A log with a ``topic`` column
    can be mounted under several names.
    """

    def __init__(
        self, spark: SparkSession, root: str, mounts: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.root = Folder(spark, root)
        self.mounts = dict(mounts or {})

    def read(self, *topics: str) -> DataFrame:
        return self._gather(
            topics, lambda path: AppendTable(self.spark, path, MESSAGE_SCHEMA).read()
        )

    def stream(self, *topics: str, start: str = EARLIEST) -> DataFrame:
        return self._gather(topics, lambda path: self._follow(path, start))

    def position(self, topic: str, start: str) -> str:
        return (
            _position_after_files(self.read(topic).inputFiles())
            if start == LATEST
            else start
        )

    def position_after(self, checkpoint: str, batch_id: int) -> str:
        log_offset = json.loads(
            _read_checkpoint_offset(self.spark, checkpoint, batch_id)
        )["logOffset"]
        source_log = self.spark.read.json(
            f"{checkpoint}/sources/0", "path string, batchId bigint"
        )
        processed_files = (
            source_log.filter(col("batchId") <= log_offset).select("path").distinct()
        )
        return _position_after_files(path for (path,) in processed_files.collect())

    def publish(
        self, topic: str, messages: DataFrame, delivery: str | None = None
    ) -> None:
        topic_table = AppendTable(
            self.spark, self._own_folder(topic).path, MESSAGE_SCHEMA
        )
        topic_table.append(_with_message_metadata(messages).drop("topic"), delivery)

    def route(self, messages: DataFrame, delivery: str | None = None) -> None:
        delivery = delivery or uuid4().hex
        with self.root.staging() as staging_dir:
            _with_message_metadata(messages).write.partitionBy("topic").parquet(
                staging_dir.path
            )
            for partition in staging_dir.names():
                (staging_dir / partition).commit_as(
                    self._own_folder(partition.removeprefix("topic=")) / delivery
                )

    def _own_folder(self, topic: str) -> Folder:
        if topic in self.mounts:
            raise ValueError(
                f"Topic {topic!r} is a mounted log and cannot be published to"
            )
        return self.root / topic

    def _gather(
        self, topics: Sequence[str], load: Callable[[str], DataFrame]
    ) -> DataFrame:
        topics_by_path = defaultdict(list)
        for topic in topics:
            topics_by_path[
                self.mounts.get(topic) or self._own_folder(topic).path
            ].append(topic)
        message_logs = (
            load(path)
            .fillna({"topic": topic_names[0]})
            .filter(col("topic").isin(topic_names))
            for path, topic_names in topics_by_path.items()
        )
        return reduce(DataFrame.unionByName, message_logs)

    def _follow(self, path: str, start: str) -> DataFrame:
        folder = Folder(self.spark, path)
        if folder.is_file():
            # Spark streams directories and globs but not single files, so turn the file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        elif not folder.exists():
            folder.create()
        max_batch_bytes = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        messages = reader.parquet(path, recursiveFileLookup=True)
        # Filtering on the file name prunes files without opening them.
        return (
            messages
            if start == EARLIEST
            else messages.filter(~col("_metadata.file_name").isin(json.loads(start)))
        )


class KafkaBroker(Broker):
    """A broker backed by Kafka through the ``spark-sql-kafka`` connector.

    Spark's Kafka sink is at-least-once: a retried task or batch can produce duplicate messages.
    """

    def __init__(self, spark: SparkSession, servers: str):
        super().__init__(spark)
        self.servers = servers

    def read(self, *topics: str) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options(topics))
        )

    def stream(self, *topics: str, start: str = EARLIEST) -> DataFrame:
        max_batch_messages = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", max_batch_messages
        )
        return from_kafka_records(
            reader.load(format="kafka", **self.source_options(topics, start))
        )

    def position_after(self, checkpoint: str, batch_id: int) -> str:
        return _read_checkpoint_offset(self.spark, checkpoint, batch_id)

    def route(self, messages: DataFrame, delivery: str | None = None) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def source_options(
        self, topics: Sequence[str], start: str = EARLIEST
    ) -> dict[str, str]:
        """Return the Kafka source options. The connector resolves and checkpoints ``latest`` offsets itself."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "includeHeaders": "true",
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options. Writes must be acknowledged by all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from the partition and offset."""
    header_names = array_distinct("headers.key")
    header_values = transform(
        header_names,
        lambda name: F.filter("headers", lambda entry: entry["key"] == name)[0][
            "value"
        ].cast("string"),
    )
    return records.select(
        "topic",
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        map_from_arrays(header_names, header_values).alias("headers"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Kafka assigns new IDs and timestamps."""
    return _with_message_metadata(messages).select(
        "topic",
        col("msg_value").alias("value"),
        map_entries("headers")
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


def _read_checkpoint_offset(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    return (
        Folder(spark, f"{checkpoint}/offsets/{batch_id}").read_text().splitlines()[-1]
    )


def _position_after_files(files: Iterable[str]) -> str:
    """Encode a folder topic position as a JSON list of the preceding files' names, which are unique."""
    return json.dumps(sorted(file.rpartition("/")[2] for file in files))


def _with_message_metadata(messages: DataFrame) -> DataFrame:
    """Add missing metadata columns to outgoing rows. Forwarded messages keep their ID and timestamp."""
    # IDs increase from a random 62-bit base to avoid collisions between writes without coordination.
    defaults = {
        "topic": lit(None).cast("string"),
        "message_id": monotonically_increasing_id() + (uuid4().int % 2**62),
        "sent_at": current_timestamp(),
        "headers": lit(None).cast("map<string,string>"),
    }
    existing_columns = set(messages.columns)
    return messages.select(
        *(
            col(name) if name in existing_columns else default.alias(name)
            for name, default in defaults.items()
        ),
        lit(None).cast("string").alias("msg_key"),
        "msg_value",
    )
