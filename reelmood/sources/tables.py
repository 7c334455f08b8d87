"""Tables stored as plain directories of files.

Tables are never overwritten in place. Writes are staged in a hidden directory and committed with a single
rename, so a failed job leaves the table unchanged and active readers keep their files. Each table supports one
writer at a time. Readers supply the schema, so a table that has not been written yet reads as empty.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from reelmood.schemas import INPUT_TABLE_SCHEMAS
from reelmood.sources.folders import Folder

Schema = StructType | str

VERSION_PREFIX = "version="
# Number of its own versions that a long-running writer retains for in-flight readers.
VERSIONS_KEPT = 10
# Each write adds new files, so cap the writes per version to limit its file count.
WRITES_PER_VERSION = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


class AppendTable:
    """An append-only Parquet table with one subdirectory per write."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.folder = Folder(spark, path)
        self.schema = schema

    def append(self, rows: DataFrame, delivery: str | None = None) -> None:
        """Append ``rows``. ``delivery`` is an idempotency key: a write that reuses one is ignored."""
        self.folder.add(delivery or uuid4().hex, rows.write.format("parquet"))

    def append_if_any(self, rows: DataFrame, delivery: str) -> None:
        """Append ``rows`` only if non-empty. Rows are counted during the write to avoid an extra pass."""
        observation = Observation()
        with self.folder.staging() as staging_dir:
            rows.observe(observation, count("*").alias("rows")).write.parquet(
                staging_dir.path
            )
            if observation.get["rows"]:
                staging_dir.commit_as(self.folder / delivery)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        spark = self.folder.spark
        if not self.folder.exists():
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )


class _VersionedTable:
    """Base class for tables stored as numbered version directories."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def versions(self) -> list[str]:
        """List the version directory names, oldest first."""
        return [name for name in self.folder.names() if name.startswith(VERSION_PREFIX)]

    def _add_version(
        self, writer: DataFrameWriter, subfolders: Iterable[str] = ()
    ) -> Folder:
        latest_version = max(
            (int(name.removeprefix(VERSION_PREFIX)) for name in self.versions()),
            default=0,
        )
        name = f"{VERSION_PREFIX}{latest_version + 1:010d}"
        if not self.folder.add(name, writer, subfolders):
            raise FileExistsError(f"Another job is writing to {self.folder.path}")
        return self.folder / name


class SnapshotTable(_VersionedTable):
    """A table where each version is a full snapshot and reads return the latest one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema)
        self.file_format = file_format
        self._written: list[Folder] = []

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new snapshot. Versions written by other runs are never deleted."""
        self._written.append(self._add_version(rows.write.format(self.file_format)))
        if len(self._written) > VERSIONS_KEPT:
            self._written.pop(0).discard()

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        versions = self.versions()
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            (self.folder / versions[-1]).path, self.file_format, self.schema
        )


class IncrementalTable(SnapshotTable):
    """A Parquet table whose writer can append to its own latest version to avoid a full rewrite."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, schema)
        self._writes: list[Observation] = []

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new version."""
        observation = Observation()
        super().replace(rows.observe(observation, count("*").alias("rows")))
        self._writes = [observation]

    def can_extend(self) -> bool:
        """Return whether the latest version belongs to this writer and is below the write limit."""
        latest_paths = [
            (self.folder / version).path for version in self.versions()[-1:]
        ]
        return (
            0 < len(self._writes) < WRITES_PER_VERSION
            and self._written[-1].path in latest_paths
        )

    def extend(self, rows: DataFrame) -> None:
        """Atomically append ``rows`` to the version created by this writer's last ``replace``."""
        observation = Observation()
        self._written[-1].add(
            uuid4().hex,
            rows.observe(observation, count("*").alias("rows")).write.format("parquet"),
        )
        self._writes.append(observation)

    def rows_written(self) -> int:
        """Return the row count of this writer's latest version, from metrics observed at write time."""
        return sum(observation.get["rows"] for observation in self._writes)

    def read(self) -> DataFrame:
        """Read the latest version, including rows appended since the last ``replace``."""
        versions = self.versions()
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        return AppendTable(
            self.spark, (self.folder / versions[-1]).path, self.schema
        ).read()


class PublishedTable(SnapshotTable):
    """A snapshot table that hides old versions, so version-unaware readers can load its directory directly."""

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new snapshot and move previous versions to the ``_superseded`` subdirectory."""
        self._add_version(rows.write.format(self.file_format))
        for version in self.versions()[:-1]:
            (self.folder / version).commit_as(self.folder / "_superseded" / version)


class PartitionedTable(_VersionedTable):
    """A Parquet table with partition-level overwrites. Reads return the latest version of each partition."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema, column: str):
        super().__init__(spark, path, schema)
        self.column = column

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions, emptying any that have no ``rows``. Small partitions get one file each."""
        writer = (
            rows.hint("rebalance", self.column)
            .write.format("parquet")
            .partitionBy(self.column)
        )
        self._add_version(
            writer, (f"{self.column}={value}" for value in partition_values)
        )

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Supports partition pruning."""
        partition_paths = {
            partition: f"{self.folder.path}/{version}/{partition}"
            for version in self.versions()
            for partition in (self.folder / version).names()
        }
        empty_df = empty_dataframe(self.spark, self.schema)
        if not partition_paths:
            return empty_df
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*partition_paths.values()).select(*empty_df.columns)
