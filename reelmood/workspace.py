"""Storage for intermediate data that tolerates executor loss."""

import tempfile
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WHILE_STORING = {
    # Shuffle files are not needed after the write. By default, Spark keeps them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit off-heap memory use: Arrow batches of text are copied several times when transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelmood-")
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder, deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = Folder(spark, get_shared_folder(spark)) / f"reelmood-{uuid4().hex}"
    folder.create_until_exit()
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running streams."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to the shared folder, so that all downstream reads see the same data.

    Unlike ``checkpoint()``, writing Parquet allows column pruning and gives the planner the actual data size
    instead of an estimate that compounds with every join of an iterative job.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for multiple writes within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Truncates a DataFrame's lineage at every iteration and deletes obsolete checkpoints."""

    def __init__(self):
        self._copies: deque[Folder] = deque()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration. Only the two most recent checkpoints remain readable."""
        spark = rows.sparkSession
        self._copies.append(Folder(spark, create_scratch_folder(spark)))
        materialized = _materialize_to_parquet(rows, self._copies[-1].path)
        if len(self._copies) > 2:
            self._copies.popleft().discard()
        return materialized


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config defaults without overriding values already set on the session."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    with default_settings(rows.sparkSession, WHILE_STORING):
        rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
