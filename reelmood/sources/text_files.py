"""Read directories of whole text files, one row per file.

Spark's built-in readers silently skip empty files and names that start with an underscore. Both are valid
corpus documents, and an empty catalog dump should be reported. Tasks therefore list and read files directly, on
any file system that Arrow supports (local or mounted, ``hdfs://``, ``s3://``, ``gs://``, ``abfs://``).
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reelmood.sources.folders import Folder
from reelmood.workspace import truncate_lineage

FILE_SCHEMA = "path string, content string"
ENTRY_SCHEMA = "path string, is_file boolean, size bigint"
BATCH_CHARACTERS = 16 * 2**20
TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 * 2**10


def read_text_files(
    spark: SparkSession, folder: str, path_pattern: str = ""
) -> DataFrame:
    """Read ``folder`` recursively, returning each file's relative ``path`` and UTF-8 ``content``.

    Only files and subdirectories whose path matches the regex ``path_pattern`` are opened. Names that start
    with a dot are skipped. Invalid UTF-8 bytes become replacement characters. Subdirectories at each depth
    are listed in parallel, and the number of read tasks scales with the total file size.
    """
    root_uri = re.sub(r"\As3[an]:", "s3:", Folder(spark, folder).uri())
    parallelism = spark.sparkContext.defaultParallelism
    files_by_depth = []
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    folder_count = 1
    total_bytes = 0
    while folder_count:
        partitioned_folders = folders.repartition(
            min(parallelism, folder_count), "path"
        )
        entries = partitioned_folders.mapInArrow(
            partial(_list_folders, root_uri), ENTRY_SCHEMA
        )
        entries = truncate_lineage(entries.filter(col("path").rlike(path_pattern)))
        folder_count, level_bytes = entries.agg(
            count_if(~col("is_file")), F.sum(col("size") + FILE_OPEN_COST_BYTES)
        ).first()
        folders = entries.filter(~col("is_file")).select("path")
        total_bytes = total_bytes + (level_bytes or 0)
        files_by_depth.append(entries.filter("is_file").select("path"))
    paths = reduce(DataFrame.union, files_by_depth).repartition(
        max(parallelism, total_bytes // TASK_BYTES), "path"
    )
    return paths.mapInArrow(partial(_read_files, root_uri), FILE_SCHEMA)


def _list_folders(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = _open_file_system(address)
    for path in _iter_paths(batches):
        visible_entries = (
            entry
            for entry in file_system.get_file_info(fs.FileSelector(path))
            if not entry.base_name.startswith(".")
        )
        if rows := [
            {"path": entry.path, "is_file": entry.is_file, "size": entry.size or 0}
            for entry in visible_entries
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _read_files(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = _open_file_system(address)
    rows = []
    buffered_chars = 0
    for path in _iter_paths(batches):
        with file_system.open_input_stream(path, compression=None) as file:
            rows.append(
                {"path": path, "content": file.read().decode("utf-8", "replace")}
            )
        buffered_chars += len(rows[-1]["content"])
        if buffered_chars >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _open_file_system(address: str) -> fs.FileSystem:
    file_system, path = fs.FileSystem.from_uri(address)
    return fs.SubTreeFileSystem(path, file_system)
