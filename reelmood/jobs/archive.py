"""Jobs that compact the text archives and recover results from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelmood.jobs.messaging import publish_results
from reelmood.operators.messages import check_classified, select_valid_movies
from reelmood.schemas import MOVIE_COLUMNS
from reelmood.sources.archive import (
    validate_legacy_lines,
    last_archived_batch,
    read_archive,
)
from reelmood.sources.tables import IncrementalTable, PartitionedTable
from reelmood.sources.topics import CLASSIFIED_TOPIC, EARLIEST, Broker
from reelmood.streaming.runner import StreamJob
from reelmood.streaming.running_results import publish_running_results
from reelmood.workspace import cached


def daily_movie_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the typed table of archived movies, partitioned by UTC day."""
    return PartitionedTable(
        spark, path, f"day date, batch_at timestamp, {MOVIE_COLUMNS}", "day"
    )


def rejected_line_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of archive lines without a valid movie, partitioned by UTC day."""
    return PartitionedTable(
        spark, path, "day date, path string, line string, reason string", "day"
    )


def compact_old_archive(
    lines: DataFrame, movie_table: PartitionedTable, reject_table: PartitionedTable
) -> None:
    """Compact the small files of a legacy archive into a few files per day.

    A rerun overwrites, in both tables, only the day partitions for which the input has a committed line.
    """
    rejected_line = when(col("movie").isNull(), col("line"))
    with cached(
        validate_legacy_lines(lines).withColumn("line", rejected_line)
    ) as validated:
        days = [day for (day,) in validated.select("day").distinct().collect()]
        movie_table.replace_partitions(
            select_valid_movies(validated, "day", "batch_at"), days
        )
        reject_table.replace_partitions(
            validated.filter(col("movie").isNull()).select(
                "day", "path", "line", "reason"
            ),
            days,
        )


class CompactedArchive:
    """An archive written by ``archive_topic``, compacted into typed ``movies`` and ``rejects`` tables at ``path``."""

    def __init__(self, spark: SparkSession, folder: str, path: str):
        self.spark, self.folder = spark, folder
        self.movies = IncrementalTable(spark, f"{path}/movies", MOVIE_COLUMNS)
        self.rejects = IncrementalTable(
            spark, f"{path}/rejects", "msg_value string, reason string"
        )
        self._stored_files: set[str] = set()

    def compact(self) -> int | None:
        """Compact all committed lines into the two tables and return the id of the last batch included.

        The first call overwrites the tables. Committed files are immutable, so later calls read only the new files
        and append their rows, as long as both tables can be extended.
        """
        while True:
            batch_id, lines = last_archived_batch(
                self.spark, self.folder
            ), read_archive(self.spark, self.folder)
            # Retry if the archive grew in the meantime: the batch id must match exactly these lines.
            if batch_id == last_archived_batch(self.spark, self.folder):
                break
        files = {file.rpartition("/")[2] for file in lines.inputFiles()}
        # Mark files as stored only after both writes succeed, so a failure makes the next call overwrite the tables.
        stored_files, self._stored_files = self._stored_files, set()
        if not (
            stored_files
            and stored_files <= files
            and self.movies.can_extend()
            and self.rejects.can_extend()
        ):
            self._store(lines, IncrementalTable.replace)
        elif new_files := sorted(files - stored_files):
            self._store(
                lines.filter(col("_metadata.file_name").isin(new_files)),
                IncrementalTable.extend,
            )
        self._stored_files = files
        return batch_id

    def _store(
        self, lines: DataFrame, write: Callable[[IncrementalTable, DataFrame], None]
    ) -> None:
        is_rejected = col("movie").isNull()
        validated = check_classified(lines).withColumn(
            "msg_value", when(is_rejected, col("msg_value"))
        )
        with cached(validated):
            write(self.movies, select_valid_movies(validated).hint("rebalance"))
            write(
                self.rejects,
                validated.filter(is_rejected)
                .select("msg_value", "reason")
                .hint("rebalance"),
            )


def recover_results(
    archive: CompactedArchive,
    archive_checkpoint: str,
    broker: Broker,
    checkpoint: str,
    topic: str = CLASSIFIED_TOPIC,
) -> StreamJob:
    """Recover the job for the five running results when its state is lost and the topic no longer has all messages.

    Compacts the archive, restores the per-name totals from its movies into the new ``checkpoint``, and resumes the
    topic from the end of the archive, as recorded in the archiving job's checkpoint.
    """
    batch_id = archive.compact()
    start_position = (
        EARLIEST
        if batch_id is None
        else broker.position_after(archive_checkpoint, batch_id)
    )
    return publish_running_results(
        broker, checkpoint, topic, start_position, archive.movies.read()
    )


def rebuild_results(lines: DataFrame, broker: Broker) -> None:
    """Recompute and publish the five results from a legacy archive after the streaming state is lost."""
    publish_results(select_valid_movies(validate_legacy_lines(lines)), broker)


def replay_archive(folder: str, broker: Broker, topic: str = CLASSIFIED_TOPIC) -> None:
    """Republish every message archived by ``archive_topic``, exactly as it was first sent."""
    broker.publish(topic, read_archive(broker.spark, folder))
