"""Jobs that import and export raw movies as JSON files."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import catalog
from reelmood.operators.messages import (
    judge_raw_messages,
    explode_raw_documents,
    select_valid_movies,
)
from reelmood.schemas import RAW_MOVIE_SCHEMA
from reelmood.sources.tables import PublishedTable, SnapshotTable
from reelmood.sources.text_files import read_text_files
from reelmood.sources.topics import RAW_TOPIC, Broker
from reelmood.workspace import truncate_lineage


def unreadable_files_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of files that the last replay could not read."""
    return SnapshotTable(spark, path, "path string, reason string")


def replay_folder(
    folder: str, broker: Broker, error_table: SnapshotTable, topic: str = RAW_TOPIC
) -> DataFrame:
    """Replay every file under ``folder``, each read as one JSON document; see ``replay_catalogs``."""
    return replay_catalogs(
        read_text_files(broker.spark, folder), broker, error_table, topic
    )


def replay_catalogs(
    files: DataFrame, broker: Broker, error_table: SnapshotTable, topic: str = RAW_TOPIC
) -> DataFrame:
    """Publish the value of every catalog entry unchanged, whether valid or not, and return the entries.

    ``files`` has the ``path`` and ``content`` of each catalog dump. Files that are not JSON objects are recorded in
    ``error_table`` and do not fail the job.
    """
    validated = truncate_lineage(catalog.validate_catalogs(files))
    entries = catalog.catalog_entries(validated)
    broker.publish(topic, entries)
    error_table.replace(catalog.unreadable_catalogs(validated))
    return entries


def export_folder(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the export table for raw movies. It uses JSON Lines, which can be written and read in parallel."""
    return PublishedTable(spark, path, RAW_MOVIE_SCHEMA, "json")


def export_raw_movies(messages: DataFrame, export_table: SnapshotTable) -> None:
    """Overwrite the export with the valid raw movies in ``messages``, including those without reviews."""
    export_table.replace(
        select_valid_movies(explode_raw_documents(judge_raw_messages(messages)))
    )
