"""Queries over movie JSON in topics, catalog dumps and the legacy text archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from reelmood.jobs import archive, catalog, messaging
from reelmood.operators.messages import explode_rejects, split_documents
from reelmood.operators.results import RESULT_TOPICS
from reelmood.operators.snapshots import current_results
from reelmood.plans import inputs
from reelmood.sources.tables import read_table
from reelmood.sources.topics import CLASSIFIED_TOPIC, FolderBroker, header
from reelmood.workspace import create_scratch_folder


def split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON document in the raw topic, exploding messages that contain an array."""
    messages = read_table(spark, data_dir, "raw_messages").select(
        "message_id", "msg_value"
    )
    return split_documents(messages).drop("msg_value")


def quarantine_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid documents from the raw topic and return their rejection reasons."""
    quarantine_table = messaging.quarantine_table(spark, create_scratch_folder(spark))
    messaging.audit_raw_messages(
        read_table(spark, data_dir, "raw_messages"), quarantine_table
    )
    return explode_rejects(quarantine_table.read()).drop("msg_value")


def decode_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the classified topic into a typed movie table, quarantining invalid messages."""
    scratch_dir = create_scratch_folder(spark)
    movie_table = messaging.decoded_table(spark, f"{scratch_dir}/movies")
    quarantine_table = messaging.quarantine_table(spark, f"{scratch_dir}/quarantine")
    messaging.store_classified_messages(
        read_table(spark, data_dir, "classified_messages"),
        movie_table,
        quarantine_table,
    )
    return movie_table.read()


def encode_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored movies to the classified topic and return the messages."""
    broker = FolderBroker(spark, create_scratch_folder(spark))
    messaging.publish_movies(inputs.movies(spark, data_dir), broker)
    return broker.read(CLASSIFIED_TOPIC).select(
        header("movie_id", "bigint"), "msg_value"
    )


def replay_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all catalog dump entries to the raw topic and return them with a validity flag."""
    scratch_dir = create_scratch_folder(spark)
    entries = catalog.replay_catalogs(
        read_table(spark, data_dir, "catalog_files"),
        inputs.broker(spark, data_dir, scratch_dir),
        catalog.unreadable_files_table(spark, f"{scratch_dir}/unreadable"),
    )
    return entries.select(
        "path",
        "entry_name",
        col("movie").isNotNull().alias("valid"),
        "movie.title",
        "movie.year",
        array_size("movie.reviews").alias("review_count"),
    )


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw topic's valid movies as JSON files and read them back."""
    export_folder = catalog.export_folder(spark, create_scratch_folder(spark))
    catalog.export_raw_movies(
        read_table(spark, data_dir, "raw_messages"), export_folder
    )
    return export_folder.read()


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy text archive into a typed table partitioned by day."""
    scratch_dir = create_scratch_folder(spark)
    movie_table = archive.daily_movie_table(spark, f"{scratch_dir}/movies")
    rejected_table = archive.rejected_line_table(spark, f"{scratch_dir}/damaged")
    archive.compact_old_archive(
        read_table(spark, data_dir, "archive_lines"), movie_table, rejected_table
    )
    return movie_table.read()


def rebuild_results_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five results from the legacy text archive, publish them, and return the published values."""
    broker = FolderBroker(spark, create_scratch_folder(spark))
    archive.rebuild_results(read_table(spark, data_dir, "archive_lines"), broker)
    return current_results(broker.read(*RESULT_TOPICS))
