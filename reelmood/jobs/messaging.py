"""Moves movies and results between topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelmood.operators import messages as codec
from reelmood.operators.results import compute_results, scored_movies
from reelmood.operators.snapshots import encode_snapshots
from reelmood.schemas import MOVIE_COLUMNS
from reelmood.sources.tables import SnapshotTable
from reelmood.sources.topics import CLASSIFIED_TOPIC, Broker, headers
from reelmood.workspace import cached


def quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of original messages and their rejection reasons; ``explode_rejects`` flattens it."""
    return SnapshotTable(spark, path, codec.QUARANTINE_SCHEMA)


def decoded_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the typed table of classified movies, with their message ids and timestamps."""
    return SnapshotTable(
        spark, path, f"message_id bigint, sent_at timestamp, {MOVIE_COLUMNS}"
    )


def audit_raw_messages(messages: DataFrame, quarantine: SnapshotTable) -> None:
    """Validate raw messages and quarantine everything the classifier would reject."""
    quarantine.replace(codec.select_rejected_raw(codec.judge_raw_messages(messages)))


def store_classified_messages(
    messages: DataFrame, movie_table: SnapshotTable, quarantine: SnapshotTable
) -> None:
    """Parse classified messages once, store the valid ones as typed movies and quarantine the rest."""
    validated = codec.check_classified(
        messages.select("message_id", "sent_at", "msg_value")
    )
    rejected_value = when(col("movie").isNull(), col("msg_value"))
    with cached(validated.withColumn("msg_value", rejected_value)) as validated:
        movie_table.replace(
            codec.select_valid_movies(validated, "message_id", "sent_at")
        )
        quarantine.replace(codec.select_rejected_classified(validated))


def publish_movies(
    movies: DataFrame, broker: Broker, topic: str = CLASSIFIED_TOPIC
) -> None:
    """Publish stored movies as classified messages, with ``movie_id`` in a header rather than the JSON payload."""
    broker.publish(
        topic,
        movies.select(codec.encode_movie_message(), headers(movie_id=col("movie_id"))),
    )


def publish_results(movies: DataFrame, broker: Broker) -> None:
    """Compute the five results from classified movies and publish each non-empty result to its topic."""
    broker.route(encode_snapshots(compute_results(scored_movies(movies))))
