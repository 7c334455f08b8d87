"""Persist the classified topic to the text archive and the film table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.operators import films
from reelmood.operators.messages import decode_classified
from reelmood.schemas import MOVIE_COLUMNS
from reelmood.sources.archive import encode_archive_line
from reelmood.sources.keyed_table import KeyedTable
from reelmood.sources.topics import CLASSIFIED_TOPIC, Broker
from reelmood.streaming.runner import StreamJob, append_files, each_batch

FILM_SCHEMA = f"source string, source_id bigint, updated_at timestamp, {MOVIE_COLUMNS}"


def archive_topic(
    broker: Broker, folder: str, checkpoint: str, topic: str = CLASSIFIED_TOPIC
) -> StreamJob:
    """Archive every non-null message to text files in ``folder``, one per line, without validation."""
    value = col("msg_value")
    lines = (
        broker.stream(topic)
        .filter(value.isNotNull())
        .select(encode_archive_line(value).alias("value"))
    )
    return append_files(lines, "text", folder, checkpoint)


def film_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest full record of each film."""
    return KeyedTable(spark, path, FILM_SCHEMA, films.FILM_KEY, films.version_order())


def merge_films(
    stored_movies: DataFrame,
    broker: Broker,
    table: KeyedTable,
    checkpoint: str,
    topic: str = CLASSIFIED_TOPIC,
) -> StreamJob:
    """Seed the film table from ``stored_movies`` if it is missing, then upsert the classified topic into it."""
    if not table.exists():
        table.upsert(films.stored_versions(stored_movies))
    versions = films.message_versions(decode_classified(broker.stream(topic)))
    return each_batch(
        versions, lambda batch: table.upsert(batch.rows, batch.name), checkpoint
    )
