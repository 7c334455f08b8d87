"""Queries that run individual job steps in isolation, for tracing how a result was computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmood.operators import extraction, results
from reelmood.operators.catalog import validate_catalogs
from reelmood.operators.reviews import with_reviews
from reelmood.plans import inputs
from reelmood.sources.models import ModelStore
from reelmood.sources.tables import SnapshotTable, read_table
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, FolderBroker
from reelmood.streaming.runner import append_files, drain, materialize_aggregate
from reelmood.streaming.running_results import read_scored_stream
from reelmood.workspace import create_scratch_folder


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw topic as a stream and return the received messages."""
    scratch_dir = create_scratch_folder(spark)
    message_stream = (
        inputs.broker(spark, data_dir, scratch_dir, RAW_TOPIC)
        .stream(RAW_TOPIC)
        .drop("headers")
    )
    drain(
        append_files(
            message_stream,
            "parquet",
            f"{scratch_dir}/received",
            f"{scratch_dir}/checkpoint",
        )
    )
    return spark.read.schema(message_stream.schema).parquet(f"{scratch_dir}/received")


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw message values to a new topic and return its messages, which have null keys."""
    broker = FolderBroker(spark, create_scratch_folder(spark))
    broker.publish(
        RAW_TOPIC, read_table(spark, data_dir, "raw_messages").select("msg_value")
    )
    return broker.read(RAW_TOPIC).select("msg_key", "msg_value")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a catalog replay and return every entry and unreadable file, with a rejection reason if invalid."""
    return validate_catalogs(read_table(spark, data_dir, "catalog_files")).drop("movie")


def filter_ok_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful fetches eligible for extraction."""
    return extraction.filter_successful_fetches(inputs.fetches(spark, data_dir))


def filter_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored movies with at least one review to classify."""
    return with_reviews(inputs.movies(spark, data_dir))


def filter_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site ratings and sentiment scores used in the rating vs. sentiment aggregation."""
    return inputs.scored(spark, data_dir).select("movie_id", "score", "sentiment_score")


def filter_known_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment scores for movies with a known year, the input to the year leaderboard."""
    return results.drop_unknown_years(inputs.scored(spark, data_dir)).select(
        "movie_id", "year", "sentiment_score"
    )


def filter_known_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment scores for movies with a known director, the input to the director leaderboard."""
    return results.drop_unknown_directors(inputs.scored(spark, data_dir)).select(
        "movie_id", "director", "sentiment_score"
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed genre of each scored movie, the input to the genre aggregation."""
    return results.explode_genre_credits(inputs.scored(spark, data_dir)).select(
        "movie_id", "genre", "sentiment_score"
    )


def explode_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per actor credit of each scored movie, the input to the actor leaderboard."""
    return results.explode_actor_credits(inputs.scored(spark, data_dir)).select(
        "movie_id", "actor", "sentiment_score"
    )


def stream_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the classified topic through the genre aggregation and return the final sums and counts."""
    scratch_dir = create_scratch_folder(spark)
    credits = results.explode_genre_credits(
        read_scored_stream(
            inputs.broker(spark, data_dir, scratch_dir, CLASSIFIED_TOPIC)
        )
    )
    return _run_to_final_state(results.truncated_mean_by(credits, "genre"), scratch_dir)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the classified topic through the rating vs. sentiment aggregation and return the final row."""
    scratch_dir = create_scratch_folder(spark)
    scored_stream = read_scored_stream(
        inputs.broker(spark, data_dir, scratch_dir, CLASSIFIED_TOPIC)
    )
    return _run_to_final_state(
        results.mean_rating_and_sentiment(scored_stream), scratch_dir
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest model to a new store, reload it, and return its terms and intercept."""
    store_dir = create_scratch_folder(spark)
    ModelStore(spark, store_dir).save(inputs.models(spark, data_dir).newest())
    model = ModelStore(spark, store_dir).newest()
    return model.terms.withColumn("intercept", lit(model.intercept))


def _run_to_final_state(aggregate: DataFrame, scratch_dir: str) -> DataFrame:
    table = SnapshotTable(
        aggregate.sparkSession, f"{scratch_dir}/result", aggregate.schema
    )
    drain(materialize_aggregate(aggregate, table, f"{scratch_dir}/checkpoint"))
    return table.read()
