"""Queries that run the streaming jobs until the stored message logs are fully consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, sort_array

from reelmood.functions import json_text
from reelmood.functions.movie import review_count, truncated_mean
from reelmood.jobs import archive, messaging
from reelmood.operators import results
from reelmood.operators.json_parsing import apply_text_udf
from reelmood.operators.messages import check_classified
from reelmood.operators.snapshots import current_results
from reelmood.plans import inputs
from reelmood.schemas import MOVIE_FIELDS
from reelmood.sources.archive import read_archive
from reelmood.sources.tables import read_table
from reelmood.sources.topics import CLASSIFIED_TOPIC, LATEST, RAW_TOPIC, Broker, header
from reelmood.streaming import (
    annotation,
    archiving,
    classification,
    dashboard,
    hygiene,
    running_results,
)
from reelmood.streaming.application import process_movies
from reelmood.streaming.runner import drain
from reelmood.workspace import create_scratch_folder

CLEAN_TOPIC = "clean"
REPLAY_TOPIC = "replayed"
HISTORY_LOADS = 3


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw topic with the latest model and return the published movies with their sentiments."""
    classified_df = _classify_raw_log(spark, data_dir, classification.newest_model)
    return classified_df.select("message_id", "doc_pos", "title", "year", "sentiments")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw message with the model active at its send time and return the predictions and model IDs."""
    scored_df = results.with_sentiment_score(
        _classify_raw_log(spark, data_dir, classification.model_at_send_time)
    )
    return scored_df.select(
        "message_id", "doc_pos", "model_id", "sentiments", "sentiment_score"
    )


def stream_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five results from the classified topic and return their latest snapshots."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    drain(running_results.publish_running_results(broker, f"{work_dir}/checkpoint"))
    return _read_published_results(broker)


def process_movie_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw topic and return the latest snapshots of all five results."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, RAW_TOPIC)
    drain(*process_movies(broker, inputs.models(spark, data_dir), work_dir))
    return _read_published_results(broker)


def stream_resume_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the results job with a restart halfway through the classified topic and return its aggregation state."""
    work_dir = create_scratch_folder(spark)
    _run_results_incrementally(spark, data_dir, work_dir, loads=2)
    state_df = running_results.read_result_state(
        spark, f"{work_dir}/checkpoint"
    ).filter(col("topic") != results.SCORE)
    mean_score = truncated_mean(col("score_sum"), col("movies"))
    return state_df.select(
        "topic", "name", "movies", "score_sum", mean_score.alias("value")
    )


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the results job on incremental loads of the classified topic and return each snapshot per ``batch``."""
    work_dir = create_scratch_folder(spark)
    broker = _run_results_incrementally(spark, data_dir, work_dir, HISTORY_LOADS)
    drain(
        dashboard.record_history(
            broker, f"{work_dir}/history", f"{work_dir}/history-checkpoint"
        )
    )
    return dashboard.read_history(spark, f"{work_dir}/history").select(
        "batch", "topic", "name", "value"
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a top-ten actor leaderboard from the classified topic and return its final state."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    credits_df = results.explode_actor_credits(
        running_results.read_scored_stream(broker)
    )
    table = running_results.leaderboard_table(spark, f"{work_dir}/board", "actor")
    drain(
        running_results.publish_leaderboard(
            credits_df, "actor", broker, results.ACTORS, table, f"{work_dir}/checkpoint"
        )
    )
    return table.read()


def stream_results_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap genre totals from the stored movies, update them from the classified topic and return them."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    table = running_results.genre_totals_table(spark, f"{work_dir}/genres")
    drain(
        running_results.maintain_genre_totals(
            inputs.movies(spark, data_dir), broker, table, f"{work_dir}/checkpoint"
        )
    )
    return table.read()


def stream_rolling_genre_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the classified topic and return each genre's mean score per seven-day sliding window."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    table = running_results.rolling_means_table(spark, f"{work_dir}/windows")
    drain(
        running_results.maintain_rolling_genre_means(
            broker, table, f"{work_dir}/checkpoint"
        )
    )
    return table.read()


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classified topic to a text archive and return the archived messages."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    drain(
        archiving.archive_topic(broker, f"{work_dir}/archive", f"{work_dir}/checkpoint")
    )
    return read_archive(spark, f"{work_dir}/archive")


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the classified topic into a table of the stored movies and return each movie's latest version."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    table = archiving.film_table(spark, f"{work_dir}/films")
    drain(
        archiving.merge_films(
            inputs.movies(spark, data_dir), broker, table, f"{work_dir}/checkpoint"
        )
    )
    return results.with_sentiment_score(table.read()).select(
        *(
            "title",
            "year",
            "source",
            "source_id",
            "updated_at",
            "gross",
            "score",
            "director",
        ),
        review_count().alias("review_count"),
        "sentiment_score",
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries from the classified topic and return the messages sent to the clean topic."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    drain(hygiene.drop_retries(broker, CLEAN_TOPIC, f"{work_dir}/checkpoint"))
    return broker.read(CLEAN_TOPIC).select("sent_at", "msg_value", "message_id")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw topic and return hourly counts of unreadable, invalid, unreviewed and accepted records."""
    work_dir = create_scratch_folder(spark)
    table = hygiene.health_table(spark, f"{work_dir}/health")
    drain(
        hygiene.monitor_raw_topic(
            inputs.broker(spark, data_dir, work_dir, RAW_TOPIC),
            table,
            f"{work_dir}/checkpoint",
        )
    )
    return table.read()


def stream_annotate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate raw documents with sentiments and return them with the names of preserved non-schema fields."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, RAW_TOPIC)
    drain(
        annotation.annotate_topic(
            broker, inputs.models(spark, data_dir), f"{work_dir}/checkpoint"
        )
    )
    field_names = apply_text_udf(json_text.names, "array<string>", col("msg_value"))
    return check_classified(broker.read(CLASSIFIED_TOPIC)).select(
        header("message_id", "bigint"),
        header("doc_pos", "int"),
        "msg_value",
        col("movie.reviews.sentiment").alias("sentiments"),
        sort_array(array_except(field_names, lit(list(MOVIE_FIELDS)))).alias(
            "extra_fields"
        ),
    )


def stream_results_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the results job at a prepopulated topic's latest offsets and return results for new messages only."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir)
    checkpoint = f"{work_dir}/checkpoint"
    messaging.publish_movies(inputs.movies(spark, data_dir), broker)
    drain(running_results.publish_running_results(broker, checkpoint, start=LATEST))
    broker.publish(CLASSIFIED_TOPIC, read_table(spark, data_dir, "classified_messages"))
    drain(running_results.publish_running_results(broker, checkpoint, start=LATEST))
    movie_count = results.counted_movies(
        running_results.read_result_state(spark, checkpoint)
    )
    return _read_published_results(broker).withColumn(
        "counted_movies", lit(movie_count).cast("bigint")
    )


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the classified topic, replay the archive to an empty topic and return the replayed messages."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, CLASSIFIED_TOPIC)
    drain(
        archiving.archive_topic(broker, f"{work_dir}/archive", f"{work_dir}/checkpoint")
    )
    archive.replay_archive(f"{work_dir}/archive", broker, REPLAY_TOPIC)
    return broker.read(REPLAY_TOPIC).select("msg_value")


def recover_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all five results from an archive of half the classified topic, resume streaming and return them."""
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir)
    archiver = archiving.archive_topic(
        broker, f"{work_dir}/archive", f"{work_dir}/archiver"
    )
    compacted = archive.CompactedArchive(
        spark, f"{work_dir}/archive", f"{work_dir}/compacted"
    )
    first_half_df, second_half_df = inputs.split_into_loads(
        read_table(spark, data_dir, "classified_messages"), "message_id", 2
    )
    broker.publish(CLASSIFIED_TOPIC, first_half_df)
    drain(archiver)
    broker.publish(CLASSIFIED_TOPIC, second_half_df)
    drain(
        archive.recover_results(
            compacted, f"{work_dir}/archiver", broker, f"{work_dir}/results"
        ),
        archiver,
    )
    compacted.compact()
    counts = {
        "stored_movies": compacted.movies.rows_written(),
        "rejected_lines": compacted.rejects.rows_written(),
    }
    return _read_published_results(broker).withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def _classify_raw_log(
    spark: SparkSession, data_dir: str, choose: classification.ModelSelector
) -> DataFrame:
    work_dir = create_scratch_folder(spark)
    broker = inputs.broker(spark, data_dir, work_dir, RAW_TOPIC)
    store = inputs.models(spark, data_dir)
    drain(
        classification.classify_topic(
            broker,
            store,
            f"{work_dir}/quarantine",
            f"{work_dir}/checkpoint",
            choose=choose,
        )
    )
    return classification.read_classified(broker).withColumn(
        "sentiments", col("reviews.sentiment")
    )


def _run_results_incrementally(
    spark: SparkSession, data_dir: str, work: str, loads: int
) -> Broker:
    """Publish the classified log in ``loads`` batches, running and then stopping the results job after each."""
    broker = inputs.broker(spark, data_dir, work)
    job = running_results.publish_running_results(broker, f"{work}/checkpoint")
    for batch_df in inputs.split_into_loads(
        read_table(spark, data_dir, "classified_messages"), "message_id", loads
    ):
        broker.publish(CLASSIFIED_TOPIC, batch_df)
        drain(job)
    return broker


def _read_published_results(broker: Broker) -> DataFrame:
    return current_results(broker.read(*results.RESULT_TOPICS))
