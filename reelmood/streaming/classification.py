"""Classify movie reviews from the raw topic and publish the movies to the classified topic."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    exists,
    from_json,
    greatest,
    lit,
    size,
    when,
)

from reelmood.functions.movie import set_review_sentiments
from reelmood.learning.model import Model
from reelmood.learning.scoring import with_review_sentiments
from reelmood.operators import messages
from reelmood.operators.reviews import with_reviews
from reelmood.schemas import CLASSIFIED_MOVIE_SCHEMA
from reelmood.sources.models import ModelStore
from reelmood.sources.tables import AppendTable
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, Broker, header, headers
from reelmood.streaming.runner import MicroBatch, StreamJob, each_batch
from reelmood.workspace import cached, scratch_scope

# Splits a batch of movies into (subset, model) pairs, given the saved models ordered oldest first.
ModelSelector = Callable[[DataFrame, Sequence[Model]], list[tuple[DataFrame, Model]]]


def newest_model(
    movies: DataFrame, models: Sequence[Model]
) -> list[tuple[DataFrame, Model]]:
    """Assign all movies to the latest model available at processing time."""
    return [(movies, models[-1])]


def model_at_send_time(
    movies: DataFrame, models: Sequence[Model]
) -> list[tuple[DataFrame, Model]]:
    """Assign each movie to the latest model as of its ``sent_at``, falling back to the oldest model.

    A late or replayed message therefore gets the same prediction as if it had arrived on time.
    """
    eligible_indices = (
        when(col("sent_at") >= model.saved_at, index)
        for index, model in enumerate(models)
    )
    model_index = greatest(lit(0), *eligible_indices)
    used_indices = movies.agg(collect_set(model_index)).first()[0]
    return [
        (movies.filter(model_index == index), models[index])
        for index in sorted(used_indices)
    ]


def classify_topic(
    broker: Broker,
    model_store: ModelStore,
    quarantine_path: str,
    checkpoint: str,
    raw_topic: str = RAW_TOPIC,
    classified_topic: str = CLASSIFIED_TOPIC,
    choose: ModelSelector = newest_model,
) -> StreamJob:
    """Classify the reviews of incoming raw movies and publish one classified message per movie.

    Movies without reviews are dropped, and invalid input is quarantined with its rejection reason. The
    model store is checked on every batch, so new models are picked up without a restart. It must
    contain at least one model when the job is created.
    """
    model_store.newest()
    quarantine = AppendTable(broker.spark, quarantine_path, messages.QUARANTINE_SCHEMA)
    reviewed_count = count_if(
        exists("verdicts", lambda doc: size(doc["movie"]["reviews"]) > 0)
    ).alias("reviewed")

    def classify_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as validated_messages, scratch_scope():
            observation = Observation()
            quarantine.append_if_any(
                messages.select_rejected_raw(
                    validated_messages.observe(observation, reviewed_count)
                ),
                batch.name,
            )
            if observation.get["reviewed"]:
                validated_docs = messages.explode_raw_documents(validated_messages)
                movies = with_reviews(
                    messages.select_valid_movies(
                        validated_docs, "message_id", "doc_pos", "sent_at"
                    )
                )
                model_outputs = (
                    _build_classified_messages(subset, model)
                    for subset, model in choose(movies, model_store.models())
                )
                broker.publish(
                    classified_topic,
                    reduce(DataFrame.unionByName, model_outputs),
                    batch.name,
                )

    raw_messages = broker.stream(raw_topic).select("message_id", "sent_at", "msg_value")
    return each_batch(
        messages.judge_raw_messages(raw_messages), classify_batch, checkpoint
    )


def read_classified(broker: Broker, topic: str = CLASSIFIED_TOPIC) -> DataFrame:
    """Read the movies published by ``classify_topic``, with their ``message_id``, ``doc_pos`` and ``model_id`` headers."""
    lineage_columns = (
        header("message_id", "bigint"),
        header("doc_pos", "int"),
        header("model_id", "bigint"),
    )
    parsed_messages = broker.read(topic).select(
        *lineage_columns, from_json("msg_value", CLASSIFIED_MOVIE_SCHEMA).alias("movie")
    )
    return (
        parsed_messages.filter(col("model_id").isNotNull())
        .select("*", "movie.*")
        .drop("movie")
    )


def _build_classified_messages(movies: DataFrame, model: Model) -> DataFrame:
    classified_movies = with_review_sentiments(movies, model).withColumn(
        "reviews", set_review_sentiments(col("sentiments"))
    )
    lineage_headers = headers(
        message_id=col("message_id"),
        doc_pos=col("doc_pos"),
        model_id=lit(model.model_id),
    )
    return classified_movies.select(
        "sent_at", lineage_headers, messages.encode_movie_message()
    )
