"""Classify reviews by patching the original JSON documents, so that producer-specific fields are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmood.functions import json_text
from reelmood.learning.model import Model
from reelmood.learning.scoring import with_review_sentiments
from reelmood.operators.json_parsing import apply_text_udf
from reelmood.operators.messages import validate_documents, split_documents
from reelmood.operators.reviews import with_reviews
from reelmood.schemas import RAW_MOVIE_SCHEMA
from reelmood.sources.models import ModelStore
from reelmood.sources.topics import CLASSIFIED_TOPIC, RAW_TOPIC, Broker, headers
from reelmood.streaming.runner import MicroBatch, StreamJob, each_batch
from reelmood.workspace import scratch_scope


def annotate_topic(
    broker: Broker,
    model_store: ModelStore,
    checkpoint: str,
    raw_topic: str = RAW_TOPIC,
    classified_topic: str = CLASSIFIED_TOPIC,
) -> StreamJob:
    """Publish each valid raw movie that has reviews, annotating them with sentiments from the latest model.

    All other content is preserved: undeclared fields at any depth, nulls, and number formatting.
    Invalid documents and movies without reviews are skipped.
    """
    model_store.newest()

    def annotate_batch(batch: MicroBatch) -> None:
        with scratch_scope():
            broker.publish(
                classified_topic,
                annotate_messages(batch.rows, model_store.newest()),
                batch.name,
            )

    return each_batch(
        broker.stream(raw_topic).select("message_id", "sent_at", "msg_value"),
        annotate_batch,
        checkpoint,
    )


def annotate_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Build the output of ``annotate_topic``, with headers identifying the source document and the model."""
    validated_docs = validate_documents(
        split_documents(messages).drop("msg_value"), col("document"), RAW_MOVIE_SCHEMA
    )
    movies = with_reviews(
        validated_docs.select(
            "message_id", "doc_pos", "sent_at", "document", "movie.reviews"
        )
    )
    lineage_headers = headers(
        message_id=col("message_id"),
        doc_pos=col("doc_pos"),
        model_id=lit(model.model_id),
    )
    annotated_json = apply_text_udf(
        json_text.with_sentiments, "string", col("document"), col("sentiments")
    )
    return with_review_sentiments(movies, model).select(
        "sent_at", lineage_headers, annotated_json.alias("msg_value")
    )
