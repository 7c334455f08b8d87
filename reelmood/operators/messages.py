"""Serialize, parse and validate JSON movie messages, row by row, on batch or streaming DataFrames.

Invalid input never raises. It is tagged with the first matching ``reason``, which is null for valid rows:

``invalid_json``   the text is not exactly one JSON value
``not_object``     the value is not a JSON object
``missing_field``  a required movie or review field is missing or null
``wrong_type``     a field or array element does not match its schema type, or is out of range for it
``bad_sentiment``  a review of a classified movie has a sentiment other than 0 or 1
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelmood.functions import json_text, strict_json
from reelmood.functions.times import utc_hour
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.json_parsing import (
    apply_text_udf,
    parse_oversized_json,
    with_parsed_json,
)
from reelmood.schemas import CLASSIFIED_MOVIE_SCHEMA, MOVIE_FIELDS, RAW_MOVIE_SCHEMA

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_SENTIMENT = "bad_sentiment"

# A message can contain any number of rejected documents, so it is quarantined once with an array of rejects.
QUARANTINE_SCHEMA = "message_id bigint, sent_at timestamp, msg_value string, rejects array<struct<doc_pos:int,reason:string>>"


def encode_movie_message() -> Column:
    """Serialize a movie row to a single-line JSON ``msg_value``, omitting null fields."""
    return to_json(struct(*MOVIE_FIELDS), {"ignoreNullFields": "true"}).alias(
        "msg_value"
    )


def split_documents(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per document, with ``doc_pos``, ``json_type`` and the JSON text ``document``.

    Each element of a JSON array is a document and keeps its original text. Any other JSON value is a single
    document.
    """
    is_object = strict_json.is_object(col("parsed"))
    split_texts = apply_text_udf(
        json_text.documents, "array<string>", when(~is_object, col("msg_value"))
    )
    document_texts = when(is_object, array("msg_value")).otherwise(split_texts)
    parsed_df = with_parsed_json(
        repartition_if_small(messages), "parsed", col("msg_value")
    )
    documents_df = parsed_df.select(
        *messages.columns, posexplode(document_texts).alias("doc_pos", "document")
    )
    json_type = strict_json.json_type(col("document")).alias("json_type")
    return documents_df.select(*messages.columns, "doc_pos", json_type, "document")


def judge_raw_messages(messages: DataFrame) -> DataFrame:
    """Validate raw messages, adding ``verdicts``: each document's ``doc_pos`` and its ``movie`` or ``reason``.

    Malformed JSON produces a single ``invalid_json`` result. An empty array produces no results.
    """
    parsed_df = with_parsed_json(
        repartition_if_small(messages), "parsed", col("msg_value")
    )
    return with_column_evaluated_once(
        parsed_df,
        "verdicts",
        _validate_json(col("msg_value"), RAW_MOVIE_SCHEMA, split=True),
    ).drop("parsed")


def explode_raw_documents(validated_df: DataFrame) -> DataFrame:
    """Explode the output of ``judge_raw_messages`` into one row per validation result."""
    return validated_df.select(
        *validated_df.drop("msg_value", "verdicts").columns, inline("verdicts")
    )


def check_classified(rows: DataFrame, text: str = "msg_value") -> DataFrame:
    """Validate the JSON column ``text``, adding the classified ``movie`` or a rejection ``reason``."""
    return validate_documents(
        repartition_if_small(rows), col(text), CLASSIFIED_MOVIE_SCHEMA
    )


def validate_documents(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Validate ``text`` against ``schema``, adding the parsed ``movie`` or a rejection ``reason``."""
    validated_df = with_parsed_json(rows, "parsed", text).withColumn(
        "verdict", explode(_validate_json(text, schema))
    )
    return validated_df.select(*rows.columns, "verdict.reason", "verdict.movie")


def select_valid_movies(
    validated_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return the valid rows as ``passthrough_cols`` followed by the flattened movie fields."""
    return validated_df.filter(col("movie").isNotNull()).select(
        *passthrough_cols, "movie.*"
    )


def select_rejected_raw(validated_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the messages from ``judge_raw_messages`` with at least one reject."""
    failures = F.filter("verdicts", lambda result: result["reason"].isNotNull())
    rejects = transform(
        failures, lambda result: _reject_struct(result["doc_pos"], result["reason"])
    )
    return validated_df.select(
        "message_id", "sent_at", "msg_value", rejects.alias("rejects")
    ).filter(size("rejects") > 0)


def select_rejected_classified(validated_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the messages rejected by ``check_classified``."""
    rejects = array(_reject_struct(lit(0), col("reason")))
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "message_id", "sent_at", "msg_value", rejects.alias("rejects")
    )


def explode_rejects(quarantine_df: DataFrame) -> DataFrame:
    """Explode quarantine rows into one row per reject, with its ``reason`` and original message."""
    rejects_df = quarantine_df.select("*", inline("rejects"))
    return rejects_df.select("message_id", "doc_pos", "sent_at", "reason", "msg_value")


def decode_classified(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid classified movies with their ``message_id`` and ``sent_at``."""
    return select_valid_movies(check_classified(messages), "message_id", "sent_at")


def hourly_funnel(validated_df: DataFrame) -> DataFrame:
    """Count the messages from ``judge_raw_messages`` and their pre-classification outcomes per UTC hour."""
    reason = col("reason")
    num_reviews = array_size("movie.reviews")
    results_df = validated_df.select(
        utc_hour(col("sent_at")).alias("hour_start"), inline_outer("verdicts")
    )
    counts_df = results_df.groupBy("hour_start").agg(
        count_if(zeroifnull("doc_pos") == 0).alias("messages"),
        count_if(reason == INVALID_JSON).alias("unreadable"),
        count_if(reason != INVALID_JSON).alias("invalid"),
        count_if(num_reviews == 0).alias("unreviewed"),
        count_if(num_reviews > 0).alias("passed"),
    )
    num_documents = (col("invalid") + col("unreviewed") + col("passed")).alias(
        "documents"
    )
    return counts_df.select(
        "hour_start",
        "messages",
        "unreadable",
        num_documents,
        "invalid",
        "unreviewed",
        "passed",
    )


def _validate_json(text: Column, schema: StructType, split: bool = False) -> Column:
    """Return ``reason``, ``movie`` and ``doc_pos`` per document. Column ``parsed`` must hold ``text`` as a variant."""
    results_type = (
        f"array<struct<reason:string,movie:{schema.simpleString()},doc_pos:int>>"
    )
    fallback_results = parse_oversized_json(
        text,
        col("parsed"),
        partial(_validate_text, schema=schema, split=split),
        results_type,
    )
    return coalesce(fallback_results, _validate_variant(schema, split))


@cache
def _validate_variant(schema: StructType, split: bool) -> Column:
    """Build the validation expression for ``parsed``. Cached because building it takes thousands of JVM calls."""
    parsed = col("parsed")
    documents = (
        coalesce(parsed.try_cast("array<variant>"), array(parsed))
        if split
        else array(parsed)
    )
    return transform(
        documents,
        lambda document, position: _validation_result_array(document, schema)[
            0
        ].withField("doc_pos", position),
    )


def _validate_text(text: str, schema: StructType, split: bool) -> list[tuple] | None:
    """Apply the checks of ``_validate_variant`` without Spark's parser. Return None for malformed JSON."""

    def validate_document(document: object) -> tuple:
        if not isinstance(document, dict):
            return NOT_OBJECT, None
        try:
            movie = json_text.read_as(document, schema)
        except TypeError:
            return (
                MISSING_FIELD
                if json_text.has_missing_field(document, schema)
                else WRONG_TYPE
            ), None
        is_valid = all(
            review.get("sentiment", 0) in (0, 1) for review in movie["reviews"]
        )
        return (None, movie) if is_valid else (BAD_SENTIMENT, None)

    try:
        value = json_text.parse(text)
    except ValueError:
        return None
    documents = value if split and isinstance(value, list) else [value]
    return [
        (*validate_document(document), position)
        for position, document in enumerate(documents)
    ]


def _reject_struct(position: Column, reason: Column) -> Column:
    return struct(position.alias("doc_pos"), reason.alias("reason"))


def _validation_result_array(document: Column, schema: StructType) -> Column:
    """Return ``reason`` and ``movie`` in a one-element array, so ``transform`` evaluates the typed movie only once."""
    parse_failure_reason = (
        when(document.isNull(), INVALID_JSON)
        .when(~strict_json.is_object(document), NOT_OBJECT)
        .when(strict_json.lacks_field(document, schema), MISSING_FIELD)
        .otherwise(WRONG_TYPE)
    )

    def build_result(typed_movie: Column) -> Column:
        is_valid = typed_movie.isNotNull()
        if schema == CLASSIFIED_MOVIE_SCHEMA:
            is_valid &= forall(
                typed_movie["reviews"], lambda review: review["sentiment"].isin(0, 1)
            )
        reason = when(typed_movie.isNull(), parse_failure_reason).when(
            ~is_valid, BAD_SENTIMENT
        )
        return struct(
            reason.alias("reason"), when(is_valid, typed_movie).alias("movie")
        )

    movie = when(
        strict_json.conforms_to_type(document, schema),
        strict_json.read_as(document, schema),
    )
    return transform(array(movie), build_result)
