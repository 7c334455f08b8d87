"""Schemas for movies and input tables. Non-nullable movie fields are required in messages."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_REVIEW_SCHEMA = StructType(
    [
        StructField("title", StringType(), nullable=False),
        StructField("score", DoubleType(), nullable=False),
        StructField("content", StringType(), nullable=False),
    ]
)
CLASSIFIED_REVIEW_SCHEMA = StructType(
    [*RAW_REVIEW_SCHEMA.fields, StructField("sentiment", IntegerType(), nullable=False)]
)


def _build_movie_schema(review_schema: StructType) -> StructType:
    return StructType(
        [
            StructField("budget", LongType(), nullable=False),
            StructField("gross", LongType(), nullable=False),
            StructField("title", StringType(), nullable=False),
            StructField("genres", ArrayType(StringType()), nullable=False),
            StructField("score", DoubleType(), nullable=False),
            StructField("year", IntegerType(), nullable=False),
            StructField("director", StringType(), nullable=True),
            StructField("actors", ArrayType(StringType()), nullable=False),
            StructField("reviews", ArrayType(review_schema), nullable=False),
        ]
    )


RAW_MOVIE_SCHEMA = _build_movie_schema(RAW_REVIEW_SCHEMA)
CLASSIFIED_MOVIE_SCHEMA = _build_movie_schema(CLASSIFIED_REVIEW_SCHEMA)
MOVIE_FIELDS = tuple(RAW_MOVIE_SCHEMA.fieldNames())
# Classified movie fields as DDL, for reuse in table schemas that have additional columns.
MOVIE_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in CLASSIFIED_MOVIE_SCHEMA
)

_LOG_COLUMNS = "message_id bigint, sent_at timestamp, msg_key string, msg_value string"
INPUT_TABLE_SCHEMAS = {
    "movies": f"movie_id bigint, received_at timestamp, {MOVIE_COLUMNS}",
    "review_labels": "label_id bigint, movie_id bigint, review_pos int, label string, labelled_at timestamp",
    "raw_messages": _LOG_COLUMNS,
    "classified_messages": _LOG_COLUMNS,
    "result_messages": f"topic string, {_LOG_COLUMNS}",
    "archive_lines": "path string, line string",
    "catalog_files": "path string, content string",
    "crawl_pages": "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    "corpus_files": "path string, content string",
    "sentiment_models": (
        "model_id bigint, saved_at timestamp, intercept double, "
        "terms array<struct<term:string,idf:double,weight:double>>"
    ),
    "stop_words": "word string",
}
