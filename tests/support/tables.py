"""Build and read small test tables without Spark."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
STRING_TYPE = pa.string()
REVIEW_TYPE = pa.struct(
    {
        "title": STRING_TYPE,
        "score": pa.float64(),
        "content": STRING_TYPE,
        "sentiment": pa.int32(),
    }
)
MESSAGE_FIELDS = {
    "message_id": pa.int64(),
    "sent_at": TIMESTAMP_TYPE,
    "msg_key": STRING_TYPE,
    "msg_value": STRING_TYPE,
}
SCHEMAS = {
    "movies": {
        "movie_id": pa.int64(),
        "received_at": TIMESTAMP_TYPE,
        "budget": pa.int64(),
        "gross": pa.int64(),
        "title": STRING_TYPE,
        "genres": pa.list_(STRING_TYPE),
        "score": pa.float64(),
        "year": pa.int32(),
        "director": STRING_TYPE,
        "actors": pa.list_(STRING_TYPE),
        "reviews": pa.list_(REVIEW_TYPE),
    },
    "review_labels": {
        "label_id": pa.int64(),
        "movie_id": pa.int64(),
        "review_pos": pa.int32(),
        "label": STRING_TYPE,
        "labelled_at": TIMESTAMP_TYPE,
    },
    "raw_messages": MESSAGE_FIELDS,
    "classified_messages": MESSAGE_FIELDS,
    "result_messages": {**MESSAGE_FIELDS, "topic": STRING_TYPE},
    "archive_lines": {"path": STRING_TYPE, "line": STRING_TYPE},
    "catalog_files": {"path": STRING_TYPE, "content": STRING_TYPE},
    "crawl_pages": {
        "fetch_id": pa.int64(),
        "url": STRING_TYPE,
        "fetched_at": TIMESTAMP_TYPE,
        "status": pa.int32(),
        "html": STRING_TYPE,
    },
    "corpus_files": {"path": STRING_TYPE, "content": STRING_TYPE},
    "sentiment_models": {
        "model_id": pa.int64(),
        "saved_at": TIMESTAMP_TYPE,
        "intercept": pa.float64(),
        "terms": pa.list_(
            pa.struct(
                {"term": STRING_TYPE, "idf": pa.float64(), "weight": pa.float64()}
            )
        ),
    },
    "stop_words": {"word": STRING_TYPE},
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def movie(sentiments=(1,), contents=None, **overrides) -> dict:
    """Build a classified movie record. By default, each review's text and score match its sentiment."""
    contents = contents or [
        ("a dull plot", "a great cast")[sentiment] for sentiment in sentiments
    ]
    reviews = [
        {
            "title": "Seen it",
            "score": 2.0 + 7 * sentiment,
            "content": content,
            "sentiment": sentiment,
        }
        for sentiment, content in zip(sentiments, contents, strict=True)
    ]
    defaults = {
        "budget": 100,
        "gross": 250,
        "title": "Alpha",
        "genres": ["Drama"],
        "score": 7.5,
        "year": 1994,
    }
    return {
        **defaults,
        "director": "Dee",
        "actors": ["Ann"],
        "reviews": reviews,
        **overrides,
    }


def messages(*payloads, first_id: int = 1, hours: float = 0) -> list[dict]:
    """Build one message per payload with a shared timestamp, JSON-encoding everything except strings and None."""
    serialized = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        {"message_id": message_id, "sent_at": at(hours), "msg_value": value}
        for message_id, value in enumerate(serialized, first_id)
    ]


def make_model_record(
    model_id: int, hours: float, intercept: float, **weights: float
) -> dict:
    """Build a saved model record. Longer terms get a higher IDF."""
    terms = [
        {"term": term, "idf": 1 + len(term) / 7, "weight": weight}
        for term, weight in weights.items()
    ]
    return {
        "model_id": model_id,
        "saved_at": at(hours),
        "intercept": intercept,
        "terms": terms,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))
