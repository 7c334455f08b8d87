"""Parse and validate catalog dumps. Each file holds one JSON object mapping arbitrary keys to raw movies."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reelmood.functions import json_text
from reelmood.operators.costly import repartition_if_small
from reelmood.operators.messages import INVALID_JSON, NOT_OBJECT, validate_documents
from reelmood.schemas import RAW_MOVIE_SCHEMA

ENTRY_COLUMNS = ("path", "entry_name", "msg_value", "unreadable")
ENTRIES_PER_BATCH = 2000


def validate_catalogs(files: DataFrame) -> DataFrame:
    """Split catalog files (``path``, ``content``) into one row per entry and validate each entry.

    An entry row has the file's ``path``, the ``entry_name``, the original JSON text in ``msg_value``, and either the
    raw ``movie`` or a rejection ``reason``. A file that is not a JSON object produces a single row with only its
    ``path`` and a ``reason``.
    """
    schema = ", ".join(f"{name} string" for name in ENTRY_COLUMNS)
    entries = repartition_if_small(files.select("path", "content")).mapInArrow(
        _split_catalogs, schema
    )
    validated = validate_documents(entries, col("msg_value"), RAW_MOVIE_SCHEMA)
    return validated.withColumn("reason", coalesce("unreadable", "reason")).drop(
        "unreadable"
    )


def catalog_entries(validated: DataFrame) -> DataFrame:
    """Return all entry rows, valid or invalid, from the output of ``validate_catalogs``."""
    return validated.filter(col("entry_name").isNotNull())


def unreadable_catalogs(validated: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` of each unreadable file in the output of ``validate_catalogs``."""
    return validated.filter(col("entry_name").isNull()).select("path", "reason")


def _split_catalogs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = [(path, *entry) for entry in _parse_entries(content.as_py() or "")]
            for start in range(0, len(rows), ENTRIES_PER_BATCH):
                columns = zip(*rows[start : start + ENTRIES_PER_BATCH])
                yield pa.record_batch(
                    [pa.array(column, pa.string()) for column in columns],
                    list(ENTRY_COLUMNS),
                )


def _parse_entries(content: str) -> list[tuple]:
    try:
        last_value_by_name = {
            entry.name: entry.value for entry in json_text.members(content, "{}")
        }
    except ValueError:
        return [
            (
                None,
                None,
                INVALID_JSON if json_text.documents(content) is None else NOT_OBJECT,
            )
        ]
    return [(name, value, None) for name, value in last_value_by_name.items()]
