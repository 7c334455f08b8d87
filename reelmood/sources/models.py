"""Versioned storage for trained classifiers.

A model store is a Parquet table (``MODEL_SCHEMA``). A model consists of all rows with its ID, so a vocabulary of
any size can span multiple rows and files. Saving appends a new model, which becomes the latest version. Earlier
versions remain available for comparisons and late-arriving messages.
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline,
    lit,
    struct,
    unix_micros,
)

from reelmood.learning.model import Model
from reelmood.learning.term_table import term_bytes
from reelmood.schemas import INPUT_TABLE_SCHEMAS
from reelmood.sources.tables import AppendTable

MODEL_SCHEMA = INPUT_TABLE_SCHEMAS["sentiment_models"]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class ModelStore:
    """Versioned models stored at one path. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, MODEL_SCHEMA)
        self._files: set[str] = set()
        self._models: list[Model] = []

    def models(self) -> list[Model]:
        """Return all models, oldest first. Cached until the table's files change, so it is cheap to call per batch."""
        models_df = self._table.read()
        files = set(models_df.inputFiles())
        if files != self._files:
            self._files, self._models = files, _collect_model_metadata(models_df)
        return self._models

    def newest(self) -> Model:
        """Return the most recently saved model."""
        models = self.models()
        if not models:
            raise LookupError(f"No model has been saved at {self._table.folder.path}")
        return models[-1]

    def save(self, model: Model) -> Model:
        """Save the vocabulary, IDF and weights together as the latest model and return it with its ID and timestamp."""
        existing_models = self.models()
        model_id = (
            max((existing.model_id for existing in existing_models), default=0) + 1
        )
        saved_at = max(
            [datetime.now(UTC), *(existing.saved_at for existing in existing_models)]
        )
        terms_df = model.terms.select(
            array(struct("term", "idf", "weight")).alias("terms")
        )
        # Add a row with no terms so the intercept is saved even if the vocabulary is empty.
        model_df = terms_df.unionByName(
            terms_df.sparkSession.range(1, numPartitions=1).select(
                array().alias("terms")
            )
        )
        self._table.append(
            model_df.select(
                lit(model_id).cast("bigint").alias("model_id"),
                lit(saved_at).alias("saved_at"),
                lit(float(model.intercept)).alias("intercept"),
                "terms",
            )
        )
        return replace(model, model_id=model_id, saved_at=saved_at)


def _collect_model_metadata(models_df: DataFrame) -> list[Model]:
    """Collect each model's metadata and size without loading its terms onto the driver."""
    row_bytes = aggregate(
        "terms.term", lit(0).cast("bigint"), lambda acc, term: acc + term_bytes(term)
    )
    metadata_rows = (
        models_df.groupBy(unix_micros("saved_at"), "model_id", "intercept")
        .agg(F.sum(row_bytes))
        .collect()
    )
    return [
        Model(
            models_df.filter(col("model_id") == model_id).select(inline("terms")),
            size_bytes,
            intercept,
            model_id,
            EPOCH + timedelta(microseconds=saved_micros),
        )
        for saved_micros, model_id, intercept, size_bytes in sorted(metadata_rows)
    ]
