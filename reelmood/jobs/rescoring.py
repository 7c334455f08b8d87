"""Rescores the review sentiments of stored movies using a model or manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.learning.scoring import with_review_sentiments
from reelmood.operators import reviews
from reelmood.operators.results import with_sentiment_score
from reelmood.schemas import INPUT_TABLE_SCHEMAS
from reelmood.sources.models import ModelStore
from reelmood.sources.tables import SnapshotTable

RESCORED_SCHEMA = f"{INPUT_TABLE_SCHEMAS['movies']}, changed int, sentiment_score int"


def rescored_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of full movie records with their new sentiments, ``changed`` review count and new score."""
    return SnapshotTable(spark, path, RESCORED_SCHEMA)


def rescore_with_model(
    movies: DataFrame, store: ModelStore, table: SnapshotTable
) -> None:
    """Reclassify all reviews with the latest saved model and store the movies that have reviews."""
    classified = with_review_sentiments(reviews.with_reviews(movies), store.newest())
    table.replace(
        with_sentiment_score(
            reviews.replace_sentiments(classified, col("sentiments")).drop("sentiments")
        )
    )


def rescore_with_labels(
    movies: DataFrame, labels: DataFrame, table: SnapshotTable
) -> None:
    """Override the stored sentiments with manual labels and store all movies."""
    table.replace(with_sentiment_score(reviews.apply_labels(movies, labels)))
