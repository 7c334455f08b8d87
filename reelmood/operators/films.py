"""Film deduplication, ranking and versioning. Rows with the same non-empty title and year are versions of one film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, lit, when

from reelmood.functions.movie import review_count, sentiment_score
from reelmood.operators.ranking import latest_per_key, top_k_per_group
from reelmood.schemas import MOVIE_FIELDS

FILM_KEY = ("title", "year")
SOURCE_STORED = "stored"
SOURCE_MESSAGE = "message"


def distinct_scored_films(movies: DataFrame, *columns: str) -> DataFrame:
    """Return each film's latest record, if it has reviews, with its sentiment score, ``review_count`` and ``columns``.

    Untitled rows cannot be matched on the film key, so each is treated as a separate film. Scores are computed
    before deduplication to avoid shuffling the reviews.
    """
    scored_movies = movies.select(
        *FILM_KEY,
        when(col("title") == "", col("movie_id")).alias("untitled_id"),
        "received_at",
        "movie_id",
        review_count().alias("review_count"),
        sentiment_score().alias("sentiment_score"),
        *columns,
    )
    films = latest_per_key(
        scored_movies, [*FILM_KEY, "untitled_id"], ["received_at", "movie_id"]
    )
    return films.filter(col("review_count") > 0).drop("untitled_id")


def top_films_per_genre(movies: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top titled films per genre by sentiment score, breaking ties by most reviews, then lowest id."""
    films = distinct_scored_films(movies.filter(col("title") != ""), "genres")
    film_genres = films.withColumn("genre", explode(array_distinct("genres")))
    order = [desc("sentiment_score"), desc("review_count"), "movie_id"]
    ranked = top_k_per_group(film_genres, ["genre"], order, limit)
    return ranked.select(
        "genre", "rank", "movie_id", *FILM_KEY, "review_count", "sentiment_score"
    )


def stored_versions(movies: DataFrame) -> DataFrame:
    """Convert stored movies to film version records."""
    return _to_versions(movies, SOURCE_STORED, "movie_id", "received_at")


def message_versions(movies: DataFrame) -> DataFrame:
    """Convert decoded messages to film version records."""
    return _to_versions(movies, SOURCE_MESSAGE, "message_id", "sent_at")


def version_order() -> list[Column]:
    """Return the sort keys for version precedence: latest update, then messages over stored rows, then highest id."""
    return [col("updated_at"), col("source") == SOURCE_MESSAGE, col("source_id")]


def _to_versions(
    movies: DataFrame, source: str, id_column: str, time_column: str
) -> DataFrame:
    return movies.filter(col("title") != "").select(
        lit(source).alias("source"),
        col(id_column).alias("source_id"),
        col(time_column).alias("updated_at"),
        *MOVIE_FIELDS,
    )
