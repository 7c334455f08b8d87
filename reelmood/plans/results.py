"""Queries that compute sentiment scores and the five aggregate results from the stored movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, size

from reelmood.functions.movie import positive_count, review_count
from reelmood.jobs.messaging import publish_results
from reelmood.operators import results
from reelmood.operators.films import distinct_scored_films
from reelmood.plans import inputs
from reelmood.sources.topics import FolderBroker
from reelmood.workspace import create_scratch_folder


def movie_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's sentiment score (0 to 10) with its total and positive review counts."""
    return results.with_sentiment_score(inputs.movies(spark, data_dir)).select(
        "movie_id",
        "title",
        review_count().alias("review_count"),
        positive_count().alias("positive_count"),
        "sentiment_score",
    )


def truncated_mean_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's credit count and truncated mean sentiment score (0 if their movies have no reviews)."""
    movies = results.with_sentiment_score(inputs.movies(spark, data_dir))
    return results.truncated_mean_by(results.explode_actor_credits(movies), "actor")


def genre_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated mean sentiment score per genre."""
    return results.mean_sentiment_by(
        results.explode_genre_credits(inputs.scored(spark, data_dir)), "genre"
    )


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by truncated mean sentiment score."""
    return results.build_leaderboard(
        results.drop_unknown_directors(inputs.scored(spark, data_dir)), "director"
    )


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actors by truncated mean sentiment score."""
    return results.build_leaderboard(
        results.explode_actor_credits(inputs.scored(spark, data_dir)), "actor"
    )


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten release years by truncated mean sentiment score."""
    return results.build_leaderboard(
        results.drop_unknown_years(inputs.scored(spark, data_dir)), "year"
    )


def score_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall mean site rating and mean review sentiment."""
    return results.mean_rating_and_sentiment(inputs.scored(spark, data_dir))


def results_per_distinct_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five results from each film's latest record, so repeated fetches do not bias them."""
    films = distinct_scored_films(
        inputs.movies(spark, data_dir), "genres", "score", "director", "actors"
    )
    return results.compute_results(films)


def to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five results as JSON snapshots and read them back from the result topics."""
    broker = FolderBroker(spark, create_scratch_folder(spark))
    publish_results(inputs.movies(spark, data_dir), broker)
    return broker.read(*results.RESULT_TOPICS).select(
        "topic",
        size(json_object_keys("msg_value")).alias("entries"),
        col("msg_value").alias("snapshot"),
    )
