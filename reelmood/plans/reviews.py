"""Queries for review text analysis, sentiment prediction and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.jobs import rescoring
from reelmood.learning import (
    aspects,
    calibration,
    evaluation,
    explanation,
    themes,
    word_usage,
)
from reelmood.learning.scoring import with_prediction
from reelmood.operators.reviews import hand_labelled, review_rows
from reelmood.plans import inputs
from reelmood.sources.corpus import TEST, select_labelled_texts
from reelmood.sources.tables import SnapshotTable, empty_dataframe, read_table
from reelmood.workspace import create_scratch_folder

COMPARISON_SCHEMA = (
    "genre string, movies bigint, reviews bigint, to_positive bigint, to_negative bigint, "
    "old_mean double, new_mean double"
)


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored review."""
    return review_rows(inputs.movies(spark, data_dir))


def attach_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hand labels into the reviews, store the movies, and return their updated sentiments."""
    table = rescoring.rescored_table(spark, create_scratch_folder(spark))
    rescoring.rescore_with_labels(
        inputs.movies(spark, data_dir),
        read_table(spark, data_dir, "review_labels"),
        table,
    )
    return _read_updated_sentiments(table)


def classify_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore reviewed movies with the latest model, store them, and return their updated sentiments."""
    table = rescoring.rescored_table(spark, create_scratch_folder(spark))
    rescoring.rescore_with_model(
        inputs.movies(spark, data_dir), inputs.models(spark, data_dir), table
    )
    return _read_updated_sentiments(table)


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's margin and predicted label for each corpus file."""
    model = inputs.models(spark, data_dir).newest()
    return with_prediction(inputs.corpus_files(spark, data_dir), model, "content").drop(
        "content"
    )


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's confusion matrix and accuracy on the test split."""
    test_texts = select_labelled_texts(inputs.corpus_files(spark, data_dir), TEST)
    return evaluation.confusion_counts(
        test_texts, inputs.models(spark, data_dir).models()
    )


def hand_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's confusion matrix and accuracy on hand-labelled production reviews."""
    labelled_reviews = hand_labelled(
        explode_reviews(spark, data_dir), read_table(spark, data_dir, "review_labels")
    )
    return evaluation.confusion_counts(
        labelled_reviews, inputs.models(spark, data_dir).models()
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest models' predictions by genre. Return no rows if fewer than two models exist."""
    models = inputs.models(spark, data_dir).models()
    if len(models) < 2:
        return empty_dataframe(spark, COMPARISON_SCHEMA)
    return evaluation.model_changes_by_genre(
        inputs.movies(spark, data_dir), old=models[-2], new=models[-1]
    )


def review_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored review sentiments with the latest model's predictions, grouped by star rating."""
    return evaluation.agreement_by_stars(
        inputs.movies(spark, data_dir), inputs.models(spark, data_dir).newest()
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the latest model's margins per genre."""
    model = inputs.models(spark, data_dir).newest()
    return evaluation.margin_quantiles_by_genre(inputs.movies(spark, data_dir), model)


def explain_movie_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to the latest model's predictions for each movie."""
    return explanation.top_contributing_terms(
        inputs.movies(spark, data_dir), inputs.models(spark, data_dir).newest()
    )


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary review terms for the latest model. If many are frequent, it needs retraining."""
    model = inputs.models(spark, data_dir).newest()
    return word_usage.find_unknown_terms(
        inputs.movies(spark, data_dir), model, inputs.stop_words(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in positive and in negative reviews."""
    return word_usage.estimate_frequent_terms(
        inputs.movies(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring review themes with their size, representative terms and sentiment."""
    reviews = review_rows(inputs.movies(spark, data_dir)).select(
        "stars", "sentiment", "content"
    )
    return themes.describe_themes(
        themes.assign_themes(reviews, inputs.stop_words(spark, data_dir))
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest model's sentence-level predictions by movie and aspect (acting, plot, music, etc.)."""
    return aspects.sentiment_by_aspect(
        inputs.movies(spark, data_dir), inputs.models(spark, data_dir).newest()
    )


def calibrate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's expected score from the latest model's probabilities, calibrated on hand labels."""
    model = inputs.models(spark, data_dir).newest()
    labelled_reviews = hand_labelled(
        explode_reviews(spark, data_dir), read_table(spark, data_dir, "review_labels")
    )
    if (sigmoid := calibration.fit_sigmoid(labelled_reviews, model)) is None:
        return empty_dataframe(
            spark, "movie_id bigint, review_count int, expected_score double"
        )
    return calibration.expected_scores(inputs.movies(spark, data_dir), model, sigmoid)


def _read_updated_sentiments(table: SnapshotTable) -> DataFrame:
    sentiments = col("reviews.sentiment").alias("sentiments")
    return table.read().select("movie_id", sentiments, "changed", "sentiment_score")
