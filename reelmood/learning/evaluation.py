"""Evaluates saved models against labels, star ratings and each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    zip_with,
)

from reelmood.functions.movie import POSITIVE, margin_to_sentiment, sentiment_score
from reelmood.learning.model import Model
from reelmood.learning.scoring import predicted_sentiments, with_scores
from reelmood.operators.results import explode_genre_credits
from reelmood.operators.reviews import with_reviews

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
CONFUSION_COUNTS_TYPE = "array<struct<model_id:bigint,true_pos:bigint,false_neg:bigint,false_pos:bigint,true_neg:bigint>>"


def confusion_counts(texts: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's confusion matrix and ``accuracy`` on labelled texts in a single pass."""
    models_by_column = {f"scores_{index}": model for index, model in enumerate(models)}
    is_positive = col("label") == POSITIVE
    confusion_matrices = []
    for column, model in models_by_column.items():
        predicted_positive = predicted_sentiments(column)[0] == 1
        conditions = (
            actual & predicted
            for actual in (is_positive, ~is_positive)
            for predicted in (predicted_positive, ~predicted_positive)
        )
        confusion_matrices.append(
            struct(lit(model.model_id).cast("bigint"), *map(count_if, conditions))
        )
    totals = with_scores(texts, array("text"), models_by_column).agg(
        count("*").alias("texts"),
        array(*confusion_matrices).cast(CONFUSION_COUNTS_TYPE).alias("outcomes"),
    )
    accuracy = try_divide(col("true_pos") + col("true_neg"), "texts")
    return totals.select("texts", inline("outcomes")).select(
        "model_id",
        "texts",
        "true_pos",
        "false_neg",
        "false_pos",
        "true_neg",
        accuracy.alias("accuracy"),
    )


def model_changes_by_genre(movies: DataFrame, old: Model, new: Model) -> DataFrame:
    """Compare two models per genre: count flipped review predictions and compute each model's mean movie score."""
    scored = with_scores(
        with_reviews(movies), "reviews.content", {"old": old, "new": new}
    )
    predictions = scored.select(
        "genres", *(predicted_sentiments(name).alias(name) for name in ("old", "new"))
    )
    deltas = zip_with("new", "old", lambda after, before: after - before)
    per_movie = predictions.select(
        "genres",
        size("new").alias("reviews"),
        size(F.filter(deltas, lambda delta: delta > 0)).alias("to_positive"),
        size(F.filter(deltas, lambda delta: delta < 0)).alias("to_negative"),
        sentiment_score("old").alias("old_score"),
        sentiment_score("new").alias("new_score"),
    )
    return (
        explode_genre_credits(per_movie)
        .groupBy("genre")
        .agg(
            count("*").alias("movies"),
            *(
                F.sum(name).alias(name)
                for name in ("reviews", "to_positive", "to_negative")
            ),
            avg("old_score").alias("old_mean"),
            avg("new_score").alias("new_mean"),
        )
    )


def agreement_by_stars(movies: DataFrame, model: Model) -> DataFrame:
    """Summarize stored and predicted sentiments and their agreement rate per star rating, rounded down."""
    scored = with_scores(movies, "reviews.content", {"scores": model})
    reviews = scored.select(
        inline(
            arrays_zip(
                col("reviews.score").alias("given"),
                col("reviews.sentiment").alias("stored"),
                col("scores.margin").alias("margin"),
            )
        )
    )
    predicted = margin_to_sentiment(col("margin"))
    return reviews.groupBy(floor("given").alias("stars")).agg(
        count("*").alias("reviews"),
        count_if(col("stored") == 1).alias("stored_positive"),
        count_if(predicted == 1).alias("predicted_positive"),
        avg((col("stored") == predicted).cast("int")).alias("agreement"),
        avg("margin").alias("mean_margin"),
    )


def margin_quantiles_by_genre(movies: DataFrame, model: Model) -> DataFrame:
    """Count the ``reviews`` per genre and approximate the 5th, 50th and 95th percentiles of their margins."""
    scored = with_scores(movies, "reviews.content", {"scores": model})
    genre_margins = scored.select(
        explode(array_distinct("genres")).alias("genre"), "scores.margin"
    )
    quantiles = percentile_approx("margin", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        genre_margins.select("genre", explode("margin").alias("margin"))
        .groupBy("genre")
        .agg(
            count("*").alias("reviews"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )
