"""Analyse how budget and box office gross relate to review sentiment."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    explode,
    lit,
    ln,
    sqrt,
)

from reelmood.operators.ordering import exact_median

PREDICTORS = ("log_budget", "rating", "sentiment")
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_THRESHOLD = 1e-12


def filter_known_amounts(movies: DataFrame) -> DataFrame:
    """Keep movies with a known budget and gross. Unknown amounts are stored as 0."""
    return movies.filter((col("budget") > 0) & (col("gross") > 0))


def box_office_stats_by_sentiment(scored_movies: DataFrame) -> DataFrame:
    """Compute exact totals, the ``profitable`` count and the exact median gross-to-budget ratio per sentiment score."""
    movies = filter_known_amounts(scored_movies)
    totals = movies.groupBy("sentiment_score").agg(
        count("*").alias("movies"),
        F.sum(col("budget").cast("decimal(38,0)")).alias("total_budget"),
        F.sum(col("gross").cast("decimal(38,0)")).alias("total_gross"),
        count_if(col("gross") > col("budget")).alias("profitable"),
    )
    medians = exact_median(movies, ["sentiment_score"], col("gross") / col("budget"))
    return totals.join(
        medians.withColumnRenamed("median", "median_return"), "sentiment_score"
    )


def fit_gross_model(scored_movies: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(gross) on ln(budget), site rating and sentiment score.

    Return one row per ``feature`` with its ``coefficient``, the number of ``movies`` used and the ``rmse``.
    The result is empty if there is no unique solution.
    """
    observations = filter_known_amounts(scored_movies).filter(col("score") > 0)
    observations = observations.select(
        ln("budget").alias("log_budget"),
        col("score").alias("rating"),
        col("sentiment_score").cast("double").alias("sentiment"),
        ln("gross").alias("log_gross"),
    )
    fit = _fit_least_squares(observations, "log_gross")
    predicted = sum(
        (fit.get(name, 0.0) * col(name) for name in PREDICTORS),
        lit(fit.get("intercept")),
    )
    coefficients = create_map(*(lit(part) for entry in fit.items() for part in entry))
    metrics = observations.agg(
        count("*").alias("movies"),
        sqrt(avg((col("log_gross") - predicted) ** 2)).alias("rmse"),
    )
    features = explode(coefficients.cast("map<string,double>")).alias(
        "feature", "coefficient"
    )
    return metrics.select(features, "movies", "rmse")


def _fit_least_squares(observations: DataFrame, target_column: str) -> dict[str, float]:
    """Solve the normal equations from single-pass means and covariances. Return ``{}`` if the fit is not unique."""
    columns = (*PREDICTORS, target_column)
    moments = observations.agg(
        array(*(F.min(name) < F.max(name) for name in PREDICTORS)).alias("varies"),
        array(*(avg(name) for name in columns)).alias("means"),
        array(*(array(*(covar_pop(a, b) for b in columns)) for a in PREDICTORS)).alias(
            "covariances"
        ),
    ).first()
    if not all(moments.varies):
        return {}
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    stddevs = np.sqrt(covariances.diagonal())
    correlations = covariances[:, :-1] / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_THRESHOLD
    ):
        return {}
    slopes = np.linalg.solve(correlations, covariances[:, -1] / stddevs) / stddevs
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(PREDICTORS, slopes.tolist())),
    }
