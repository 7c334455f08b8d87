"""Reports relating review sentiment to genre, release year and site rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from reelmood.functions.movie import review_count, sentiment_score
from reelmood.operators.ranking import top_k
from reelmood.operators.results import drop_unknown_years


def aggregate_by_genre_and_year(scored_df: DataFrame) -> DataFrame:
    """Average sentiment and known ratings at each ``level``: ``genre_year``, ``genre``, ``year`` and ``all``.

    A cube over the exploded genres would count a movie once per genre in the totals. To avoid this, the totals
    are computed from one extra row per movie with a null genre.
    """
    genres_with_null = array_union("genres", array(lit(None)))
    movie_genres_df = drop_unknown_years(scored_df).withColumn(
        "genre", explode(genres_with_null)
    )
    aggregated_df = movie_genres_df.groupingSets(
        [["genre", "year"], ["genre"]], "genre", "year"
    ).agg(
        count("*").alias("movies"),
        avg("sentiment_score").alias("mean_sentiment"),
        avg(when(col("score") > 0, col("score"))).alias("mean_rating"),
    )
    has_genre = col("genre").isNotNull()
    has_year = col("year").isNotNull()
    level = (
        when(has_genre & has_year, "genre_year")
        .when(has_genre, "genre")
        .when(has_year, "year")
    )
    return aggregated_df.select(level.otherwise("all").alias("level"), "*")


def largest_rating_gaps(
    movies_df: DataFrame, min_reviews: int = 5, limit: int = 100
) -> DataFrame:
    """Return the top rated movies by absolute rating-sentiment ``gap``, requiring ``min_reviews`` reviews."""
    metrics_df = movies_df.select(
        "movie_id",
        "title",
        review_count().alias("review_count"),
        "score",
        sentiment_score().alias("sentiment_score"),
    )
    candidates_df = metrics_df.filter(
        (col("score") > 0) & (col("review_count") >= max(1, min_reviews))
    )
    gaps_df = candidates_df.withColumn(
        "gap", F.round(col("score") - col("sentiment_score"), 6)
    )
    return top_k(
        gaps_df, [F.abs("gap").desc(), desc("review_count"), "movie_id"], limit
    )
