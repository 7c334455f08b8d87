"""Reports on directors and actors. Null and empty names are ignored, and a person counts once per movie."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    posexplode_outer,
    when,
    zeroifnull,
)

from reelmood.functions.movie import distinct_known_names, names_by_role
from reelmood.operators.joins import lookup_join
from reelmood.operators.ranking import top_k_per_group
from reelmood.operators.results import LEADERBOARD_SIZE, drop_unknown_years

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%, using at most 16 KB.
SKETCH_PRECISION = 14


def rank_established_people(
    scored: DataFrame, min_movies: int = 5, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top directors and actors by unrounded mean sentiment, requiring at least ``min_movies`` movies."""
    credits_df = scored.select(
        "sentiment_score", explode(names_by_role()).alias("role", "names")
    )
    grouped_by_person = credits_df.withColumn("name", explode("names")).groupBy(
        "role", "name"
    )
    means_df = grouped_by_person.agg(
        count("*").alias("movies"), avg("sentiment_score").alias("mean_sentiment")
    )
    order_cols = [desc("mean_sentiment"), desc("movies"), "name"]
    leaderboards_df = top_k_per_group(
        means_df.filter(col("movies") >= min_movies), ["role"], order_cols, limit
    )
    return leaderboards_df.select("role", "rank", "name", "movies", "mean_sentiment")


def career_trends(scored: DataFrame) -> DataFrame:
    """Return each movie with its director's movie count, mean score and maximum score from prior years.

    The window runs over one row per director and year, so prolific directors do not skew its partitions.
    """
    credited_df = drop_unknown_years(scored).filter(col("director") != "")
    movies_df = credited_df.select("movie_id", "director", "year", "sentiment_score")
    yearly_stats_df = movies_df.groupBy("director", "year").agg(
        count("*").alias("movies"),
        F.sum("sentiment_score").alias("total"),
        F.max("sentiment_score").alias("best"),
    )
    prior_years_window = (
        Window.partitionBy("director")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats_df = yearly_stats_df.select(
        "director",
        "year",
        zeroifnull(F.sum("movies").over(prior_years_window)).alias("earlier_movies"),
        (
            F.sum("total").over(prior_years_window)
            / F.sum("movies").over(prior_years_window)
        ).alias("earlier_mean"),
        F.max("best").over(prior_years_window).alias("earlier_best"),
    )
    trends_df = lookup_join(movies_df, prior_stats_df, ["director", "year"])
    return trends_df.select(
        *movies_df.columns, "earlier_movies", "earlier_mean", "earlier_best"
    )


def partnerships(scored: DataFrame, min_movies: int = 2) -> DataFrame:
    """Return recurring director-actor pairs with their mean score and the director's overall mean."""
    credited_df = scored.filter(col("director") != "")
    credits_df = credited_df.withColumn(
        "actor", explode(distinct_known_names(col("actors")))
    )
    pairs_df = credits_df.groupBy("director", "actor").agg(
        count("*").alias("movies"), avg("sentiment_score").alias("pair_mean")
    )
    director_means_df = credited_df.groupBy("director").agg(
        avg("sentiment_score").alias("director_mean")
    )
    return lookup_join(
        pairs_df.filter(col("movies") >= min_movies), director_means_df, "director"
    )


def approx_distinct_people_per_genre(movies_df: DataFrame) -> DataFrame:
    """Return each genre's exact count of ``movies`` and approximate distinct ``directors`` and ``actors``.

    Each task shuffles two small HyperLogLog sketches per genre instead of the names themselves.
    """
    movie_genres_df = movies_df.select(
        "director", "actors", explode(array_distinct("genres")).alias("genre")
    )
    credits_df = movie_genres_df.select(
        "genre", "director", posexplode_outer("actors").alias("billing", "actor")
    )
    is_first_credit = zeroifnull("billing") == 0

    def estimate_distinct_count(name: Column) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(nullif(name, lit("")), SKETCH_PRECISION)
        )

    return credits_df.groupBy("genre").agg(
        count_if(is_first_credit).alias("movies"),
        estimate_distinct_count(when(is_first_credit, col("director"))).alias(
            "directors"
        ),
        estimate_distinct_count(col("actor")).alias("actors"),
    )
