"""Compute the five results: sentiment by genre, top directors, actors and years, and rating versus sentiment.

Movies are weighted equally, regardless of review count. Movies and array entries are not deduplicated, and
``''`` is treated as a valid name. Means are truncated before ranking, so ties are common; they are broken by
name in ascending order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmood.functions.movie import review_count, sentiment_score, truncated_mean
from reelmood.functions.ratings import PART_TYPE, PLACES, mean_rating, split_rating
from reelmood.operators.ranking import top_k, top_k_per_group

GENRE = "genre"
DIRECTOR = "director"
ACTORS = "actors"
YEARS = "years"
SCORE = "score"
RESULT_TOPICS = (GENRE, DIRECTOR, ACTORS, YEARS, SCORE)
RANKED_TOPICS = (DIRECTOR, ACTORS, YEARS)
LEADERBOARD_SIZE = 10


def with_sentiment_score(movies_df: DataFrame) -> DataFrame:
    """Add ``sentiment_score``, from 0 to 10, or null for movies without reviews."""
    return movies_df.withColumn("sentiment_score", sentiment_score())


def scored_movies(movies_df: DataFrame) -> DataFrame:
    """Keep and score the classified movies that have reviews. Only these contribute to the results."""
    return with_sentiment_score(movies_df.filter(review_count() > 0))


def explode_genre_credits(movies_df: DataFrame) -> DataFrame:
    """Explode ``genres`` into a ``genre`` column."""
    return movies_df.withColumn("genre", explode("genres"))


def explode_actor_credits(movies_df: DataFrame) -> DataFrame:
    """Explode ``actors`` into an ``actor`` column."""
    return movies_df.withColumn("actor", explode("actors"))


def drop_unknown_directors(movies_df: DataFrame) -> DataFrame:
    """Drop movies with a null director."""
    return movies_df.filter(col("director").isNotNull())


def drop_unknown_years(movies_df: DataFrame) -> DataFrame:
    """Keep movies with a known release year. Unknown years are stored as 0."""
    return movies_df.filter(col("year") > 0)


def truncated_mean_by(credits_df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``credits`` count, ``scored`` count, ``score_sum`` and truncated mean ``value`` per key."""
    totals_df = credits_df.groupBy(key_col).agg(
        count("*").alias("credits"),
        count("sentiment_score").alias("scored"),
        zeroifnull(F.sum("sentiment_score")).alias("score_sum"),
    )
    return totals_df.withColumn(
        "value", truncated_mean(col("score_sum"), col("scored"))
    )


def mean_sentiment_by(scored_df: DataFrame, key_col: str) -> DataFrame:
    """Return the count of scored ``movies`` and their truncated mean sentiment ``value`` per key."""
    return truncated_mean_by(scored_df, key_col).select(
        key_col, col("credits").alias("movies"), "value"
    )


def build_leaderboard(
    scored_df: DataFrame, key_col: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the keys with the highest truncated mean sentiment, ranked from 1."""
    return rank_means(mean_sentiment_by(scored_df, key_col), key_col, limit)


def rank_means(
    means_df: DataFrame, key_col: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the output of ``mean_sentiment_by`` and keep the top ``limit`` rows."""
    return top_k(means_df, [desc("value"), key_col], limit)


def mean_rating_and_sentiment(scored_df: DataFrame) -> DataFrame:
    """Return the overall truncated means of site rating and sentiment score, or no rows for empty input."""
    num_movies = count("*")
    part_sums = array(
        *(F.sum(get("parts", part_index)) for part_index in range(PLACES))
    )
    totals_df = scored_df.withColumn("parts", split_rating(col("score"))).agg(
        num_movies.alias("movies"),
        mean_rating(part_sums, num_movies).alias("score"),
        truncated_mean(F.sum("sentiment_score"), num_movies).alias("sentiment"),
    )
    return totals_df.filter(col("movies") > 0)


def aggregate_result_totals(
    scored_df: DataFrame, previous_totals_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate the totals for all five results by ``topic`` and ``name``, in one pass and one shuffle.

    ``previous_totals_df`` is added in if given. In streaming, these totals are the entire state, so all five results
    reflect the same movies. For the ``score`` topic, ``name`` is the rating part index; every movie has part 0.
    """
    names_by_topic = create_map(
        *(lit(GENRE), col("genres")),
        *(lit(DIRECTOR), array("director")),
        *(lit(ACTORS), col("actors")),
        *(lit(YEARS), array(when(col("year") > 0, col("year").cast("string")))),
        *(lit(SCORE), split_rating(col("score")).cast("array<string>")),
    )
    is_rating = col("topic") == SCORE
    credits_df = (
        scored_df.select(
            "sentiment_score", explode(names_by_topic).alias("topic", "names")
        )
        .select("sentiment_score", "topic", posexplode("names").alias("place", "name"))
        .filter(col("name").isNotNull())
        .select(
            "topic",
            when(is_rating, col("place").cast("string"))
            .otherwise(col("name"))
            .alias("name"),
            lit(1).cast("bigint").alias("movies"),
            col("sentiment_score").cast("bigint").alias("score_sum"),
            when(is_rating, col("name").cast(PART_TYPE))
            .cast("decimal(38,6)")
            .alias("rating_sum"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("movies", "score_sum", "rating_sum")
    )
    return (
        (
            credits_df
            if previous_totals_df is None
            else credits_df.unionByName(previous_totals_df)
        )
        .groupBy("topic", "name")
        .agg(*sum_exprs)
    )


def leaderboard_groups() -> list[Column]:
    """Return the grouping keys for ranking totals. Each genre is its own group, so it is always kept."""
    return [col("topic"), when(~col("topic").isin(*RANKED_TOPICS), col("name"))]


def leaderboard_order() -> list[Column]:
    """Return the sort expressions for ranking totals within a leaderboard."""
    mean = truncated_mean(col("score_sum"), col("movies"))
    name = col("name")
    return [mean.desc(), when(col("topic") == YEARS, name.try_cast("int")), name]


def to_result_entries(leaderboards_df: DataFrame) -> DataFrame:
    """Convert leaderboard totals to ``topic``, ``name`` and ``value`` rows."""
    topic = col("topic")
    name = col("name")
    num_movies = col("movies")
    mean_sentiment = truncated_mean(col("score_sum"), num_movies)
    rating_parts = collect_list(
        when(topic == SCORE, struct(name.try_cast("int"), "rating_sum"))
    )
    rating = mean_rating(sort_array(col("parts"))["rating_sum"], num_movies)
    overall_means = create_map(lit("sentiment"), mean_sentiment, lit("score"), rating)
    entries = when(topic != SCORE, create_map(name, mean_sentiment)).when(
        name == "0", overall_means
    )
    with_parts_df = leaderboards_df.withColumn(
        "parts", rating_parts.over(Window.partitionBy(topic))
    )
    return with_parts_df.select(
        "topic", explode(entries).alias("name", "value")
    ).filter(col("value").isNotNull())


def counted_movies(totals_df: DataFrame) -> int:
    """Return the number of movies included in the output of ``aggregate_result_totals``."""
    return (
        totals_df.filter(col("topic") == SCORE)
        .agg(zeroifnull(F.max("movies")))
        .first()[0]
    )


def compute_results(scored_df: DataFrame) -> DataFrame:
    """Compute the five results for a batch of scored movies, as ``topic``, ``name`` and ``value`` rows."""
    return to_result_entries(
        top_k_per_group(
            aggregate_result_totals(scored_df),
            leaderboard_groups(),
            leaderboard_order(),
            LEADERBOARD_SIZE,
        )
    )
