"""Term frequency statistics for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    spark_partition_id,
)

from reelmood.functions.text import terms
from reelmood.learning.model import Model
from reelmood.learning.stop_words import StopWords, without_stop_words
from reelmood.operators.costly import repartition_if_small

# Capacity of the frequent-items sketch. Keeps the count error below 0.03% of total occurrences.
TERMS_TRACKED = 10_000
# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def find_unknown_terms(
    movies: DataFrame, model: Model, stop_words: StopWords
) -> DataFrame:
    """Count occurrences, reviews and movies for each review term that is neither in the model nor a stop word.

    Known terms account for nearly all occurrences and are filtered out before aggregation.
    """
    reviews = repartition_if_small(movies).select(
        "movie_id", posexplode("reviews.content").alias("review_pos", "text")
    )
    tokens = reviews.select(
        "movie_id", "review_pos", explode(terms(col("text"))).alias("term")
    )
    unknown_tokens = model.joined_to(
        without_stop_words(tokens, stop_words), "left_anti"
    )
    counts_per_movie = unknown_tokens.groupBy("term", "movie_id").agg(
        count("*").alias("occurrences"),
        size(collect_set("review_pos")).alias("reviews"),
    )
    return counts_per_movie.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("reviews").alias("reviews"),
        count("*").alias("movies"),
    )


def estimate_frequent_terms(
    movies: DataFrame, stop_words: StopWords, min_fraction: float = 0.0045
) -> DataFrame:
    """Estimate which terms make up at least ``min_fraction`` of the ``total`` occurrences per stored ``sentiment``.

    Each task shuffles a fixed-size sketch instead of its full vocabulary.
    """
    reviews = repartition_if_small(movies).select(
        inline(
            arrays_zip(
                col("reviews.sentiment").alias("sentiment"),
                col("reviews.content").alias("text"),
            )
        )
    )
    tokens = reviews.select(
        "sentiment",
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        explode(terms(col("text"))).alias("term"),
    )
    tokens = without_stop_words(tokens, stop_words)
    max_items_tracked = lit(TERMS_TRACKED)
    partial_sketches = tokens.groupBy("sentiment", "merge_group").agg(
        call_function("approx_top_k_accumulate", col("term"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    merged_sketches = partial_sketches.groupBy("sentiment").agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    # At most 1 / min_fraction terms can reach the threshold; request twice as many to allow for overestimates.
    top_k = call_function(
        "approx_top_k_estimate",
        col("sketch"),
        lit(min(int(2 / min_fraction), TERMS_TRACKED)),
    )
    estimates = merged_sketches.select(
        "sentiment", inline(top_k).alias("term", "occurrences"), "total"
    )
    return estimates.filter(col("occurrences") >= min_fraction * col("total"))
