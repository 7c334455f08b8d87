"""Explains a movie's classification by ranking the terms that contributed most."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    posexplode,
    sqrt,
    transform,
)

from reelmood.functions.text import terms
from reelmood.learning.batch_vectors import (
    group_by_parent,
    get_parent_indices,
    compute_tfidf_vectors,
)
from reelmood.learning.model import Model
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.ranking import top_k_per_group

# Round magnitudes to this many decimals before ranking, so floating-point summation order cannot break ties.
DECIMALS = 9


def top_contributing_terms(movies: DataFrame, model: Model, size: int = 3) -> DataFrame:
    """Return each movie's top ``size`` terms by absolute ``contribution`` to its mean review margin.

    Ranks start at 1, with ties broken by ascending term. No shuffle is needed if the model can be broadcast.
    """
    term_lists = transform("reviews.content", lambda text: terms(text))
    contents = repartition_if_small(movies).select(
        "movie_id", term_lists.alias("reviews")
    )
    rank_terms = _rank_with_broadcast if model.is_small else _rank_with_joins
    return rank_terms(contents, model, size).select(
        "movie_id", "rank", "term", "contribution"
    )


def _rank_with_broadcast(contents: DataFrame, model: Model, size: int) -> DataFrame:
    broadcast_vocab = model.broadcast

    @arrow_udf("array<struct<rank:int,term:string,contribution:double>>")
    def get_top_terms(movies: pa.Array) -> pa.Array:
        vocabulary = broadcast_vocab.get().columns
        review_to_movie = get_parent_indices(movies)
        entries = compute_tfidf_vectors(movies.flatten(), broadcast_vocab.get())
        vocab_size = max(1, len(vocabulary))
        flat_indices, inverse_indices = np.unique(
            review_to_movie[entries.text] * vocab_size + entries.slot,
            return_inverse=True,
        )
        movie_indices, term_indices = np.divmod(flat_indices, vocab_size)
        totals = (
            np.bincount(inverse_indices, entries.value)
            * vocabulary["weight"].to_numpy()[term_indices]
        )
        contributions = totals / np.bincount(review_to_movie)[movie_indices]
        # Each movie's contributions are already in term order, so the stable sort breaks ties by term.
        order = np.lexsort((-np.abs(contributions).round(DECIMALS), movie_indices))
        ranks = (
            np.arange(len(flat_indices))
            - np.searchsorted(movie_indices, movie_indices)
            + 1
        ).astype(np.int32)
        top_indices = order[ranks <= size]
        ranks = ranks[ranks <= size]
        top_terms = vocabulary["term"].take(term_indices[top_indices])
        return group_by_parent(
            movie_indices[top_indices],
            len(movies),
            rank=ranks,
            term=top_terms,
            contribution=contributions[top_indices],
        )

    return with_column_evaluated_once(
        contents, "leaders", get_top_terms("reviews")
    ).select("movie_id", inline("leaders"))


def _rank_with_joins(contents: DataFrame, model: Model, size: int) -> DataFrame:
    with_review_count = contents.withColumn("size", F.size("reviews"))
    reviews = with_review_count.select(
        "movie_id", "size", posexplode("reviews").alias("pos", "terms")
    )
    term_counts = (
        reviews.withColumn("term", explode("terms"))
        .groupBy("movie_id", "size", "pos", "term")
        .count()
    )
    tfidf = col("count") * col("idf")
    norm = sqrt(F.sum(tfidf**2).over(Window.partitionBy("movie_id", "pos")))
    known_terms = model.joined_to(term_counts).repartition("movie_id")
    review_contributions = known_terms.withColumn(
        "part", tfidf / norm * col("weight") / col("size")
    )
    contributions = review_contributions.groupBy("movie_id", "term").agg(
        F.sum("part").alias("contribution")
    )
    order = [F.round(F.abs("contribution"), DECIMALS).desc(), "term"]
    return top_k_per_group(contributions, ["movie_id"], order, size)
