"""Aspect-based sentiment analysis of movie reviews, using the sentences that mention each aspect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    size,
    split,
    struct,
    transform,
)

from reelmood.functions.movie import truncated_mean
from reelmood.functions.text import terms
from reelmood.learning.model import Model
from reelmood.learning.scoring import predicted_sentiments, with_scores
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once

ASPECTS = (
    "acting",
    "cast",
    "dialogue",
    "effects",
    "ending",
    "music",
    "pacing",
    "plot",
    "script",
    "story",
)
SENTENCE_END = r"[.!?\n]"


def sentiment_by_aspect(
    movies: DataFrame, model: Model, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Count total and ``positive`` sentences per movie and ``aspect``, and compute a score from 0 to 10.

    Each sentence that mentions an aspect is classified independently. Most mention none and are never scored.
    """

    def tag_aspects(sentence: Column) -> Column:
        mentioned = array_distinct(
            F.filter(terms(sentence), lambda term: term.isin(list(aspects)))
        )
        return struct(sentence.alias("text"), mentioned.alias("aspects"))

    sentences = transform(
        split(array_join("reviews.content", "\n"), SENTENCE_END), tag_aspects
    )
    mentions = with_column_evaluated_once(
        repartition_if_small(movies),
        "sentences",
        F.filter(sentences, lambda sentence: size(sentence["aspects"]) > 0),
    )
    mentions = mentions.filter(size("sentences") > 0).select("movie_id", "sentences")
    predictions = arrays_zip(
        "sentences.aspects", predicted_sentiments("scores").alias("verdict")
    )
    return (
        with_scores(mentions, "sentences.text", {"scores": model})
        .select("movie_id", inline(predictions))
        .withColumn("aspect", explode("aspects"))
        .groupBy("movie_id", "aspect")
        .agg(count("*").alias("mentions"), F.sum("verdict").alias("positive"))
        .withColumn(
            "aspect_score", truncated_mean(10 * col("positive"), col("mentions"))
        )
    )
