"""Scores texts with a model.

A text's margin is the intercept plus the dot product of the weights and the text's L2-normalized TF-IDF vector.
Out-of-vocabulary terms are ignored, so the margin of a text with no known terms equals the intercept.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from reelmood.functions.movie import margin_to_label, margin_to_sentiment
from reelmood.functions.text import terms
from reelmood.learning.batch_vectors import (
    group_by_parent,
    get_parent_indices,
    compute_tfidf_vectors,
)
from reelmood.learning.model import Model
from reelmood.learning.term_table import fits_broadcast
from reelmood.operators.costly import repartition_if_small, with_column_evaluated_once
from reelmood.operators.joins import lookup_join
from reelmood.workspace import truncate_lineage

SCORES_TYPE = "array<struct<margin:double,known_terms:int>>"


def with_scores(
    df: DataFrame, texts: Column | str, models: Mapping[str, Model]
) -> DataFrame:
    """Score each row's array of ``texts`` with multiple models, tokenizing each text only once.

    Adds one column per key of ``models``: an array with each text's ``margin`` and number of ``known_terms``.
    Models are broadcast to avoid a shuffle, smallest first, while their cumulative size stays within the limit.
    The remaining models are applied with joins.
    """
    scored = repartition_if_small(df).withColumn(
        "term_lists", transform(texts, lambda text: terms(text))
    )
    names = sorted(models, key=lambda name: models[name].size_bytes)
    cumulative_bytes = accumulate(models[name].size_bytes for name in names)
    num_broadcast = sum(
        fits_broadcast(df.sparkSession, total) for total in cumulative_bytes
    )
    if broadcast_scores := [
        _score_with_broadcast(models[name]).alias(name)
        for name in names[:num_broadcast]
    ]:
        scored = with_column_evaluated_once(
            scored, "in_place", struct(*broadcast_scores)
        ).select(*scored.columns, "in_place.*")
    for name in names[num_broadcast:]:
        scored = _score_with_joins(scored, name, models[name])
    return scored.drop("term_lists")


def predicted_sentiments(scores_column: str) -> Column:
    """Convert a column added by ``with_scores`` to an array of sentiments (0 or 1)."""
    return transform(scores_column, lambda score: margin_to_sentiment(score["margin"]))


def with_review_sentiments(movies: DataFrame, model: Model) -> DataFrame:
    """Add ``sentiments``: the model's prediction for the content of each review, in review order."""
    scored = with_scores(movies, "reviews.content", {"scores": model})
    return scored.withColumn("sentiments", predicted_sentiments("scores")).drop(
        "scores"
    )


def with_prediction(texts: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """Add ``known_terms``, ``margin`` and the ``predicted`` label to a DataFrame with one text per row."""
    score = col("scores")[0]
    return with_scores(texts, array(column), {"scores": model}).select(
        *texts.columns,
        score["known_terms"].alias("known_terms"),
        score["margin"].alias("margin"),
        margin_to_label(score["margin"]).alias("predicted"),
    )


def _score_with_broadcast(model: Model) -> Column:
    broadcast_vocab = model.broadcast
    intercept = model.intercept

    @arrow_udf(SCORES_TYPE)
    def score_texts(batch: pa.Array) -> pa.Array:
        texts = batch.flatten()
        entries = compute_tfidf_vectors(texts, broadcast_vocab.get())
        products = (
            entries.value
            * broadcast_vocab.get().columns["weight"].to_numpy()[entries.slot]
        )
        margins = intercept + np.bincount(entries.text, products, len(texts))
        known_terms = np.bincount(entries.text, minlength=len(texts)).astype(np.int32)
        return group_by_parent(
            get_parent_indices(batch),
            len(batch),
            margin=margins,
            known_terms=known_terms,
        )

    return score_texts("term_lists")


def _score_with_joins(df: DataFrame, output_column: str, model: Model) -> DataFrame:
    indexed = truncate_lineage(df.withColumn("row_id", monotonically_increasing_id()))
    texts = indexed.select(
        "row_id", posexplode("term_lists").alias("position", "terms")
    )
    term_counts = (
        texts.withColumn("term", explode_outer("terms"))
        .groupBy("row_id", "position", "term")
        .count()
    )
    tfidf = col("count") * col("idf")
    margin = (
        zeroifnull(F.sum(tfidf * col("weight")) / sqrt(F.sum(tfidf**2)))
        + model.intercept
    )
    score = struct(
        margin.alias("margin"), count("idf").cast("int").alias("known_terms")
    )
    scores = (
        lookup_join(term_counts, model.terms, "term", "left")
        .groupBy("row_id", "position")
        .agg(score.alias("score"))
    )
    ordered_scores = sort_array(collect_list(struct("position", "score")))["score"]
    joined = indexed.join(
        scores.groupBy("row_id").agg(ordered_scores.alias(output_column)),
        "row_id",
        "left",
    )
    return joined.select(
        *df.columns,
        coalesce(output_column, array().cast(SCORES_TYPE)).alias(output_column),
    )
