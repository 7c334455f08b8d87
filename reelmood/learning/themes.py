"""Clusters reviews into themes using spherical k-means on their TF-IDF vectors."""

import math
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from reelmood.learning.stop_words import StopWords
from reelmood.learning.tfidf import with_terms
from reelmood.operators.ranking import top_k_per_group
from reelmood.workspace import truncate_lineage

# Hash buckets per distinct term, which keeps collisions rare for any vocabulary size.
DIMENSIONS_PER_TERM = 8
# MLlib requires an iteration limit. Every iteration lowers the cost, so k-means converges before reaching this one.
UNTIL_SETTLED = 2**31 - 1
# A k-means task holds 12 bytes for each term of its reviews and reads them in every iteration.
MAX_TERMS_PER_TASK = 8_000_000
SEED = 7
NO_THEME = 0


def assign_themes(
    reviews: DataFrame, stop_words: StopWords, themes: int = 8, tolerance: float = 1e-4
) -> DataFrame:
    """Replace each review's ``content`` with its ``terms`` and a 1-based ``theme`` (``NO_THEME`` if it has no terms).

    K-means iterates until no centroid moves by a cosine distance of more than ``tolerance``.
    """
    tokenized = truncate_lineage(
        with_terms(reviews.withColumnRenamed("content", "text"), stop_words)
    )
    non_empty_reviews = tokenized.filter(size("terms") > 0)
    empty_reviews = tokenized.filter(size("terms") == 0).withColumn(
        "theme", lit(NO_THEME)
    )
    if non_empty_reviews.isEmpty():
        return empty_reviews
    tfidf = _fit_tfidf(non_empty_reviews)
    kmeans = KMeans(
        k=themes,
        distanceMeasure="cosine",
        maxIter=UNTIL_SETTLED,
        tol=tolerance,
        seed=SEED,
    )
    predictions = kmeans.fit(
        tfidf.transform(_repartition_by_term_count(non_empty_reviews))
    ).transform(tfidf.transform(non_empty_reviews))
    clustered = predictions.select(
        *tokenized.columns, (col("prediction") + 1).alias("theme")
    )
    return truncate_lineage(clustered.unionByName(empty_reviews))


def describe_themes(clustered: DataFrame, words: int = 10) -> DataFrame:
    """Return each theme's number of ``reviews``, most distinctive ``words``, ``positive_share`` and ``mean_stars``.

    A word is distinctive if its document frequency is high within the theme and low in other themes.
    """
    review_terms = clustered.select(
        "theme", explode(array_distinct("terms")).alias("term")
    )
    doc_freqs = review_terms.groupBy("theme", "term").count()
    # Each window partition has at most one row per theme.
    share_of_term = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored_terms = doc_freqs.withColumn("telling", col("count") * share_of_term)
    top_terms = top_k_per_group(
        scored_terms, ["theme"], [desc("telling"), "term"], words
    )
    ordered_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    summaries = clustered.groupBy("theme").agg(
        count("*").alias("reviews"),
        avg("sentiment").alias("positive_share"),
        avg("stars").alias("mean_stars"),
    )
    joined = summaries.join(
        top_terms.groupBy("theme").agg(ordered_terms.alias("words")), "theme", "left"
    )
    return joined.select(
        "theme",
        "reviews",
        coalesce("words", array()).alias("words"),
        "positive_share",
        "mean_stars",
    )


def _repartition_by_term_count(reviews: DataFrame) -> DataFrame:
    """Split each file of stored reviews round-robin across tasks if any partition exceeds ``MAX_TERMS_PER_TASK``.

    Spark splits files by compressed size, and vectors take about eight times as much space as stored terms.
    Reading a file once per split is much cheaper than a shuffle and keeps the row order deterministic.
    """
    terms_per_partition = reviews.groupBy(spark_partition_id()).agg(
        F.sum(size("terms")).alias("load")
    )
    num_splits = math.ceil(
        terms_per_partition.agg(F.max("load")).first()[0] / MAX_TERMS_PER_TASK
    )
    split_id = reviews.metadataColumn("_metadata")["row_index"] % num_splits
    return reduce(
        DataFrame.union,
        (reviews.filter(split_id == index) for index in range(num_splits)),
    )


def _fit_tfidf(reviews: DataFrame) -> PipelineModel:
    num_features = (
        DIMENSIONS_PER_TERM * reviews.select(explode("terms")).distinct().count()
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="counts"
    )
    # Add 1 to match the classifier's IDF, so no review with terms gets a zero vector.
    idf = Vectors.dense(
        IDF(inputCol="counts").fit(hashing_tf.transform(reviews)).idf.toArray() + 1
    )
    return PipelineModel(
        [
            hashing_tf,
            ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="features"),
        ]
    )
