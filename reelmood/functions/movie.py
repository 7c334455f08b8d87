"""Column expressions for a single movie row.

Review counts reference ``reviews.sentiment`` rather than ``reviews``, so nested column pruning lets the
Parquet scan skip the review text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    when,
    zip_with,
)

POSITIVE = "pos"
NEGATIVE = "neg"


def review_count() -> Column:
    """Count the movie's reviews."""
    return array_size("reviews.sentiment")


def positive_count(sentiments: Column | str = "reviews.sentiment") -> Column:
    """Count the positive (1) values in a sentiment array, which defaults to the stored sentiments."""
    return array_size(sentiments) - array_size(array_remove(sentiments, 1))


def sentiment_score(sentiments: Column | str = "reviews.sentiment") -> Column:
    """Scale the positive review ratio to 0-10, rounded down (2 of 3 gives 6). Null if there are no reviews."""
    num_reviews = array_size(sentiments)
    # Avoid nullif: Spark rewrites it into an extra projection, which prevents nested column pruning.
    return when(
        num_reviews > 0, truncated_mean(positive_count(sentiments) * 10, num_reviews)
    )


def truncated_mean(total: Column, count: Column) -> Column:
    """Compute ``total / count`` with exact integer division. Return 0 for an empty group."""
    return call_function(
        "div", coalesce(total, lit(0)), greatest(count, lit(1))
    ).try_cast("int")


def label_to_sentiment(label: Column) -> Column:
    """Map the exact label ``neg`` to 0 and any other label to 1."""
    return (label != NEGATIVE).cast("int")


def margin_to_sentiment(margin: Column) -> Column:
    """Return 1 for a positive classifier margin, otherwise 0."""
    return (margin > 0).cast("int")


def margin_to_label(margin: Column) -> Column:
    """Return ``pos`` for a positive classifier margin, otherwise ``neg``."""
    return when(margin > 0, POSITIVE).otherwise(NEGATIVE)


def set_review_sentiments(sentiments: Column) -> Column:
    """Set each review's ``sentiment`` field to the value at the same index in ``sentiments``."""
    return zip_with(
        "reviews",
        sentiments,
        lambda review, value: review.withField("sentiment", value),
    )


def distinct_known_names(names: Column) -> Column:
    """Deduplicate an array of names, dropping null and ``''``, which represent an unknown person."""
    return array_except(names, array(lit(""), lit(None)))


def names_by_role() -> Column:
    """Map each role (``director``, ``actor``) to the movie's distinct known names for that role."""
    return create_map(
        lit("director"),
        distinct_known_names(array("director")),
        lit("actor"),
        distinct_known_names(col("actors")),
    )
