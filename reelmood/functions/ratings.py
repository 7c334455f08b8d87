"""Exact averaging for ratings of any magnitude, treating each as a decimal with scale 6.

With floating-point sums, 6.7, 9.4 and 7.9 can average just under 8, which would truncate to 7. A double can also
overflow a decimal, so each rating is split into 18-digit chunks that are summed separately by position.
"""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    format_string,
    greatest,
    least,
    lit,
    nanvl,
    regexp_replace,
    reverse,
    rtrim,
    split,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)

from reelmood.functions.movie import truncated_mean

DIGITS = 18
# Enough chunks to hold the 309 digits of the largest double.
PLACES = 18
PART_TYPE = "decimal(24,6)"


def split_rating(rating: Column) -> Column:
    """Split a rating into decimal chunks, least significant first. A typical rating needs only one.

    JSON numbers outside the double range are clamped to it. Null and NaN ratings are treated as unknown (0).
    """
    max_double = lit(sys.float_info.max)
    rating = least(
        greatest(nanvl(zeroifnull(rating), lit(0.0)), -max_double), max_double
    )
    digits = format_string(f"%0{DIGITS * PLACES}.0f", F.abs(rating))
    signed = regexp_replace(
        digits, lit(f"[0-9]{{{DIGITS}}}"), when(rating < 0, "-$0 ").otherwise("$0 ")
    )
    chunks = reverse(split(rtrim(signed), " ")).cast(f"array<{PART_TYPE}>")
    return when(
        F.abs(rating) < 10.0**DIGITS, array(rating.cast(PART_TYPE))
    ).otherwise(chunks)


def mean_rating(chunk_sums: Column, count: Column) -> Column:
    """Compute the truncated mean from per-position chunk sums. Return null only on integer overflow."""

    def accumulate(acc: Column, chunk_sum: Column) -> Column:
        return try_add(
            try_multiply(acc, lit(Decimal(10**DIGITS))), zeroifnull(chunk_sum)
        )

    def compute_mean(total: Column) -> Column:
        return when(
            F.abs(total.cast("double")) < count * 2.0**32, truncated_mean(total, count)
        )

    return aggregate(
        reverse(chunk_sums), lit(0).cast("decimal(38,6)"), accumulate, compute_mean
    )
