"""Column expressions shared by the corpus operators."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
KEY_FIELDS = "doc_id long, text_hash long"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64(null_to_empty("text"))).cast(
        f"struct<{KEY_FIELDS}>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(F.array(value), lambda x: body(x))[0]


def slice_from(values: Column, index: int) -> Column:
    """Drop the first ``index`` elements of the array."""
    return F.slice(values, index + 1, size(values))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so long arrays need few passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)
