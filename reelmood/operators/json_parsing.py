"""Parse a text column as strict JSON. Use ``functions.strict_json`` to inspect the result."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmood.operators.costly import with_column_evaluated_once

# Shorter inputs cannot exceed any of Spark's parser limits, the lowest of which is 1000 digits per number.
MIN_OVERSIZED_TEXT_LENGTH = 1000


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the variant column ``name``, which is SQL null unless ``text`` is exactly one JSON value.

    It is also null if the input exceeds the parser's limits; see ``parse_oversized_json``.

    For duplicate object keys, the last value wins. Spark only supports this through a session-level config, which
    this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. To detect trailing content, parse [text, hash of text] instead:
    # the sentinel hash is the second element only if the text is exactly one complete value.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(name, "$[1]", "string") == sentinel
    parsed_value = when(is_single_value, try_variant_get(name, "$[0]", "variant"))
    return with_column_evaluated_once(df.withColumn(name, wrapped), name, parsed_value)


def parse_oversized_json(
    text: Column, parsed: Column, parser: Callable[[str], object], result_type: str
) -> Column:
    """Apply a fallback ``parser`` to inputs Spark may have rejected only for their size; return null otherwise.

    Only those inputs are sent from the JVM to Python.
    """
    oversized_text = when(
        parsed.isNull() & (octet_length(text) >= MIN_OVERSIZED_TEXT_LENGTH), text
    )
    return apply_text_udf(parser, result_type, oversized_text)


def apply_text_udf(
    function: Callable, result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply a function from ``functions.json_text`` as an Arrow UDF. Return null where ``text`` is null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if row[0] is None else function(*row) for row in rows], arrow_type
        )

    return apply(text, *extra_columns)
