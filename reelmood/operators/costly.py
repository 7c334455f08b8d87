"""Helpers for expensive per-row operations, such as parsing and tokenising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Spark's minimum file split size (spark.sql.files.openCostInBytes).
MIN_SPLIT_BYTES = 4 * 2**20
# Minimum amount of compressed text that justifies a separate parsing or tokenising task.
MIN_TASK_BYTES = 128 * 2**10


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across cores if it is too small for Spark to parallelise. Large inputs are unchanged."""
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(parallelism, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 + 2 * size_bytes // MIN_SPLIT_BYTES
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expensive expression only once.

    During predicate pushdown, Catalyst inlines a column's expression into every filter it pushes past the projection.
    Producing the column with a generator prevents this, as filters on it cannot be pushed below the generator.
    """
    return df.withColumn(name, explode(array(expr)))
