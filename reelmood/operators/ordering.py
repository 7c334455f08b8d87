"""Order-dependent calculations for groups that are too large for one task.

A regular window sorts each group in a single task. These operators range-partition the rows into evenly sized
slices, run the window within each slice, and pass state to later slices through one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelmood.workspace import truncate_lineage


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``position``: the number of preceding rows in the group, or the sum of their ``weight``."""
    weight = lit(1) if weight is None else weight
    sliced_df = with_range_slices(df, [*group_cols, *order_cols])
    preceding_slices_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(F.sum(weight).alias("slice_weight"))
        .select(
            *group_cols,
            "slice",
            F.sum("slice_weight").over(preceding_slices_window).alias("slice_offset")
        )
    )
    position = zeroifnull("slice_offset") + zeroifnull(
        F.sum(weight).over(preceding_rows_window)
    )
    return sliced_df.join(offsets_df, [*group_cols, "slice"]).select(
        *df.columns, position.alias("position")
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: ``value_col`` lagged by one row within each group, or null for the first row."""
    sliced_df = with_range_slices(df, [*group_cols, *order_cols])
    cross_slice_window = Window.partitionBy(*group_cols).orderBy("slice")
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    boundary_values_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(max_by(value_col, struct(*order_cols)).alias("last_value"))
        .select(
            *group_cols,
            "slice",
            lag("last_value").over(cross_slice_window).alias("handed_over")
        )
    )
    is_first_in_slice = row_number().over(slice_window) == 1
    previous = when(is_first_in_slice, col("handed_over")).otherwise(
        lag(value_col).over(slice_window)
    )
    return sliced_df.join(boundary_values_df, [*group_cols, "slice"]).select(
        *df.columns, previous.alias("previous")
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the exact ``median`` of ``value`` per group, averaging the two middle values for an even count."""
    value_counts_df = (
        df.groupBy(*group_cols, value.alias("value"))
        .count()
        .filter(col("value").isNotNull())
    )
    positions_df = with_position(value_counts_df, group_cols, ["value"], col("count"))
    group_sizes_df = positions_df.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    lower_middle = shiftright(col("size") - 1, 1)
    upper_middle = shiftright("size", 1)
    is_middle_value = (col("position") <= upper_middle) & (
        col("position") + col("count") > lower_middle
    )
    middle_values_df = positions_df.join(group_sizes_df, list(group_cols)).filter(
        is_middle_value
    )
    return middle_values_df.groupBy(*group_cols).agg(avg("value").alias("median"))


def with_range_slices(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_cols`` into roughly equal partitions and add the partition ID as ``slice``."""
    # Range boundaries are randomly sampled and would change on recomputation, so materialize the result.
    return truncate_lineage(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )
