"""Running aggregates over groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, greatest, least, zeroifnull


class MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))
XOR = MergeableAggregate(bit_xor, lambda a, b: zeroifnull(a).bitwiseXOR(zeroifnull(b)))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_running_aggregates(
    sliced_df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    agg: MergeableAggregate,
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running aggregate of each of ``exprs`` over the group's preceding rows, excluding the current row.

    ``sliced_df`` must come from ``with_range_slices`` on ``group_col`` and ``order_by``. The window runs within each
    slice and is merged with the totals of earlier slices, so no task has to process more than one slice of a group.
    """
    preceding_rows = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_slices = (
        Window.partitionBy(group_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = sliced_df.groupBy(group_col, "slice").agg(
        *(agg.aggregate(expr).alias(name) for name, expr in exprs.items())
    )
    prefix_totals_df = totals_df.withColumns(
        {name: agg.aggregate(col(name)).over(preceding_slices) for name in exprs}
    )
    return sliced_df.join(prefix_totals_df, [group_col, "slice"]).withColumns(
        {
            name: agg.merge(col(name), agg.aggregate(expr).over(preceding_rows))
            for name, expr in exprs.items()
        }
    )
