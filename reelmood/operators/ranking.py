"""Deduplication and top-k operators. Each task reduces its rows before the shuffle, so hot keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols``. Supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(*df.columns)


def top_k(df: DataFrame, order_cols: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_cols`` with a leading 1-based ``rank``, computed after the limit."""
    rank = row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    k: int,
    **running_aggs: Column
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark plans this as a window group limit, which shuffles at most ``k`` rows per group and task,
    for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).

    Each entry in ``running_aggs`` adds a cumulative aggregate, up to and including the current row, in the same pass.
    """
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_cols = {
        name: expr.over(cumulative_window)
        for name, expr in {"rank": row_number(), **running_aggs}.items()
    }
    return df.withColumns(window_cols).filter(col("rank") <= k)
