"""Join helpers that handle key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

# Per-row memory overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if its runtime size is small, and otherwise splits skewed
    partitions across tasks. Skew handling only applies when both sides read directly from a shuffle, which is not
    true of a table just aggregated by the join key. The rebalance hint guarantees that shuffle.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = 32 * 2**20) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits in ``max_bytes``; otherwise rebalance for a shuffle join."""
    size_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df.hint("rebalance")
