"""Tables with one row per term, broadcast if their measured size is within the limit and joined otherwise."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reelmood.learning.batch_vectors import TermIndex
from reelmood.operators.joins import lookup_join
from reelmood.workers import WorkerBroadcast

BROADCAST_LIMIT_SETTING = "spark.reelmood.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
# Memory overhead per term, excluding the string itself: two doubles and an offset, rounded up.
BYTES_PER_TERM = 24


def term_bytes(term: Column | str) -> Column:
    """Return the in-memory size of one vocabulary entry, in bytes."""
    return octet_length(term).cast("bigint") + BYTES_PER_TERM


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@dataclass(frozen=True, eq=False)
class TermTable:
    """A vocabulary with one row per ``term``. It is not capped, so ``size_bytes`` grows with the training data."""

    terms: DataFrame
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return fits_broadcast(self.terms.sparkSession, self.size_bytes)

    @cached_property
    def broadcast(self) -> WorkerBroadcast:
        """The table as a ``TermIndex`` sorted by term, broadcast once to every worker. Requires ``is_small``."""
        if not self.is_small:
            raise ValueError(
                f"Terms of {self.size_bytes} bytes are beyond {BROADCAST_LIMIT_SETTING}"
            )
        table = self.terms.toArrow().sort_by("term")
        batch = pa.record_batch(
            [column.combine_chunks() for column in table.columns], table.column_names
        )
        return WorkerBroadcast(self.terms.sparkSession, batch, TermIndex)

    def joined_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``df`` on ``term``, handling skew from frequent terms."""
        if self.is_small:
            return df.join(F.broadcast(self.terms), "term", how)
        return lookup_join(df, self.terms, "term", how)
