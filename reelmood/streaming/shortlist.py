"""Incrementally maintains the exact top-k rows of a streaming aggregate, at a cost proportional to each batch's updates.

A mean can decrease, which can promote a key that the batch never updated into the top k. The shortlist therefore holds
far more than k rows, and a cutoff row marks the best rank that any key outside it can have (Yi et al., "Efficient
Maintenance of Materialized Top-k Views", 2003). Each batch upserts only its changed rows into the shortlist. The full
state store is read only when so many rows have dropped below the cutoff that the cutoff enters the top k.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by
from pyspark.sql.types import StructType

from reelmood.operators.ranking import top_k_per_group
from reelmood.operators.results import LEADERBOARD_SIZE
from reelmood.sources.tables import SnapshotTable
from reelmood.streaming.runner import MicroBatch
from reelmood.workspace import cached

SHORTLIST_SIZE = 1000


def read_state(
    spark: SparkSession,
    checkpoint: str,
    columns: Sequence[str],
    batch: int | None = None,
) -> DataFrame:
    """Read an aggregate's keys and sums from the state store as ``columns``, as of ``batch`` (default: the latest)."""
    options = {} if batch is None else {"batchId": batch}
    state = spark.read.format("statestore").options(**options).load(str(checkpoint))
    # The state store names value fields after their aggregate functions and adds a flag field after a decimal sum.
    value_ddl = ", ".join(
        f"v{i} {field.dataType.simpleString()}"
        for i, field in enumerate(state.schema[1].dataType)
    )
    flat = (
        state.select("key.*", col("value").cast(f"struct<{value_ddl}>"))
        .select("*", "value.*")
        .drop("value")
    )
    return flat.select(*flat.columns[: len(columns)]).toDF(*columns)


@dataclass(frozen=True)
class RankingSpec:
    """An aggregate's ``keys``, ranking ``groups`` and sort ``order``. The aggregate must have a ``movies`` count."""

    keys: Sequence[str]
    groups: Sequence[Column | str]
    order: Sequence[Column | str]


class TopKStore:
    """Stores the top-ranked rows of an update-mode streaming aggregate alongside its checkpoint."""

    def __init__(self, aggregate: DataFrame, ranking: RankingSpec, checkpoint: str):
        self._ranking = ranking
        self._checkpoint = checkpoint
        self._columns = aggregate.columns
        schema = (
            StructType(aggregate.schema.fields[:])
            .add("cutoff", "boolean")
            .add("rank", "integer")
        )
        self._table = SnapshotTable(
            aggregate.sparkSession, f"{checkpoint}/shortlist", schema
        )

    def after(self, batch: MicroBatch) -> DataFrame:
        """Apply the micro-batch and return rows that include every group's full leaderboard. Idempotent on replay."""
        updates = batch.rows.withColumn("cutoff", lit(False))
        shortlist = (
            self._update(updates, batch.number)
            if batch.number
            else self._store(updates)
        )
        return (
            shortlist.filter(col("rank") <= LEADERBOARD_SIZE)
            .select(*self._columns)
            .coalesce(1)
        )

    def _update(self, updates: DataFrame, batch: int) -> DataFrame:
        with cached(updates):
            shortlist = self._store(
                self._newest(updates, self._table.read().drop("rank"))
            )
            if (
                shortlist.filter(col("cutoff") & (col("rank") <= LEADERBOARD_SIZE))
                .coalesce(1)
                .isEmpty()
            ):
                return shortlist
            full_state = read_state(
                self._table.spark, self._checkpoint, self._columns, batch - 1
            )
            return self._store(
                self._newest(updates, full_state.withColumn("cutoff", lit(False)))
            )

    def _newest(self, updates: DataFrame, existing: DataFrame) -> DataFrame:
        latest_sums = (
            max_by(name, "movies").alias(name)
            for name in self._columns
            if name not in self._ranking.keys
        )
        return (
            updates.unionByName(existing)
            .groupBy(*self._ranking.keys, "cutoff")
            .agg(*latest_sums)
        )

    def _store(self, candidates: DataFrame) -> DataFrame:
        """Store each group's rows up to its first cutoff. At the size limit, the last stored row becomes the cutoff."""
        groups = self._ranking.groups
        order = [*self._ranking.order, desc("cutoff")]
        cutoff_flag = col("cutoff").cast("int")
        # Avoid count_if: when no row is a cutoff, Spark constant-folds it and skips the window group limit.
        ranked = top_k_per_group(
            candidates, groups, order, SHORTLIST_SIZE, cutoffs=F.sum(cutoff_flag)
        )
        shortlist = ranked.filter(col("cutoffs") == cutoff_flag)
        self._table.replace(
            shortlist.withColumn(
                "cutoff", col("cutoff") | (col("rank") == SHORTLIST_SIZE)
            )
        )
        return self._table.read()
