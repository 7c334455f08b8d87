"""A Parquet table with one row per key, where upsert cost is roughly proportional to the batch size."""

import json
from collections import Counter, deque
from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from reelmood.operators.ranking import latest_per_key
from reelmood.sources.folders import Folder
from reelmood.sources.tables import VERSIONS_KEPT, Schema, empty_dataframe

# Compact a bucket once its ratio of pending rows to base rows exceeds this threshold.
MAX_PENDING_RATIO = 0.5
# Once a tier has this many pending segments, merge them into a single segment in the next tier.
LOADS_PER_TIER = 8
BASE_TIER = -1


class Segment(NamedTuple):
    """A data directory with per-bucket row counts. Holds either one bucket's base rows or pending rows in a tier."""

    path: str
    tier: int
    rows: dict[str, int]


class KeyedTable:
    """A merge-on-read table that keeps, for each key, the upserted row with the highest ``order`` value.

    Keys are hashed into ``buckets``, which defaults to the first writer's default parallelism. Batches are stored as
    pending segments and merged with the base segments on read. Only buckets with many pending rows are rewritten,
    and small segments are compacted together. Each version is a manifest of segments and their row counts, so
    planning a compaction never lists or inspects data files. Because the highest ``order`` value takes precedence,
    upserts are idempotent and can be applied in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[Column | str],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.order = order
        self.folder = Folder(spark, path)
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._made: set[str] = set()
        self._retired: deque[set[str]] = deque()

    def versions(self) -> list[str]:
        """List the version names, oldest first. Each upsert adds a version."""
        return (self.folder / "versions").names()

    def revision(self) -> int:
        """Return the number of committed upserts."""
        return max(map(int, self.versions()), default=0)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def upsert(self, batch_df: DataFrame, idempotency_key: str | None = None) -> None:
        """Insert new keys, and update existing keys where the incoming row has a higher ``order`` value.

        The batch is skipped if its ``idempotency_key`` matches that of the last committed batch.
        """
        old_segments, last_idempotency_key = self._current()
        if idempotency_key is not None and idempotency_key == last_idempotency_key:
            return
        previously_created = set(self._made)
        batch_df = batch_df.select(*empty_dataframe(self.spark, self.schema).columns)
        segments = (
            self._tidied([*old_segments, self._write_pending(batch_df, 0)])
            if old_segments
            else self._write_bases(batch_df)
        )
        manifest_path = f"versions/{self.revision() + 1:010d}"
        (self.folder / manifest_path).write_text(
            json.dumps(
                {
                    "buckets": self._buckets,
                    "delivery": idempotency_key,
                    "parts": segments,
                }
            )
        )
        # Delete only paths this writer created, and only once no version that readers may still be using needs them.
        candidate_paths = {seg.path for seg in old_segments} | (
            self._made - previously_created
        )
        self._retired.append(
            (candidate_paths & self._made) - {seg.path for seg in segments}
            | {manifest_path}
        )
        if len(self._retired) > VERSIONS_KEPT:
            for path in self._retired.popleft():
                (self.folder / path).discard()
                self._made.discard(path)

    def read(self) -> DataFrame:
        """Return the current row for each key. Base rows with no pending updates skip deduplication."""
        segments, _ = self._current()
        base_df = self._scan([seg for seg in segments if seg.tier == BASE_TIER])
        if all(seg.tier == BASE_TIER for seg in segments):
            return base_df
        pending_df = self._scan([seg for seg in segments if seg.tier != BASE_TIER])
        unmatched_df, matched_df = (
            base_df.join(pending_df.select(*self.keys), self.keys, how)
            for how in ("anti", "semi")
        )
        merged_df = latest_per_key(
            matched_df.unionByName(pending_df), self.keys, self.order
        )
        return unmatched_df.unionByName(merged_df).select(*base_df.columns)

    def _current(self) -> tuple[list[Segment], str | None]:
        if not (versions := self.versions()):
            return [], None
        manifest = json.loads((self.folder / f"versions/{versions[-1]}").read_text())
        self._buckets = manifest["buckets"]
        return [Segment(*entry) for entry in manifest["parts"]], manifest["delivery"]

    def _tidied(self, segments: list[Segment]) -> list[Segment]:
        base_counts, pending_counts = Counter(), Counter()
        for seg in segments:
            (base_counts if seg.tier == BASE_TIER else pending_counts).update(seg.rows)
        if buckets_to_compact := {
            bucket
            for bucket, count in pending_counts.items()
            if count > MAX_PENDING_RATIO * base_counts[bucket]
        }:
            new_base_segments = self._write_bases(
                self._rows_of(buckets_to_compact, segments)
            )
            segments = [
                seg._replace(
                    rows={
                        bucket: count
                        for bucket, count in seg.rows.items()
                        if bucket not in buckets_to_compact
                    }
                )
                for seg in segments
            ]
            segments += new_base_segments
        segments, tier = [seg for seg in segments if seg.rows], 0
        while (
            len(tier_segments := [seg for seg in segments if seg.tier == tier])
            >= LOADS_PER_TIER
        ):
            merged = self._write_pending(
                self._rows_of(
                    {bucket for seg in tier_segments for bucket in seg.rows},
                    tier_segments,
                ),
                tier + 1,
            )
            segments, tier = [
                *(seg for seg in segments if seg.tier != tier),
                merged,
            ], tier + 1
        return segments

    def _write_bases(self, df: DataFrame) -> list[Segment]:
        name = f"base-{uuid4().hex}"
        latest_df = latest_per_key(df, self.keys, self.order).withColumn(
            "bucket", self._bucket()
        )
        self.folder.add(
            name,
            latest_df.hint("rebalance", "bucket")
            .write.format("parquet")
            .partitionBy("bucket"),
        )
        segments = [
            Segment(f"{name}/bucket={bucket}", BASE_TIER, {bucket: count})
            for bucket, count in self._count(name).items()
        ]
        self._made.update(seg.path for seg in segments)
        return segments

    def _write_pending(self, df: DataFrame, tier: int) -> Segment:
        name = f"pending-{uuid4().hex}"
        self.folder.add(
            name, latest_per_key(df, self.keys, self.order).write.format("parquet")
        )
        self._made.add(name)
        return Segment(name, tier, self._count(name))

    def _count(self, name: str) -> dict[str, int]:
        written_df = self.spark.read.schema(self.schema).parquet(
            (self.folder / name).path
        )
        return dict(written_df.groupBy(self._bucket()).count().collect())

    def _rows_of(
        self, buckets: Collection[str], segments: Sequence[Segment]
    ) -> DataFrame:
        matching_segments = [
            seg for seg in segments if not seg.rows.keys().isdisjoint(buckets)
        ]
        return self._scan(matching_segments).filter(self._bucket().isin(*buckets))

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        paths = [(self.folder / seg.path).path for seg in segments]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self._buckets)).cast("string")
