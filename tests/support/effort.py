"""Collect metrics from Spark's status store for the jobs run inside a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Total shuffle, spill and output bytes, total shuffled rows, and the highest mean bytes read per task in any stage."""

    moved_bytes: int = 0
    shuffled_rows: int = 0
    read_bytes_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` instance that is populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.moved_bytes += (
                stage.shuffleWriteBytes()
                + stage.diskBytesSpilled()
                + stage.outputBytes()
            )
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            avg_read_bytes = (stage.inputBytes() + stage.shuffleReadBytes()) / max(
                1, stage.numCompleteTasks()
            )
            metrics.read_bytes_per_task = max(
                metrics.read_bytes_per_task, avg_read_bytes
            )
