"""Caches expensive objects on each Python worker for reuse across tasks."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class WorkerBroadcast:
    """Broadcasts raw ``data`` and lazily calls ``build`` on it once per Python worker."""

    def __init__(self, spark: SparkSession, data: Any, build: Callable[[Any], Any]):
        # Workers cache broadcast values, so entries added to this dict persist across tasks.
        self._slot = spark.sparkContext.broadcast({"data": data})
        self._build = build

    def get(self) -> Any:
        """Return this worker's cached object, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
