"""Helpers for the steps that work on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reelmood.llm.columns import null_to_empty


def text_bytes() -> Column:
    """The column ``text`` in UTF-8. ``bytes.split`` cuts at ASCII white space only, and so finds exactly its words."""
    return null_to_empty("text").cast("binary").alias("text")


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, which bounds a task's working memory."""
    for batch in batches:
        filled = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in pairwise([*find_run_starts(filled), batch.num_rows]):
            yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, one after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
