"""Substring deduplication: remove every passage of a given length that occurs more than once in the corpus.

1. Recompression assigns each window of words an anchor, a high-level symbol shared by identical windows. Consecutive
   windows with the same anchor form a *segment*, identified by a hash of all its words. Only segments are shuffled,
   roughly one per dozen words.
2. Segments are counted by anchor and hash. If a segment occurs more than once, all its windows are duplicates. If
   its anchor occurs nowhere else, all its windows are unique.
3. The remaining anchors are ambiguous: they occur in different contexts, such as at the boundaries of a duplicate
   passage. One copy of each of their segments is compared window by window using 128-bit digests.

All counts are pre-aggregated and only single occurrences are joined back to their documents, so even a passage shared
by a third of the corpus causes no skew. The texts are shuffled once, by document.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from reelmood.llm.batches import (
    split_batches,
    concat_ranges,
    find_run_starts,
    text_bytes,
)
from reelmood.llm.columns import KEY_FIELDS, document_key
from reelmood.llm.recompression import find_window_anchors
from reelmood.operators.costly import repartition_if_small
from reelmood.operators.joins import lookup_join
from reelmood.workspace import truncate_lineage

DOCUMENT_KEY = ["doc_id", "text_hash"]
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text string"
# Maximum number of windows per recompression call, regardless of text length.
WINDOWS_PER_BATCH = 2**16


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in ``docs``.

    All occurrences are removed, including the first and those within the same document. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of word positions, end exclusive) and ``text``
    (the remaining words, joined by single spaces).

    Null text is treated as empty, and no words are removed from a text shorter than the window. Windows in duplicate
    rows count as duplicates. Ids may be null or non-unique. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts_df = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key().alias("key"), text_bytes()
    )
    segments_df = texts_df.select("key.*", "text").mapInArrow(
        partial(_extract_segments, window=window),
        f"{KEY_FIELDS}, first int, count int, anchor long, name long",
    )
    classified_df = texts_df.join(
        truncate_lineage(_classify_segments(segments_df)), "key", "left"
    )
    windows_df = classified_df.select("key.*", "text", "doubtful").mapInArrow(
        partial(_extract_ambiguous_windows, window=window),
        f"{KEY_FIELDS}, first int, copied boolean, high long, low long",
    )
    resolved_df = classified_df.join(
        _find_unique_windows(windows_df), "key", "left"
    ).select("key.doc_id", "text", "single", "cleared")
    return resolved_df.mapInArrow(
        partial(_remove_repeats, window=window), RESULT_SCHEMA
    )


def _classify_segments(segments_df: DataFrame) -> DataFrame:
    """Collect each document's unique (``single``) and ambiguous (``doubtful``) segments. The rest are duplicates."""
    variants_df = segments_df.groupBy("anchor", "name").agg(
        (F.count("*") > 1).alias("copied"),
        F.min(struct(*DOCUMENT_KEY, "first", "count")).alias("place"),
    )
    variants_df = truncate_lineage(variants_df.select("anchor", "copied", "place.*"))
    ambiguous_anchors_df = (
        variants_df.groupBy("anchor")
        .agg((F.count("*") > 1).alias("varied"))
        .filter("varied")
    )
    is_ambiguous = col("varied").isNotNull()
    return (
        lookup_join(variants_df, ambiguous_anchors_df, "anchor", "left")
        .filter(is_ambiguous | ~col("copied"))
        .groupBy(struct(*DOCUMENT_KEY).alias("key"))
        .agg(
            collect_list(when(~is_ambiguous, struct("first", "count"))).alias("single"),
            collect_list(when(is_ambiguous, struct("first", "count", "copied"))).alias(
                "doubtful"
            ),
        )
    )


def _find_unique_windows(windows_df: DataFrame) -> DataFrame:
    """Collect each document's ambiguous windows that occur exactly once into ``cleared``."""
    position_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "first")]
    counts_df = windows_df.groupBy("high", "low").agg(
        F.sum(1 + col("copied").cast("int")).alias("seen"), *position_aggs
    )
    unique_df = counts_df.filter(col("seen") == 1)
    return unique_df.groupBy(struct(*DOCUMENT_KEY).alias("key")).agg(
        collect_list("first").alias("cleared")
    )


class _WordBuffer:
    """Contiguous buffer of space-terminated words from a batch of texts, indexed by buffer-wide word position."""

    def __init__(self, texts: pa.Array):
        normalized_texts = [
            b" ".join([*text.split(), b""]) for text in texts.to_pylist()
        ]
        self.buffer = b"".join(normalized_texts)
        self.offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord(" ")) + 1
        )
        self.text_starts = np.searchsorted(
            self.offsets, np.cumsum([0, *map(len, normalized_texts)])
        )
        self.counts = np.diff(self.text_starts)
        self.total = len(self.offsets) - 1

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the bytes of each word range, end exclusive."""
        return map(
            self.buffer.__getitem__,
            map(slice, self.offsets[starts].tolist(), self.offsets[ends].tolist()),
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start positions of all windows that lie within a single text."""
        return concat_ranges(
            self.text_starts[:-1], np.maximum(self.counts - window + 1, 0)
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def listed(self, lists: pa.ListArray, positions: pa.Array) -> np.ndarray:
        """Convert text-relative ``positions``, grouped per text by ``lists``, to buffer-wide positions."""
        return (
            np.repeat(self.text_starts[:-1], _list_lengths(lists))
            + positions.to_numpy()
        )

    def windows_in(self, segments: pa.ListArray) -> np.ndarray:
        """Return the start positions of all windows in the given per-text segment lists."""
        flat_segments = segments.flatten()
        return concat_ranges(
            self.listed(segments, flat_segments.field("first")),
            flat_segments.field("count").to_numpy(),
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _hash_passages(passages: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, passages), np.uint64)


def _build_position_batch(
    batch: pa.RecordBatch, words: _WordBuffer, starts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build a batch with one row per start: the document key, the position within that document, and ``columns``."""
    row_indices = words.text_of(starts)
    relative_starts = (starts - words.text_starts[row_indices]).astype(np.int32)
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
        | {"first": relative_starts}
        | columns
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _WordBuffer(batch["text"])
        anchors = np.zeros(words.total, np.int64)
        anchor_starts = np.zeros(words.total, np.int64)
        for start in range(0, words.total - window + 1, WINDOWS_PER_BATCH):
            end = min(start + WINDOWS_PER_BATCH + window - 1, words.total)
            hashes, offsets = find_window_anchors(
                _hash_passages(
                    words.buffer[words.offsets[start] : words.offsets[end]].split()
                ),
                window,
            )
            (
                anchors[start : start + len(offsets)],
                anchor_starts[start : start + len(offsets)],
            ) = (hashes.view(np.int64), start + offsets)
        window_starts = words.window_starts(window)
        boundaries = np.union1d(
            find_run_starts(anchor_starts[window_starts]),
            find_run_starts(anchors[window_starts]),
        )
        starts = window_starts[boundaries]
        counts = np.diff(boundaries, append=len(window_starts))
        hashes = _hash_passages(
            words.between(starts, starts + counts + window - 1)
        ).view(np.int64)
        yield _build_position_batch(
            batch,
            words,
            starts,
            count=counts.astype(np.int32),
            anchor=anchors[starts],
            name=hashes,
        )


def _extract_ambiguous_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # Filter here rather than in the query plan so that both joins reuse the same shuffle of the texts.
    for batch in split_batches(
        batch.filter(_list_lengths(batch["doubtful"]) > 0) for batch in batches
    ):
        words = _WordBuffer(batch["text"])
        segments = batch["doubtful"].flatten()
        starts = words.windows_in(batch["doubtful"])
        is_duplicate = np.repeat(
            segments.field("copied").to_numpy(zero_copy_only=False),
            segments.field("count").to_numpy(),
        )
        digests = np.frombuffer(
            b"".join(
                map(xxhash.xxh3_128_digest, words.between(starts, starts + window))
            ),
            np.int64,
        )
        yield _build_position_batch(
            batch,
            words,
            starts,
            copied=is_duplicate,
            high=digests[0::2],
            low=digests[1::2],
        )


def _remove_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _WordBuffer(batch["text"])
        is_duplicate = np.zeros(words.total, bool)
        is_duplicate[words.window_starts(window)] = True
        is_duplicate[words.windows_in(batch["single"])] = False
        is_duplicate[words.listed(batch["cleared"], batch["cleared"].flatten())] = False
        starts, ends = _merge_window_ranges(words, np.flatnonzero(is_duplicate), window)
        list_offsets = np.searchsorted(starts, words.text_starts)
        doc_starts = words.text_starts[words.text_of(starts)]
        removed_ranges = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(
                    np.append(0, np.cumsum(ends - starts))[list_offsets]
                ),
                "removed": pa.ListArray.from_arrays(list_offsets, removed_ranges),
                "text": pa.array(
                    _remove_ranges(words, starts, ends, list_offsets), pa.string()
                ),
            }
        )


def _merge_window_ranges(
    words: _WordBuffer, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each text and return the range starts and ends."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > window) | (
        np.diff(words.text_of(window_starts)) > 0
    )
    return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + window


def _remove_ranges(
    words: _WordBuffer, starts: np.ndarray, ends: np.ndarray, list_offsets: np.ndarray
) -> list[bytes]:
    """Remove the given word ranges from each text. Consecutive ``list_offsets`` delimit the ranges of one text."""
    fragments = words.between(
        np.insert(ends, list_offsets[:-1], words.text_starts[:-1]),
        np.insert(starts, list_offsets[1:], words.text_starts[1:]),
    )
    return [
        b"".join(next(fragments) for _ in range(count + 1))[:-1]
        for count in np.diff(list_offsets).tolist()
    ]
