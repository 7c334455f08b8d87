"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and groups are the connected
components. Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity join.

Null text is treated as empty. Text with no words has fingerprint 0 and is linked like any other.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, to_json

from reelmood.llm.batches import split_batches, text_bytes
from reelmood.llm.columns import KEY_FIELDS, document_key, unique_column_name
from reelmood.llm.components import connected_components
from reelmood.llm.popcount_grid import PopcountGrid, find_neighbour_edges
from reelmood.operators.costly import repartition_if_small
from reelmood.operators.joins import lookup_join
from reelmood.workspace import truncate_lineage

HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's group, and is null only if all ids in the group are null.
    Duplicate rows are preserved. Other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    groups_df = lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )
    return groups_df.select(
        "key.doc_id", "fingerprint", col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash and then by the other columns.
    Exact duplicate rows are reduced to one.
    """
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).filter(col("first") == col("leader"))
    tiebreaker = to_json(struct(docs["*"]).withField("text", col("text").isNull()))
    row_num = row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    ranked_df = docs.withColumn(key_col, document_key()).withColumn(
        row_num_col, row_num
    )
    # A semi join would be pushed below the window, which would then shuffle the texts a second time.
    deduped_df = ranked_df.filter(col(row_num_col) == 1).join(
        representatives_df.select(col("leader.key").alias(key_col)), key_col
    )
    return deduped_df.drop(key_col, row_num_col)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts_df = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key().alias("key"), text_bytes()
    )
    schema = f"key struct<{KEY_FIELDS}>, fingerprint long"
    return truncate_lineage(
        texts_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and its group's representative (``leader``)."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = truncate_lineage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    grid = PopcountGrid(max_distance, segment_bits=2 if max_distance <= 2 else 4)
    components_df = connected_components(
        find_neighbour_edges(distinct_df, grid)
    ).withColumnRenamed("node", "fingerprint")
    with_root_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return lookup_join(
        with_root_df,
        with_root_df.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    ).drop("root")


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        fingerprint_bytes = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": np.frombuffer(fingerprint_bytes, np.int64),
            }
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the shingle hashes. Only A-Z are lowercased, and a short text is one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
