"""Packs document chunks into fixed-length sequences with little padding.

Chunk lengths are rounded up into a fixed number of buckets (widths), and the cutting-stock problem is solved on their
histogram, whose size is independent of the corpus. Each resulting pattern is assigned a range of sequence ids. Chunks
of each width are ranked in a seeded order over range partitions, and a chunk's sequence id is computed from its rank.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmood.llm.batches import concat_ranges
from reelmood.llm.columns import unique_column_name
from reelmood.llm.cutting_stock import Pattern, solve_cutting_stock
from reelmood.llm.tokenizing import min_id_bytes, tokenize_and_chunk
from reelmood.operators.ordering import with_position
from reelmood.workspace import truncate_lineage

SEQUENCES_PER_BATCH = 256
SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["width", "first_rank", "pieces", "first_sequence", "sequences"], pa.int64()
    )
)


@dataclass(frozen=True)
class Packer:
    """Packs chunks into sequences of ``capacity`` tokens, using at most ``widths`` length buckets."""

    capacity: int = 4096
    widths: int = 512
    pad_id: int = 0
    seed: int = 0

    def pack(self, docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
        """Tokenize and pack ``docs``. See ``assemble`` for the output and ``tokenize_and_chunk`` for edge cases."""
        chunks = tokenize_and_chunk(
            docs,
            tokenizer_path,
            end_id,
            self.capacity,
            min_id_bytes(tokenizer_path, end_id),
        )
        return self.assemble(self._with_sequence(chunks))

    def place(self, chunks: DataFrame) -> DataFrame:
        """Add a zero-based ``sequence_id`` and the token ``offset`` of each chunk within its sequence.

        ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to the capacity. Other columns are passed
        through, but an existing ``sequence_id`` or ``offset`` is overwritten. Duplicate rows are placed separately.
        """
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            "doc_id", "start", "length"
        )
        offset = F.sum("length").over(
            sequence_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with_sequence(chunks).withColumn("offset", zeroifnull(offset))

    def assemble(self, assigned_chunks: DataFrame) -> DataFrame:
        """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``input_ids`` and chunk provenance.

        Provenance is given by ``doc_ids``, ``starts`` and ``lengths``, in chunk order. A sequence is padded to the
        capacity unless its length is a power of two, in which case it can be batched as is.
        """
        grouped = assigned_chunks.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("doc_id", "start", "length", "ids"))).alias(
                "pieces"
            ),
        )
        sequences = grouped.select(
            "sequence_id",
            "n_tokens",
            *(
                col(f"pieces.{name}").alias(f"{name}s")
                for name in ("doc_id", "start", "length")
            ),
            "pieces.ids",
        )
        pad = partial(_pad_sequences, capacity=self.capacity, pad_id=self.pad_id)
        return sequences.mapInArrow(
            pad, f"{sequences.drop('ids').schema.toDDL()}, input_ids array<int>"
        )

    def _with_sequence(self, chunks: DataFrame) -> DataFrame:
        chunk_id_col = unique_column_name(chunks, "piece")
        # Materialize to keep the generated ids stable and avoid tokenizing twice.
        chunks = truncate_lineage(
            chunks.drop("sequence_id").withColumn(
                chunk_id_col, monotonically_increasing_id()
            )
        )
        num_widths = min(self.widths, self.capacity)
        bucketed = chunks.select(
            col(chunk_id_col).alias("piece"),
            ceil(col("length") * num_widths / self.capacity).alias("width"),
            xxhash64(lit(self.seed), "doc_id", "start", "length").alias("lot"),
        )
        histogram = dict(bucketed.groupBy("width").count().collect())
        if not histogram.keys() <= set(range(1, num_widths + 1)):
            raise ValueError(f"Every piece needs a length from 1 to {self.capacity}")
        plan = solve_cutting_stock(
            np.array([histogram.get(width, 0) for width in range(num_widths + 1)])
        )
        # Safe to broadcast: a few rows per pattern, and the pattern count scales with the widths, not the corpus.
        slots = broadcast(chunks.sparkSession.createDataFrame(_build_slot_table(plan)))
        ranked = with_position(bucketed, ["width"], ["lot", "piece"]).join(
            slots, "width"
        )
        rank_in_slot = col("position") - col("first_rank")
        sequence_id = (col("first_sequence") + rank_in_slot % col("sequences")).alias(
            "sequence_id"
        )
        assignments = ranked.filter(rank_in_slot.between(0, col("pieces") - 1)).select(
            col("piece").alias(chunk_id_col), sequence_id
        )
        return chunks.join(assignments, chunk_id_col).drop(chunk_id_col)


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and width, with the rank range assigned round-robin to the pattern's sequences."""
    rows = []
    next_rank = defaultdict(int)
    next_sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for width, count in Counter(pattern).items():
            rows.append(
                dict(
                    zip(
                        SLOT_SCHEMA.names,
                        (
                            width,
                            next_rank[width],
                            num_sequences * count,
                            next_sequence_id,
                            num_sequences,
                        ),
                    )
                )
            )
            next_rank[width] += num_sequences * count
        next_sequence_id += num_sequences
    return pa.Table.from_pylist(rows, SLOT_SCHEMA)


def _pad_sequences(
    batches: Iterable[pa.RecordBatch], capacity: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace the binary-packed ``ids`` of each sequence's chunks with a padded ``input_ids`` list."""
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(SEQUENCES_PER_BATCH):
            token_counts = batch["n_tokens"].to_numpy()
            packed_ids = b"".join(batch["ids"].flatten().to_pylist())
            offsets = np.append(
                0,
                np.cumsum(
                    np.where(
                        np.bitwise_count(token_counts) == 1, token_counts, capacity
                    )
                ),
            )
            input_ids = np.full(offsets[-1], pad_id, np.int32)
            input_ids[concat_ranges(offsets[:-1], token_counts)] = np.frombuffer(
                packed_ids, f"<u{len(packed_ids) // token_counts.sum()}"
            )
            yield batch.drop_columns("ids").append_column(
                "input_ids", pa.ListArray.from_arrays(offsets, input_ids)
            )
