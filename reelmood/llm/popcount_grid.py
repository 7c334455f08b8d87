"""Finds 64-bit fingerprints within a small Hamming distance, using a range join on a grid of popcounts.

Each fingerprint is split into segments, whose popcounts are the coordinates of its grid point. Flipping a bit moves
the point by one step, so the Manhattan distance between two points is a lower bound on their Hamming distance. For
any two points within the radius, some cell is at most half the radius, rounded up, from both. Each fingerprint is
therefore replicated to all cells within that distance, and only fingerprints that share a cell are compared exactly.

Short segments give a fine grid in which unrelated fingerprints rarely collide: with two bits per segment there are
effectively 2**45 cells, and each fingerprint is replicated to about 49 for a radius of 2. For a larger radius, longer
segments reduce replication.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from reelmood.operators.joins import broadcast_if_small
from reelmood.workspace import truncate_lineage

# Expected number of fingerprints per block in the sample used to detect skewed cells.
SAMPLES_PER_BLOCK = 16
POINTS_PER_BATCH = 1024


def find_neighbour_edges(
    fingerprints: DataFrame, grid: "PopcountGrid", block_size: int = 512
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that form the same components as all pairs within the radius.

    The ``fingerprint`` column of ``fingerprints`` must be unique. Tasks return a spanning forest rather than all
    pairs. A cell with more than about ``block_size`` fingerprints is split into blocks, and each pair of blocks is
    compared in its own tile.
    """
    num_blocks = coalesce("blocks", lit(1))
    block = pmod(F.hash("fingerprint"), num_blocks)
    other_block = col("other")
    tiles = (
        _assign_to_cells(fingerprints, grid)
        .join(
            broadcast_if_small(_find_skewed_cells(fingerprints, grid, block_size)),
            "cell",
            "left",
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "cell",
            (
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
            "fingerprint",
        )
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
        .agg(collect_list("fingerprint").alias("visitors"))
    )
    return (
        tiles.filter(size("visitors") > 1)
        .select("visitors")
        .mapInArrow(grid.verify, "node long, root long")
    )


def _find_skewed_cells(
    fingerprints: DataFrame, grid: "PopcountGrid", block_size: int
) -> DataFrame:
    """Return the cells that need multiple ``blocks``. The block count is an estimate and does not affect correctness."""
    sample_interval = max(1, block_size // SAMPLES_PER_BLOCK)
    sampled = _assign_to_cells(
        fingerprints.filter(pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0),
        grid,
    )
    block_counts = sampled.groupBy("cell").agg(
        ceil(F.count("*") * sample_interval / block_size).alias("blocks")
    )
    return truncate_lineage(block_counts.filter(col("blocks") > 1))


def _assign_to_cells(fingerprints: DataFrame, grid: "PopcountGrid") -> DataFrame:
    return fingerprints.select("fingerprint").mapInArrow(
        grid.visit, "cell long, fingerprint long"
    )


@dataclass(frozen=True)
class PopcountGrid:
    """A popcount grid for a Hamming ``radius``, with executor-side cell assignment and candidate verification."""

    radius: int = 2
    segment_bits: int = 2

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one row of per-segment popcounts for each fingerprint."""
        return np.bitwise_count(self._segments(fingerprints.view(np.uint64))).astype(
            np.int8
        )

    def visit(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each ``fingerprint`` to every ``cell`` within half the radius, rounded up."""
        for batch in batches:
            for start in range(0, batch.num_rows, POINTS_PER_BATCH):
                fingerprints = (
                    batch["fingerprint"].slice(start, POINTS_PER_BATCH).to_numpy()
                )
                # Encode each point as a cell id by packing each popcount into the bits of its segment.
                cells = (
                    self.points(fingerprints).astype(np.uint64) << self._shifts()
                ).sum(axis=1)
                for step in range((self.radius + 1) // 2):
                    cells, fingerprints = self._stepped(cells, fingerprints)
                    if step:
                        cells, fingerprints = np.unique(
                            [cells.view(np.int64), fingerprints], axis=1
                        )
                yield pa.record_batch(
                    {"cell": cells.view(np.int64), "fingerprint": fingerprints}
                )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the fingerprints in each tile, first by Manhattan distance and then by exact Hamming distance."""
        for batch in batches:
            fingerprints = batch["visitors"].flatten().to_numpy()
            tile_sizes = pc.list_value_length(batch["visitors"]).to_numpy()
            tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            points = self.points(nodes)
            roots = np.arange(len(nodes))
            pending = np.arange(len(fingerprints))
            for offset in count(1):
                pending = pending[pending + offset < tile_ends[pending]]
                if not len(pending):
                    break
                pairs = np.stack(
                    [node_indices[pending], node_indices[pending + offset]]
                )
                pairs = pairs[
                    :,
                    np.abs(points[pairs[0]] - points[pairs[1]]).sum(axis=1)
                    <= self.radius,
                ]
                hamming_distances = np.bitwise_count(
                    (nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64)
                )
                roots = _union_pairs(roots, pairs[:, hamming_distances <= self.radius])
            has_parent = roots < np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
            )

    def _stepped(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the (cell, fingerprint) assignments with the adjacent cells along every axis."""
        cells = cells.astype(np.uint64)
        popcounts = self._segments(cells)
        strides = np.uint64(1) << self._shifts()
        (up_rows, up_axes), (down_rows, down_axes) = np.nonzero(
            popcounts < self.segment_bits
        ), np.nonzero(popcounts)
        expanded_cells = np.concatenate(
            [
                cells,
                cells[up_rows] + strides[up_axes],
                cells[down_rows] - strides[down_axes],
            ]
        )
        return expanded_cells, np.concatenate(
            [fingerprints, fingerprints[up_rows], fingerprints[down_rows]]
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.segment_bits, dtype=np.uint64)

    def _segments(self, values: np.ndarray) -> np.ndarray:
        return values[:, None] >> self._shifts() & np.uint64(2**self.segment_bits - 1)


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find) and return ``roots``, mapping each index to the smallest in its set."""
    while (roots[pairs[0]] != roots[pairs[1]]).any():
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
