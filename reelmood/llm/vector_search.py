"""Exact top-k inner product search using a pivot-distance index (based on Jagadish et al., "iDistance", 2005).

Each vector is assigned to an annulus around its nearest pivot, based on its distance to that pivot. By the triangle
inequality, the distance from a query to any vector in an annulus is at least the gap between the annulus and the
query's distance to the pivot, which gives an upper bound on the score. Each query ranks the annuli by this bound,
probes them in increasingly large steps, and stops once the next bound is below its k-th best score.

The number of pivots and annuli is capped. Vectors and queries stay in DataFrames and are joined by annulus and block,
so a skewed annulus is just split into more blocks. Vectors have integer components, so scores are exact.

Input rows have a ``vec_id`` and a ``vector``; other columns are ignored. A row is dropped if its id, its vector or any
component is null, or if its norm is large enough for a score to overflow. Duplicate ids are deduplicated by keeping
the lexicographically greatest vector. Shorter vectors are zero-padded.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmood.operators.ranking import top_k_per_group
from reelmood.sources.tables import empty_dataframe
from reelmood.workers import WorkerBroadcast
from reelmood.workspace import IterationCheckpointer, truncate_lineage

MAX_SQUARED_NORM = 9.2e18
NO_SCORE = np.iinfo(np.int64).min
EXPANSION = 16
QUERIES_PER_BLOCK = 512
PIVOT_REFINEMENTS = 5
# Bounds are relaxed by this fraction of the squared norms involved, which far exceeds their rounding error.
TOLERANCE = 1e-6
HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**62, floor(x)))


@dataclass(frozen=True)
class AnnulusStats:
    """Pivot vectors and summary statistics for each non-empty annulus."""

    pivots: np.ndarray
    annulus: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squared_norm: np.ndarray
    blocks: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        query_sq_norms = _squared_norms(queries)[:, None]
        distance = _pairwise_distances(queries, self.pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(distance - self.outer, self.inner - distance), 0)
        gap_bound = (query_sq_norms + self.squared_norm - gap**2) / 2
        pivot_bound = (
            _inner_products(queries, self.pivots)[:, self.pivot]
            + np.sqrt(query_sq_norms) * self.outer
        )
        return np.minimum(gap_bound, pivot_bound) + TOLERANCE * (
            query_sq_norms + self.squared_norm + self.outer**2
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialised vector ``blocks``, each belonging to one of the ``annuli``."""

    annuli: AnnulusStats
    blocks: DataFrame

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return the top ``k`` hits per query (``query_id``, ``rank``, ``vec_id``, ``score``). Lower ids win ties."""
        spark = queries.sparkSession
        vector = _filled(col("vector"), self.annuli.pivots.shape[1])
        queries = truncate_lineage(
            _filter_valid_vectors(queries).select(
                col("vec_id").alias("query_id"), vector.alias("vector")
            )
        )
        annuli_broadcast = WorkerBroadcast(
            spark, vars(self.annuli), lambda fields: AnnulusStats(**fields)
        )
        checkpointer = IterationCheckpointer()
        top_hits = empty_dataframe(spark, f"{HITS_SCHEMA}, rank int")
        step = range(1)
        while step.start < len(self.annuli.annulus):
            thresholds = top_hits.filter(col("rank") == k).select(
                "query_id", col("score").alias("floor")
            )
            probes = queries.join(thresholds, "query_id", "left").mapInArrow(
                partial(_generate_probes, shared=annuli_broadcast, step=step),
                "annulus long, block long, query_ids array<long>, floors array<long>, queries array<long>",
            )
            probed_blocks = probes.join(self.blocks, ["annulus", "block"])
            hits = probed_blocks.mapInArrow(
                partial(_search_blocks, k=k, skip_own_id=skip_own_id), HITS_SCHEMA
            ).union(top_hits.drop("rank"))
            top_hits = checkpointer.advance(
                top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
            )
            step = range(step.stop, step.stop * EXPANSION)
        return top_hits.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    annuli_per_pivot: int = 4,
    sample_size: int = 16_384,
    block_rows: int = 4096,
) -> PivotIndex:
    """Index all ``vectors``. Pivots and radii are fitted on at most ``sample_size`` rows and only affect speed."""
    vectors = truncate_lineage(_filter_valid_vectors(vectors))
    row_count, dimensions = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    vectors = vectors.withColumn("vector", _filled(col("vector"), dimensions))
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    sample = (
        _to_matrix(sample.flatten(), dimensions)
        if row_count
        else np.zeros((1, dimensions), np.int64)
    )
    pivots = _fit_pivots(sample, min(max_pivots, isqrt(row_count) // 8 + 1))
    assigned = truncate_lineage(
        vectors.mapInArrow(
            partial(
                _assign_annuli,
                pivots=pivots,
                radii=_fit_radii(sample, pivots, annuli_per_pivot),
            ),
            "vec_id long, vector array<long>, annulus long, pivot long, distance double, squared_norm double",
        )
    )
    # At most max_pivots * annuli_per_pivot rows.
    stats = assigned.groupBy("annulus", "pivot").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("squared_norm").alias("squared_norm"),
        ceil(count("*") / block_rows).alias("blocks"),
    )
    stats_table = stats.toArrow().sort_by("annulus")
    blocks = (
        assigned.join(
            broadcast(
                vectors.sparkSession.createDataFrame(
                    stats_table.select(["annulus", "blocks"])
                )
            ),
            "annulus",
        )
        .groupBy("annulus", pmod(xxhash64("vec_id"), col("blocks")).alias("block"))
        .agg(sort_array(collect_list(struct("vec_id", "vector"))).alias("members"))
        .withColumns(
            {"vec_ids": col("members.vec_id"), "vectors": flatten("members.vector")}
        )
    )
    annuli = AnnulusStats(
        pivots,
        **{name: stats_table[name].to_numpy() for name in stats_table.column_names},
    )
    return PivotIndex(annuli, truncate_lineage(blocks.drop("members")))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = typed.filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _filled(vector: Column, dimensions: int) -> Column:
    return F.slice(
        concat(vector, array_repeat(lit(0), dimensions - size(vector))), 1, dimensions
    )


def _to_matrix(components: pa.Array, dimensions: int) -> np.ndarray:
    return components.to_numpy().reshape(-1, dimensions)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1).astype(float)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster float64 when it can represent every partial sum."""
    if _squared_norms(left).max() * _squared_norms(right).max() < 2.0**104:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(left)[:, None]
            + _squared_norms(right)
            - 2.0 * _inner_products(left, right),
            0,
        )
    )


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    chunk_distances = (
        _pairwise_distances(chunk, pivots)
        for chunk in np.array_split(vectors, 1 + len(vectors) // QUERIES_PER_BLOCK)
    )
    nearest, distance = zip(
        *((chunk.argmin(axis=1), chunk.min(axis=1)) for chunk in chunk_distances)
    )
    return np.concatenate(nearest), np.concatenate(distance)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a fixed number of k-means iterations, seeded with the first sample vectors."""
    pivots = sample[:num_pivots].copy()
    for _ in range(PIVOT_REFINEMENTS):
        nearest, _ = _find_nearest_pivots(sample, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _fit_radii(sample: np.ndarray, pivots: np.ndarray, num_annuli: int) -> np.ndarray:
    """Compute the distance quantiles that split each pivot's vectors into equal-frequency annuli."""
    nearest, distance = _find_nearest_pivots(sample, pivots)
    radii = np.zeros((len(pivots), num_annuli - 1))
    for pivot in np.unique(nearest):
        radii[pivot] = np.quantile(
            distance[nearest == pivot], np.arange(1, num_annuli) / num_annuli
        )
    return radii


def _assign_annuli(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radii: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"].flatten(), pivots.shape[1])
        pivot, distance = _find_nearest_pivots(vectors, pivots)
        annulus = pivot * (radii.shape[1] + 1) + (distance[:, None] > radii[pivot]).sum(
            axis=1
        )
        index_columns = {
            "annulus": annulus,
            "pivot": pivot,
            "distance": distance,
            "squared_norm": _squared_norms(vectors),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"]} | index_columns
        )


def _generate_probes(
    batches: Iterable[pa.RecordBatch], shared: WorkerBroadcast, step: range
) -> Iterator[pa.RecordBatch]:
    """Yield, per block, the queries that rank its annulus within ``step`` and cannot prune it by score bound."""
    annuli: AnnulusStats = shared.get()
    for batch in batches:
        for start in range(0, batch.num_rows, QUERIES_PER_BLOCK):
            chunk = batch.slice(start, QUERIES_PER_BLOCK)
            query_ids = chunk["query_id"].to_numpy()
            thresholds = chunk["floor"].fill_null(NO_SCORE).to_numpy()
            queries = _to_matrix(chunk["vector"].flatten(), annuli.pivots.shape[1])
            bounds = annuli.score_bounds(queries)
            probe_mask = np.zeros(bounds.shape, bool)
            np.put_along_axis(
                probe_mask,
                np.argsort(-bounds, axis=1, stable=True)[:, step.start : step.stop],
                True,
                axis=1,
            )
            probe_mask &= bounds >= thresholds[:, None]
            for annulus_idx in np.flatnonzero(probe_mask.any(axis=0)):
                query_mask = probe_mask[:, annulus_idx]
                probe = {
                    "query_ids": [query_ids[query_mask]],
                    "floors": [thresholds[query_mask]],
                    "queries": [queries[query_mask].ravel()],
                }
                for block in range(annuli.blocks[annulus_idx]):
                    yield pa.record_batch(
                        {"annulus": [annuli.annulus[annulus_idx]], "block": [block]}
                        | probe
                    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's top ``k`` hits per probing query, dropping hits below the query's score threshold."""
    for batch in batches:
        for row in zip(
            *batch.select(
                ["query_ids", "floors", "queries", "vec_ids", "vectors"]
            ).columns
        ):
            query_ids, thresholds, queries, vec_ids, vectors = (
                cell.values.to_numpy() for cell in row
            )
            scores = _inner_products(
                queries.reshape(len(query_ids), -1), vectors.reshape(len(vec_ids), -1)
            )
            if skip_own_id:
                scores[query_ids[:, None] == vec_ids] = NO_SCORE
            row_idx, hits = np.arange(len(query_ids)), []
            for _ in range(min(k, len(vec_ids))):
                # Blocks are sorted by id and argmax returns the first maximum, so the lowest id wins ties.
                best_idx = scores.argmax(axis=1)
                score = scores[row_idx, best_idx]
                scores[row_idx, best_idx] = NO_SCORE
                hits.append(
                    np.stack([query_ids, vec_ids[best_idx], score])[
                        :, (score >= thresholds) & (score > NO_SCORE)
                    ]
                )
            yield pa.record_batch(
                list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
            )
