"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Each step aggregates minima and joins them back, so adjacency lists are never collected. The number of iterations for
a long chain is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reelmood.operators.joins import lookup_join
from reelmood.workspace import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    Returns one row per node, excluding the smallest node of each component.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star_step(_large_star_step(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )
