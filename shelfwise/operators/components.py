"""Distributed connected components for graphs with node IDs of any orderable type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import LoopCheckpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the minimum node of its component.

    ``edges`` must be materialized and have two columns, the smaller endpoint first. Edges are
    rewired towards smaller nodes until each component is a star. In practice this takes a
    logarithmic number of iterations, even for long chains (Kiveris et al., "Connected components
    in MapReduce and beyond", SoCC 2014). No step collects a node's adjacency list.
    """
    edges = edges.toDF("low", "high")
    checkpoint = LoopCheckpoint("stars")
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(checkpoint.store(_compress_paths(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    joined = lookup(edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "left")
    return joined.select(coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").isEmpty()
