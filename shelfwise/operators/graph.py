"""Graph algorithms on the book similarity graph.

The functions take ``links``: one row per pair, with ``isbn1 < isbn2`` and a ``similarity``. Each
step combines messages map-side before the shuffle and never collects an adjacency list, so even
for a bestseller linked to nearly every book, the cost is linear in its number of edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from shelfwise.operators.components import find_connected_components
from shelfwise.operators.grouping import with_group_size
from shelfwise.operators.joins import lookup, bloom_filter
from shelfwise.operators.similarity import symmetrize_pairs
from shelfwise.sources.storage import LoopCheckpoint, materialize, scratch_folder

# Checkpoint interval for iterative algorithms; keeps query plans small and recovery fast.
STEPS_PER_CHECKPOINT = 4


def _create_seed_df(links: DataFrame, isbn: str) -> DataFrame:
    return links.sparkSession.range(1, numPartitions=1).select(lit(isbn).alias("isbn"))


def find_clusters(links: DataFrame) -> DataFrame:
    """Assign each linked book to its connected component, labelled by its minimum ISBN."""
    links = materialize(links.select("isbn1", "isbn2"), "links")
    endpoints = explode(array("low", "high")).alias("isbn")
    members = (
        find_connected_components(links)
        .select(endpoints, col("low").alias("cluster_isbn"))
        .distinct()
    )
    degrees = symmetrize_pairs(links).groupBy("isbn").agg(F.count("*").alias("n_links"))
    return with_group_size(members, "cluster_isbn", "cluster_size").join(
        degrees, "isbn"
    )


def find_shortest_paths(links: DataFrame, isbn: str) -> DataFrame:
    """Run a breadth-first search from ``isbn``, returning each reachable book's hops and predecessor."""
    edges = materialize(
        symmetrize_pairs(links.select("isbn1", "isbn2"), "via_isbn", "isbn"), "edges"
    )
    levels_dir = scratch_folder(links.sparkSession, "hops")
    seed = _create_seed_df(links, isbn).withColumn("via_isbn", lit(None).cast("string"))
    previous_frontier = frontier = (levels_dir / "hops=0").write(seed)
    for hops in count(1):
        sources = frontier.select(col("isbn").alias("via_isbn"))
        # Pre-filter with a Bloom filter to avoid shuffling all edges at every level.
        outgoing = bloom_filter(edges, sources, ["via_isbn"])
        reached = lookup(outgoing, sources, ["via_isbn"], "left_semi").groupBy("isbn")
        reached = reached.agg(F.min("via_isbn").alias("via_isbn"))
        # The graph is undirected, so only nodes from the last two levels can be revisited.
        unvisited = reached.join(frontier.union(previous_frontier), "isbn", "left_anti")
        previous_frontier = frontier
        frontier = (levels_dir / f"hops={hops}").write(unvisited)
        if frontier.isEmpty():
            break
    reader = links.sparkSession.read.schema("isbn string, via_isbn string, hops int")
    return reader.parquet(levels_dir.path).select("isbn", "hops", "via_isbn")


def random_walk_with_restart(
    links: DataFrame, isbn: str, restart: float = 0.15, steps: int = 20
) -> DataFrame:
    """Compute the exact probability (``score``) that a random walk from ``isbn`` ends at each book.

    At each step the walk returns to the seed with probability ``restart``. Otherwise it follows an
    edge chosen in proportion to similarity, or stays in place if the book has no edges.
    """
    edges = symmetrize_pairs(materialize(links, "links"), "isbn", "target")
    weighted_degrees = edges.groupBy("isbn").agg(F.sum("similarity").alias("strength"))
    probability = (1 - restart) * col("similarity") / col("strength")
    transitions = lookup(edges, weighted_degrees, ["isbn"]).select(
        "isbn", "target", probability.alias("chance")
    )
    transitions = materialize(transitions, "moves")
    scores = _create_seed_df(links, isbn).withColumn("score", lit(1.0))
    if transitions.filter(col("isbn") == isbn).isEmpty():
        return scores
    restart_scores = scores.withColumn("score", lit(float(restart)))
    checkpoint = LoopCheckpoint("scores")
    for step in range(steps):
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint.store(scores)
        contributions = lookup(transitions, scores, ["isbn"]).selectExpr(
            "target", "score * chance"
        )
        scores = (
            restart_scores.union(contributions)
            .groupBy("isbn")
            .agg(F.sum("score").alias("score"))
        )
    return scores.filter("score > 0")
