"""Queries on the book recommendation graph, built from users of all ages."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import graph, similarity
from shelfwise.operators.communities import detect_communities
from shelfwise.operators.ratings import ANY_AGE, DEFAULT_ISBN
from shelfwise.sources.tables import read_table


def _build_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.find_links(
        read_table(spark, data_dir, "book_ratings"), None, ANY_AGE
    )


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the recommendation graph."""
    return graph.find_clusters(_build_links(spark, data_dir))


def recommendation_hops(
    spark: SparkSession, data_dir: str, isbn: str = DEFAULT_ISBN
) -> DataFrame:
    """Find the shortest path from ``isbn`` to every reachable book."""
    return graph.find_shortest_paths(_build_links(spark, data_dir), isbn)


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, isbn: str = DEFAULT_ISBN
) -> DataFrame:
    """Score books by their visit probability in a random walk with restart from ``isbn``."""
    return graph.random_walk_with_restart(_build_links(spark, data_dir), isbn)


def book_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of densely connected books in the recommendation graph."""
    return detect_communities(_build_links(spark, data_dir), resolution)
