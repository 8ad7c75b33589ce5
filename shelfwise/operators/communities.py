"""Modularity-based community detection on the book similarity graph.

Bestsellers are hubs that join nearly all books into one connected component, and label propagation
would spread their labels across the whole graph. Modularity only counts edge weight beyond what the
endpoints' degrees predict, so an edge to a hub matters less than one between two low-degree books.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    first,
    floor,
    lit,
    log,
    log2,
    pmod,
    rint,
    struct,
    xxhash64,
)

from shelfwise.operators.graph import STEPS_PER_CHECKPOINT
from shelfwise.operators.joins import lookup
from shelfwise.operators.similarity import SIMILARITY_DECIMALS, symmetrize_pairs
from shelfwise.sources.storage import LoopCheckpoint, materialize

# Merge proposals whose headroom differs by less than this factor may be accepted in any order.
HEADROOM_STEP = 1.1


def detect_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each linked book's community, labelled by its minimum ISBN, and its internal link count.

    Every book starts as a singleton community. Each iteration merges many communities into a larger
    neighbour and contracts the graph. Every merge increases modularity and keeps the community
    connected, and iteration stops when no such merge remains. A higher ``resolution`` gives smaller
    communities.
    """
    if resolution <= 0:
        raise ValueError(f"the resolution must be above 0, got {resolution}")
    weight = rint(col("similarity") * 10**SIMILARITY_DECIMALS).alias("weight")
    book_edges = symmetrize_pairs(
        links.select("isbn1", "isbn2", weight), "circle", "neighbour"
    )
    edges = book_edges = materialize(book_edges, "arcs")
    null_model_scale = resolution / (edges.agg(F.sum("weight")).first()[0] or 1)
    members = edges.select(col("circle").alias("isbn"), "circle").distinct()
    checkpoints = {name: LoopCheckpoint(name) for name in ("wishes", "arcs", "members")}
    for step in count(1):
        proposals = checkpoints["wishes"].store(
            _propose_merges(edges, null_model_scale)
        )
        if proposals.isEmpty():
            break
        merges = materialize(_accept_merges(proposals), "moves")
        edges = _apply_merges(
            _apply_merges(edges, merges, "circle"), merges, "neighbour"
        )
        edges = edges.groupBy("circle", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        edges = checkpoints["arcs"].store(edges)
        members = _apply_merges(members, merges, "circle")
        if step % STEPS_PER_CHECKPOINT == 0:
            members = checkpoints["members"].store(members)
    return _summarize_membership(materialize(members, "members"), book_edges)


def _propose_merges(edges: DataFrame, null_model_scale: float) -> DataFrame:
    """Propose merging each community into its highest-gain neighbour, ``target``, if that is larger.

    A community's ``volume`` is its total edge weight. ``room`` is the headroom: how much the target's
    volume can grow before the merge no longer increases modularity.
    """
    volumes = edges.groupBy("circle").agg(F.sum("weight").alias("volume"))
    candidates = lookup(edges.filter("circle != neighbour"), volumes, ["circle"])
    candidates = lookup(
        candidates, volumes.toDF("neighbour", "neighbour_volume"), ["neighbour"]
    )
    gain = col("weight") - null_model_scale * (col("volume") * col("neighbour_volume"))

    def build_sort_key(id_col: str, volume_col: str) -> Column:
        # Break ties by hash: by ID, a sorted chain of books would shrink by one edge per iteration.
        return struct(
            col(volume_col).alias("volume"),
            F.hash(id_col).alias("lot"),
            col(id_col).alias("name"),
        )

    candidate = struct(
        gain.alias("gain"),
        build_sort_key("neighbour", "neighbour_volume").alias("target"),
    )
    headroom = col("best.gain") / (null_model_scale * col("volume"))
    return (
        candidates.filter(gain > 0)
        .groupBy("circle", "volume")
        .agg(F.max(candidate).alias("best"))
        .filter(col("best.target") > build_sort_key("circle", "volume"))
        .select(
            "circle",
            "volume",
            col("best.target.name").alias("target"),
            headroom.alias("room"),
        )
    )


def _accept_merges(proposals: DataFrame) -> DataFrame:
    """Accept proposals that have enough headroom and whose target has no proposal of its own.

    Proposals are ordered by descending headroom, and earlier ones count against later ones. A hub
    can receive any number of them, so they are evaluated in a small number of batches, which double
    in size within a headroom tier. The first proposal for each target is always accepted.
    """
    merge_sources = proposals.select(col("circle").alias("target"))
    eligible = lookup(proposals, merge_sources, ["target"], "left_anti").withColumns(
        {
            "tier": floor(log(HEADROOM_STEP, "room")),
            "lot": floor(log2(pmod(xxhash64("circle"), lit(2**40)) + 1)),
        }
    )
    batch_key = ["target", "tier", "lot"]
    target_window = Window.partitionBy("target").orderBy(desc("tier"), "lot")
    batches = eligible.groupBy(*batch_key).agg(
        F.sum("volume").alias("volume"),
        F.min(col("room") + col("volume")).alias("limit"),
        F.min("circle").alias("leader"),
    )
    batch_decisions = batches.select(
        *batch_key,
        (F.sum("volume").over(target_window) < col("limit")).alias("fits"),
        first("leader").over(target_window).alias("first"),
    )
    accepted = lookup(eligible, batch_decisions, batch_key).filter(
        "fits OR circle = first"
    )
    return accepted.select("circle", "target")


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup(df, merges.toDF(column, "target"), [column], "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _summarize_membership(members: DataFrame, book_edges: DataFrame) -> DataFrame:
    edges = book_edges.select(col("circle").alias("isbn"), "neighbour")
    edges = lookup(edges, members.toDF("neighbour", "neighbour_circle"), ["neighbour"])
    link_counts = (
        lookup(edges, members, ["isbn"])
        .groupBy("isbn", "circle")
        .agg(
            F.count("*").alias("n_links"),
            count_if(col("circle") == col("neighbour_circle")).alias("n_inner_links"),
        )
    )
    communities = members.groupBy("circle").agg(
        F.min("isbn").alias("community_isbn"), F.count("*").alias("community_size")
    )
    return lookup(link_counts, communities, ["circle"]).select(
        "isbn", "community_isbn", "community_size", "n_links", "n_inner_links"
    )
