"""Mix sources to target weights using Pareto order sampling.

Each source's target is filled with as many full copies of the source as fit, and the remainder is
sampled without replacement. Documents are ranked by their random odds divided by their inclusion
odds, and the lowest ratios are selected (Rosén, "On sampling with probability proportional to
size", 1997). The sample size is fixed in words, the same unit as the targets, so every source comes
within half a document of its target.

To avoid sorting an entire source, documents are aggregated into bins by rank, and only the bin that
contains the cutoff is sorted. For a source of n documents, each step handles O(sqrt(n)) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.llm.columns import pack, unpack, word_count
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import with_row_number
from shelfwise.sources.storage import materialize


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code-point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``share`` times the total word count is split across sources by ``weights``, a table
    of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. A document's probability of getting an
    extra copy is proportional to its size.

    Returns all input rows and columns, adding or replacing ``size`` and ``source_size`` (in words),
    the source's ``target`` and the document's ``copies``. A null source is treated as a separate
    source. Sources without a positive weight and documents without words, including null texts, get
    no copies. Duplicates on ``doc_id`` and ``text`` are all counted, and are selected or dropped
    together. Texts are never truncated, and empty input produces no rows. The result is
    deterministic for the same rows and seed.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    sampling_cols = [
        "source",
        word_count("text").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ]
    doc_sizes = materialize(docs.select(*sampling_cols), "sizes")
    targets = materialize(
        _compute_targets(doc_sizes, weights, share, max_copies), "targets"
    )
    cutoffs = _sampling_cutoffs(lookup(doc_sizes, targets, ["source"]))
    plan = materialize(lookup(targets, cutoffs, ["source"], "left"), "mix")

    is_sampled = (_inclusion_probability() >= 1) | (
        (_inclusion_probability() > 0) & (_pareto_sort_key() <= col("last_taken"))
    )
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    return unpack(
        lookup(pack(docs, *sampling_cols), plan, ["source"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=when(col("size") > 0, copies).otherwise(0),
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each input row, unchanged, as many times as :func:`allocate_copies` specifies."""
    allocated = allocate_copies(
        pack(docs, "doc_id", "text", "source"), weights, share, max_copies, seed
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack(allocated.select("row", exploded_copies))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target as ``whole_copies`` plus a ``remainder`` of words to sample."""
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(col("size").cast("decimal(10)") * col("size"))
        .cast("double")
        .alias("squares"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup(totals, weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    max_words = col("source_size") * max_copies
    target = least(
        max_words.cast("double"),
        col("weight") * _solve_words_per_weight(sources, max_words, share),
    )
    whole_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - whole_copies * col("source_size")
    return sources.withColumns(
        {"target": target, "whole_copies": whole_copies, "remainder": remainder}
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for words per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources.agg(try_divide(remaining_words, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _inclusion_probability() -> Column:
    """Return a size-proportional probability, scaled so expected words equal the remainder."""
    return try_divide(col("remainder") * col("size"), "squares")


def _pareto_sort_key() -> Column:
    """Return the sort key: the log of the Pareto rank, with the random draw as a tie-breaker."""

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    return struct(
        (log_odds(uniform) - log_odds(_inclusion_probability())).alias("rank"), "draw"
    )


def _sampling_cutoffs(docs_with_targets: DataFrame) -> DataFrame:
    """Return the Pareto sort key of each source's last sampled document as ``last_taken``."""
    # The logistic density is at most 1/4, which bounds bin size for any inclusion probabilities.
    # Documents with probability >= 1 have a null rank, so their bin is null and sorts first.
    ranked = docs_with_targets.filter(_inclusion_probability() > 0).select(
        "source",
        "size",
        "remainder",
        _pareto_sort_key().alias("order"),
        floor(_pareto_sort_key()["rank"] * sqrt("documents") / 16).alias("bin"),
    )
    bins = ranked.groupBy("source", "bin", "remainder").agg(
        F.sum("size").alias("words"), F.max("order").alias("order")
    )
    cumulative_words = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    bins = bins.withColumn("room", col("remainder") - (cumulative_words - col("words")))
    bins = materialize(bins.filter("room > 0 AND bin IS NOT NULL"), "bins")

    cutoff_bins = bins.filter("words > room").select("source", "bin", "room")
    candidates = lookup(ranked, cutoff_bins, ["source", "bin"]).groupBy(
        "source", "room", "order"
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("order")
    )
    within_budget = (
        candidates.agg(F.sum("size").alias("words"))
        .withColumn("midpoint", cumulative_words - col("words") / 2)
        .filter("midpoint <= room")
    )
    selected = bins.filter("words <= room").select("source", "order")
    selected = selected.union(within_budget.select("source", "order"))
    return selected.groupBy("source").agg(F.max("order").alias("last_taken"))
