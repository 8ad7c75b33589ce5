"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques", 2002).

Exact duplicates share a fingerprint and are searched once, so they cost no more than one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, lpad, struct

from shelfwise.llm.batches import map_slices, concat_ranges
from shelfwise.llm.columns import pack, row_key, unpack
from shelfwise.llm.hamming import find_spanning_edges
from shelfwise.llm.pigeonhole import bit_matrix, choose_partitions
from shelfwise.llm.words import Words
from shelfwise.operators.components import find_connected_components
from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import materialize

SEED = 42


def fingerprints(texts: pa.Array, shingle_words: int = 4) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, including duplicates. A text
    shorter than ``shingle_words`` is a single shingle, and one with no words has fingerprint zero.
    """
    words = Words(texts, lower=True)
    data, offsets = words.spaced()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))
    spans = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    hashes = map(
        xxhash.xxh64_intdigest, map(data.tobytes().__getitem__, spans), repeat(SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # Deriving bit counts from per-text byte histograms reads each hash 8 times instead of 64.
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    byte_to_bits = bit_matrix(np.arange(256, dtype=np.uint8)).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``, the minimum id in the
    cluster. There is one row per input row, including duplicates, and other columns are ignored.
    Null, empty and blank texts have fingerprint zero and are clustered normally. Rows with null ids
    are clustered too, but ``component_id`` is null only if every id in the cluster is. Long texts
    are not truncated. Tied fingerprint bits are 0, and empty input returns no rows.
    """
    hashes, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return lookup(hashes, clusters, ["fingerprint"]).select(
        "row_key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the minimum-id row of each :func:`find_near_duplicates` cluster, with all its columns.

    Rows are deduplicated on ``doc_id`` and ``text`` before the only shuffle of the text data.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = clusters.filter("holds_keeper").select(
        col("keeper").alias("row_key")
    )
    # Identical key types let the join reuse the window's shuffle. A semi join would be pushed
    # below the window and send all duplicates of a row to a single task.
    join_key = (
        row_key("text").cast(canonical_keys.schema["row_key"].dataType).alias("row_key")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(lit(0)))
    deduped = pack(docs, join_key).withColumn("copy", row_number).filter("copy = 1")
    return unpack(deduped.join(canonical_keys, "row_key"))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct one's cluster representative (``keeper``)."""
    hashes = map_slices(
        docs.select(row_key("text"), "text"),
        lambda batch: {
            "fingerprint": fingerprints(batch["text"], shingle_words).view("<i8")
        },
        "fingerprint long",
    )
    hashes = materialize(hashes, "simhashes")
    nulls_last = struct(isnull("row_key.doc_id").alias("nameless"), "row_key")
    distinct = hashes.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    distinct = materialize(distinct, "simhashes")

    edges = find_spanning_edges(
        distinct, choose_partitions(distinct, max_distance), max_distance
    )
    roots = find_connected_components(materialize(edges.distinct(), "links")).toDF(
        "root", "fingerprint"
    )
    clustered = distinct.join(roots, "fingerprint", "left")
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = clustered.groupBy("root").agg(F.min("first").alias("keeper"))
    return hashes, lookup(clustered, canonical_keys, ["root"]).select(
        "fingerprint",
        col("keeper.row_key").alias("keeper"),
        (col("first") == col("keeper")).alias("holds_keeper"),
    )
