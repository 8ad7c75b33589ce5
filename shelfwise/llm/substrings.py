"""Exact substring deduplication of long passages, using a compacted De Bruijn graph.

Every window of k words is an edge between its two windows of k - 1 words, and a document is a walk
along these edges. The algorithm has four steps:

1. Blocks of documents exchange short edge keys to find candidate duplicate edges.
2. A join on the nodes of those edges finds the junctions, where walks merge, branch or end.
3. Walks are split at the junctions into nonbranching paths. The words at each path's source
   positions are digested, and a path counts as repeated only if the same words occur at least twice.
4. The words of the verified paths are removed.

Hash matches are only candidates: nothing is removed without step 3. A block emits each edge, node
and path once, however many of its documents contain it, so duplicates cause no skew. The texts are
shuffled once, and every step reuses that shuffle.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, size, when

from shelfwise.llm.batches import (
    BLOCK_BYTES,
    binary_array,
    sizes_to_offsets,
    partition_into_blocks,
    flatten_bytes,
    list_array,
    segment_sums,
)
from shelfwise.llm.words import Words, combine, span_mask, duplicate_mask, window_hashes

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)

_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start long, end long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Repeats within a document count, and every occurrence is removed, including the first. Returns
    ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words`` (before
    removal), ``n_removed``, and the ``removed`` spans as half-open word ranges.

    There is one row per input row, and other columns are ignored. A null text has no words and is
    returned as an empty string. Ids do not affect matching and may be null; duplicate rows count as
    repeats of each other. Text is processed ``block_bytes`` at a time, but a single text is never
    split, whatever its length. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    blocks, n_shards = partition_into_blocks(
        docs.select(col("doc_id").cast("long"), "text"), block_bytes
    )

    def apply_to_blocks(results: DataFrame, func, schema: str) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its results from the previous step."""
        cogrouped = blocks.groupBy("block").cogroup(results.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, result_rows: func(_Block(rows, window), result_rows), schema
        )

    keys = blocks.groupBy("block").applyInArrow(
        lambda rows: _Block(rows, window).edge_keys(n_shards),
        "shard long, block int, keys binary",
    )
    shared_flags = keys.groupBy("shard").applyInArrow(
        _flag_shared_keys, "shard long, block int, flags binary"
    )
    visits = apply_to_blocks(
        shared_flags,
        lambda block, flags: block.visits(flags, n_shards),
        "node long, visit long",
    )
    paths = apply_to_blocks(
        _find_junctions(visits),
        _Block.paths,
        "block int, digest binary, words long, starts array<long>",
    )
    return apply_to_blocks(
        _filter_repeated_paths(paths), _Block.cleaned, _CLEANED_SCHEMA
    )


def _flag_shared_keys(sent: pa.Table) -> pa.Table:
    """For each block, flag the keys that also occur in another block."""
    data, bounds = flatten_bytes(sent["keys"].combine_chunks())
    flags = binary_array(duplicate_mask(data.view(np.uint32)), bounds // 4)
    return sent.select(["shard", "block"]).append_column("flags", flags)


def _find_junctions(visits: DataFrame) -> DataFrame:
    """Find each block's nodes where a repeated walk ends or walks take different transitions."""
    # Transition and block are packed into one column so both sides of the join reuse one shuffle.
    visits = visits.repartition("node")
    transition = shiftright("visit", 32)
    block = col("visit").bitwiseAND(0x7FFFFFFF)
    ranges = visits.groupBy("node").agg(
        F.min(transition).alias("least"), F.max(transition).alias("most")
    )
    junctions = ranges.filter("least != most OR least = 0")
    return visits.join(junctions, "node").select(
        block.cast("int").alias("block"), "node"
    )


def _filter_repeated_paths(paths: DataFrame) -> DataFrame:
    """Keep the paths whose word sequence occurs at least twice."""
    n_occurrences = size("starts")
    # A row with multiple occurrences is already a known repeat and needs no cross-block comparison.
    digest_window = Window.partitionBy("digest", when(n_occurrences > 1, col("block")))
    counted = paths.withColumn("places", F.sum(n_occurrences).over(digest_window))
    return counted.filter("places > 1").select("block", "words", "starts")


class _Block:
    """The walks of one block. Positions are word offsets across its documents in sorted order."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"]
        self.window = window
        self.words = Words(rows["text"].combine_chunks())

    def edge_keys(self, n_shards: int) -> pa.Table:
        """Return the distinct edges as 32-bit keys, packed into one row per non-empty shard."""
        keys = np.sort(_sharded(self._edges(self._nodes())[1], n_shards))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        shard_ids, sizes = np.unique(
            (keys >> _HALF_BITS).astype(np.int64), return_counts=True
        )
        packed = binary_array(keys.astype(np.uint32), sizes_to_offsets(sizes))
        return pa.table(
            {"shard": shard_ids, "block": self._numbers(len(shard_ids)), "keys": packed}
        )

    def visits(self, shared_flags: pa.Table, n_shards: int) -> pa.Table:
        """Return each node of a repeated edge with its transition, a hash of its in and out edges.

        The transition is 0 if any visit lacks either edge, or if visits to the node disagree.
        """
        nodes = self._nodes()
        starts, edges = self._edges(nodes)
        _, key_index, counts = np.unique(
            _sharded(edges, n_shards), return_inverse=True, return_counts=True
        )
        in_other_block = flatten_bytes(
            shared_flags.sort_by("shard")["flags"].combine_chunks()
        )[0]
        is_repeated = ((in_other_block > 0) | (counts > 1))[key_index]

        outgoing = np.zeros(len(nodes), np.uint64)
        outgoing[starts[is_repeated]] = edges[is_repeated] | np.uint64(1)
        incoming = np.roll(outgoing, 1)
        positions = np.flatnonzero(incoming | outgoing)
        incoming = incoming[positions]
        outgoing = outgoing[positions]
        transitions = combine(incoming, outgoing) >> _HALF_BITS
        transitions[(incoming == 0) | (outgoing == 0)] = 0

        distinct_nodes, node_index = np.unique(nodes[positions], return_inverse=True)
        node_transitions = np.zeros(len(distinct_nodes), np.uint64)
        node_transitions[node_index] = transitions
        node_transitions[node_index[node_transitions[node_index] != transitions]] = 0
        packed = node_transitions << _HALF_BITS | np.uint64(self.number.as_py())
        return pa.table(
            {"node": distinct_nodes.view(np.int64), "visit": packed.view(np.int64)}
        )

    def paths(self, junctions: pa.Table) -> pa.Table:
        """Return the distinct paths between consecutive junctions, with their start positions.

        A path with multiple starts gets a second row with only the first, for cross-block matching.
        """
        positions = self.words.window_starts(self.window - 1)
        is_junction = pc.is_in(
            pa.array(self._nodes()[positions].view(np.int64)), junctions["node"]
        )
        splits = positions[is_junction.to_numpy(zero_copy_only=False)]
        same_text = np.diff(np.searchsorted(self.words.bounds, splits, "right")) == 0
        starts = splits[:-1][same_text]
        ends = splits[1:][same_text] + self.window - 1

        data, offsets = self.words.spaced()
        buffer = data.data
        starts_by_path = defaultdict(list)
        spans = np.column_stack([starts, ends - starts, offsets[starts], offsets[ends]])
        for start, length, start_byte, end_byte in map(np.ndarray.tolist, spans):
            starts_by_path[
                hashlib.sha256(buffer[start_byte:end_byte]).digest(), length
            ].append(start)

        rows = [(*path, path_starts) for path, path_starts in starts_by_path.items()]
        rows += [
            (digest, length, path_starts[:1])
            for digest, length, path_starts in rows
            if len(path_starts) > 1
        ]
        digests, lengths, path_starts = zip(*rows) if rows else ((), (), ())
        return pa.table(
            {
                "block": self._numbers(len(rows)),
                "digest": pa.array(digests, pa.binary()),
                "words": pa.array(lengths, pa.int64()),
                "starts": pa.array(path_starts, pa.list_(pa.int64())),
            }
        )

    def cleaned(self, paths: pa.Table) -> pa.Table:
        """Return the documents with the words covered by ``paths`` removed."""
        words = self.words
        path_starts = paths["starts"].combine_chunks()
        starts = path_starts.flatten().to_numpy()
        lengths = paths["words"].take(pc.list_parent_indices(path_starts)).to_numpy()
        is_removed = span_mask(starts, starts + lengths, len(words))
        n_removed = segment_sums(is_removed, words.bounds)
        remaining = list_array(
            words.flat.filter(~is_removed), sizes_to_offsets(words.counts - n_removed)
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": pc.binary_join(remaining, " "),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": _flagged_spans(is_removed, words.bounds),
            }
        )

    def _numbers(self, rows: int) -> pa.Array:
        return pa.repeat(self.number, rows)

    def _nodes(self) -> np.ndarray:
        return window_hashes(self.words.hashes(), self.window - 1)

    def _edges(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each edge."""
        starts = self.words.window_starts(self.window)
        return starts, combine(nodes[:-1], nodes[1:])[starts]


def _sharded(edges: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each edge's shard id into the high 32 bits and its key into the low 32 bits.

    The shard count scales with the corpus, so the key collision rate stays constant. A collision
    only produces a candidate path that then fails verification.
    """
    return (edges >> _HALF_BITS) * np.uint64(
        n_shards
    ) & ~_LOW_HALF_MASK | edges & _LOW_HALF_MASK


def _flagged_spans(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the spans of consecutive flagged words in each text."""
    previous = np.append(False, flags)
    current = np.append(flags, False)
    continues = previous & current
    continues[bounds] = False
    starts = np.flatnonzero(current & ~continues)
    ends = np.flatnonzero(previous & ~continues)
    span_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return list_array(spans, span_offsets)
