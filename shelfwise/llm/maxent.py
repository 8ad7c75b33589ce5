"""A hashed maximum-entropy language model with a class-factored softmax.

A token's probability is a product of small softmaxes over its class, its subclass, and its leaf
slot (Goodman, "Classes for fast maximum entropy training", 2001). The logits of each softmax sum
the weights of hashed n-gram and skip-gram features of the context (Mikolov et al.,
"Strategies for training large scale neural network language models", 2011).

Words that meet a minimum count get their own slot and are represented by their key in contexts.
Rarer words share the slot of their word shape, in proportion to their training counts with add-0.5
smoothing, so an out-of-vocabulary word counts as 0.5. Tree depth and weight count grow with the
vocabulary, so words and weights are stored in sharded tables that each block of texts queries by
key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, when, xxhash64

from shelfwise.llm.batches import (
    BLOCK_BYTES,
    ROW_SLICE_BYTES,
    sizes_to_offsets,
    partition_into_waves,
    list_array,
    slice_batches,
    use_small_batches,
)
from shelfwise.llm.shards import (
    KEY_DTYPE,
    SHARD_SCHEMA,
    LookupResults,
    Excerpt,
    ShardedTable,
    realias_columns,
    aligned_zeros,
    iter_arrays,
    map_blocks,
    merge_shards,
    to_shard_rows,
    sorted_distinct,
)
from shelfwise.llm.tokens import (
    PACKED_TOKENS_SCHEMA,
    SHAPE_MASK,
    SHAPES,
    TokenArrays,
    Tokens,
)
from shelfwise.llm.words import Words, combine, find_sorted, to_unsigned
from shelfwise.operators.joins import get_shuffle_partitions
from shelfwise.sources.storage import LoopCheckpoint, materialize_and_clean_up

# Context offsets of each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Minimum number of weights per slot in each feature's hash table.
WEIGHTS_PER_SLOT = 4

# Words with the same count are split into this many hash buckets and numbered in parallel.
KEY_PARTS = 1024

# These limit per-task memory and never affect the model. A batch's logits fit in the CPU cache,
# and a block has enough tokens to amortize the cost of shuffling its weights.
BATCH_TOKENS = 1 << 11
BLOCK_TOKENS = 1 << 22
BLOCK_WEIGHT_ROWS = 1 << 20
_BYTES_PER_TOKEN = 8
_ROUNDING_BATCH_SIZE = 1 << 12
_BATCHES_PER_ACCUMULATION = 1 << 5

# Maximum number of scoring waves. More waves run more Spark jobs but use less disk space.
SCORING_WAVES = 8

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The model has ``depth`` softmax levels of ``width`` outputs each, and ``2 ** hash_bits`` weight
    rows per feature. Depth and hash bits grow as needed to fit the words with at least
    ``min_count`` occurrences. Each of the ``epochs`` splits the documents into ``updates``
    mini-batches and takes one gradient step per mini-batch. A weight's step is divided by its
    accumulated evidence plus ``damping``, so rare features stay near zero.
    """

    width: int = 16
    depth: int = 3
    hash_bits: int = 15
    epochs: int = 1
    updates: int = 6
    rate: float = 0.5
    damping: float = 10.0
    min_count: int = 5

    def __post_init__(self):
        if self.width**self.depth < SHAPES or self.hash_bits < 8:
            raise ValueError(f"the model needs at least {SHAPES} slots and 8 hash bits")


@dataclass(frozen=True)
class _HierarchicalSoftmax:
    """The class tree, with leaf slots sorted by frequency.

    Slots form contiguous runs: one per word shape, then one per distinct word count in ``counts``.
    ``starts`` holds the first slot of each run, in that order. ``masses`` holds the cumulative
    token mass at each run boundary in ``bounds``. A corpus of n tokens has fewer than sqrt(2n)
    distinct counts.
    """

    settings: Settings
    counts: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    masses: np.ndarray
    shape_totals: np.ndarray

    @property
    def depth(self) -> int:
        """The number of softmax levels needed to reach every slot."""
        depth = self.settings.depth
        while self.settings.width**depth < self.bounds[-1]:
            depth += 1
        return depth

    @property
    def hash_bits(self) -> int:
        """The number of bits used to index one feature's weight rows."""
        min_rows = WEIGHTS_PER_SLOT * self.bounds[-1] / self.settings.width
        return max(self.settings.hash_bits, math.ceil(math.log2(min_rows)))

    @property
    def size(self) -> int:
        """The total number of weight rows across all features."""
        return len(FEATURES) << self.hash_bits

    @property
    def key_bits(self) -> int:
        """The number of bits needed to index the weight rows of all features."""
        return (self.size - 1).bit_length()

    @property
    def block_tokens(self) -> int:
        """The maximum tokens per block for which the required weights fit in task memory."""
        if self.size <= BLOCK_WEIGHT_ROWS:
            return BLOCK_TOKENS
        return BLOCK_WEIGHT_ROWS // (len(FEATURES) * self.depth)

    def slots(
        self, tokens: TokenArrays, words: Excerpt
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's slot and context symbol (its key, or its shape if rare)."""
        word_counts, run_offsets = words.get(tokens.keys).T
        is_frequent = word_counts >= self.settings.min_count
        shapes = tokens.keys & SHAPE_MASK
        run_ids = np.where(
            is_frequent,
            SHAPES + np.searchsorted(self.counts, word_counts),
            shapes.view(np.int64),
        )
        return self.starts[run_ids] + run_offsets, np.where(
            is_frequent, tokens.keys, shapes
        )

    def priors(self, level: int, classes: np.ndarray) -> np.ndarray:
        """Return the log priors of each class's children, before feature weights are added."""
        width = self.settings.width
        children = classes[:, None] * width + np.arange(width + 1)
        cumulative_mass = np.interp(
            children * width ** (self.depth - level - 1), self.bounds, self.masses
        )
        mass = np.maximum(np.diff(cumulative_mass), 1e-12)
        return np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)

    @cached_property
    def _all_priors(self) -> list[np.ndarray]:
        """The log priors of every class, by level. These are much smaller than the weights."""
        spans = self.settings.width ** np.arange(self.depth, 0, -1)
        class_counts = (self.bounds[-1] - 1) // spans + 1
        return [
            self.priors(level, np.arange(count))
            for level, count in enumerate(class_counts)
        ]

    def paths(self, tokens: TokenArrays, words: Excerpt) -> Iterator[tuple]:
        """Iterate over the softmaxes on each token's root-to-leaf path, by level and then batch.

        Yields the batch slice, the weight row for each feature and token, the class's log priors,
        and the target child. Classes are computed once per distinct word.
        """
        width = self.settings.width
        depth = self.depth
        hash_bits = self.hash_bits
        slots, symbols = self.slots(tokens, words)
        contexts = _context_hashes(tokens, symbols.take(tokens.index))
        table_offsets = np.arange(len(FEATURES), dtype=np.uint64)[:, None] << np.uint64(
            hash_bits
        )
        shift = np.uint64(64 - hash_bits)
        for level in range(depth):
            parents, children = np.divmod(slots // width ** (depth - level - 1), width)
            if self.size <= BLOCK_WEIGHT_ROWS:
                priors = self._all_priors[level]
                class_indices = parents
            else:
                classes, class_indices = np.unique(parents, return_inverse=True)
                priors = self.priors(level, classes)
            per_word = (
                (parents * depth + level).astype(np.uint64),
                class_indices,
                children,
            )
            node_ids, class_indices, children = (
                array.take(tokens.index) for array in per_word
            )
            for start in range(0, len(node_ids), BATCH_TOKENS):
                batch = slice(start, start + BATCH_TOKENS)
                rows = combine(node_ids[batch], contexts[:, batch])
                rows >>= shift
                rows += table_offsets
                logits = priors.take(class_indices[batch], axis=0)
                yield batch, rows.view(np.int64), logits, children[batch]

    def weight_keys(self, block: pa.Table, words: Excerpt) -> np.ndarray:
        """Return the keys of the weight rows that a block needs.

        A block with at least as many tokens as weight rows needs nearly all of them, so it gets
        every key.
        """
        if (
            sum(
                bounds[-1]
                for bounds in iter_arrays(block["bounds"], np.dtype(np.int64))
            )
            >= self.size
        ):
            return np.arange(self.size, dtype=np.uint64)
        row_batches = (
            path[1]
            for tokens in _iter_token_slices(block)
            for path in self.paths(tokens, words)
        )
        if self.size > BLOCK_WEIGHT_ROWS:
            return sorted_distinct(
                [rows.ravel().view(np.uint64) for rows in row_batches]
            )
        is_needed = np.zeros(self.size, bool)
        for rows in row_batches:
            is_needed[rows] = True
        return np.flatnonzero(is_needed).astype(np.uint64)

    def choices(
        self, tokens: TokenArrays, words: Excerpt, weights: Excerpt
    ) -> Iterator[tuple]:
        """Evaluate the softmaxes from :meth:`paths` using the weights for :meth:`weight_keys`.

        Yields the batch slice, the index into ``weights`` for each feature and token, the
        unnormalized probabilities of all children, their sum, and the target child.
        """
        has_all_rows = len(weights.keys) == self.size
        use_dense_index = self.size <= BLOCK_WEIGHT_ROWS
        if use_dense_index and not has_all_rows:
            row_to_index = np.full(self.size, -1, np.int32)
            row_to_index[weights.keys] = np.arange(len(weights.keys))
        for batch, rows, logits, targets in self.paths(tokens, words):
            if has_all_rows:
                indices = rows
            elif use_dense_index:
                indices = row_to_index.take(rows).astype(np.intp)
            else:
                indices = np.searchsorted(weights.keys.view(np.int64), rows)
            for feature_indices in indices:
                logits += weights.values.take(feature_indices, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield batch, indices, exp_logits, np.einsum("ij->i", exp_logits), targets


@dataclass(frozen=True)
class MaxEnt:
    """A trained model. ``words`` maps each training token to its count and offset in its run."""

    softmaxes: _HierarchicalSoftmax
    weights: ShardedTable
    words: ShardedTable
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, settings: Settings = Settings()) -> "MaxEnt":
        """Train on all tokens of each ``text``: its ASCII-lowercased words and an end token.

        A null text contributes only the end token, and duplicate rows are counted each time. With
        empty input, the model assigns every word shape the same probability.
        """
        counts = materialize_and_clean_up(_count_tokens(docs), "tokens")
        softmaxes, train_tokens, distinct_tokens = _build_tree(counts, settings)
        num_shards = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(train_tokens / BLOCK_TOKENS),
        )
        words = _index_words(counts, settings.min_count, num_shards)
        weights = _train(docs, softmaxes, words, train_tokens)
        return cls(softmaxes, weights, words, train_tokens, distinct_tokens)

    def score(self, docs: DataFrame, block_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
        """Compute the log10 probability of each full ``text`` as ``score``.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
        ``base_score``, the score under a unigram model with add-0.5 smoothing. Returns one row per
        input row, including null IDs and duplicates. A null text is scored as empty, and other
        columns are ignored. Empty input produces no rows.
        """
        softmaxes = self.softmaxes
        unigram_total = self.train_tokens + 0.5 * (self.distinct_tokens + 1)

        def score_block(rows: pa.Table, words: Excerpt, weights: Excerpt) -> pa.Table:
            scored = []
            for doc_ids, tokens in zip(rows["doc_ids"], _iter_token_slices(rows)):
                scores = _score_texts(tokens, words, unigram_total, softmaxes, weights)
                scored.append(pa.table({"doc_id": doc_ids.values, **scores}))
            return pa.concat_tables(scored)

        def score_wave(blocks: DataFrame) -> DataFrame:
            blocks = _tokenize(blocks)
            lookups = _lookup_words_and_weights(
                blocks, softmaxes, self.words, self.weights
            )
            with use_small_batches(blocks.sparkSession):
                return materialize_and_clean_up(
                    map_blocks(blocks, score_block, _SCORES_SCHEMA, *lookups), "scores"
                )

        block_bytes = min(block_bytes, _BYTES_PER_TOKEN * softmaxes.block_tokens)
        texts = docs.select(col("doc_id").cast("long"), "text")
        waves, _ = partition_into_waves(texts, SCORING_WAVES, block_bytes)
        return reduce(DataFrame.union, map(score_wave, waves))


def _tokenize_batch(batch: pa.RecordBatch) -> Tokens:
    return Tokens(Words(batch["text"], lower=True))


def _iter_token_slices(block: pa.Table) -> Iterator[TokenArrays]:
    """Iterate over a block's tokens by slice. Accepts raw text or :func:`_tokenize` output."""
    if "text" in block.column_names:
        return map(
            _tokenize_batch, slice_batches(block.to_batches(), limit=ROW_SLICE_BYTES)
        )
    rows = block.select(["keys", "index", "bounds"])
    return (
        TokenArrays.unpack(rows.slice(i, 1).to_pylist()[0]) for i in range(len(rows))
    )


def _tokenize(blocks: DataFrame) -> DataFrame:
    """Tokenize each block into one row per slice, so later stages need not tokenize again."""

    def tokenize_block(block: pa.Table) -> pa.Table:
        packed, doc_counts = [], []
        for tokens in _iter_token_slices(block):
            packed.append(tokens.pack())
            doc_counts.append(len(tokens.bounds) - 1)
        doc_ids = list_array(
            block["doc_id"].combine_chunks(), sizes_to_offsets(doc_counts)
        )
        rows = pa.Table.from_pylist(packed).append_column("doc_ids", doc_ids)
        return rows.append_column("block", pa.repeat(block["block"][0], len(rows)))

    tokenized = map_blocks(
        blocks,
        tokenize_block,
        f"{PACKED_TOKENS_SCHEMA}, doc_ids array<long>, block int",
    )
    return tokenized.repartition(get_shuffle_partitions(blocks.sparkSession), "block")


def _lookup_words_and_weights(
    blocks: DataFrame,
    softmaxes: _HierarchicalSoftmax,
    words: ShardedTable,
    weights: ShardedTable,
) -> tuple[LookupResults, LookupResults]:
    """Look up each block's words and the weights along their tree paths."""
    word_lookup = words.ask(
        blocks,
        lambda block: sorted_distinct(list(iter_arrays(block["keys"], KEY_DTYPE))),
    )
    return word_lookup, weights.ask(
        blocks, softmaxes.weight_keys, word_lookup, with_absent=True
    )


def _context_hashes(tokens: TokenArrays, symbols: np.ndarray) -> np.ndarray:
    """Return the context hash for each feature and token."""
    lagged = [symbols]
    for _ in range(max(map(max, FEATURES))):
        lagged.append(tokens.previous(lagged[-1]))
    contexts = np.zeros((len(FEATURES), len(symbols)), np.uint64)
    for context, lags in zip(contexts, FEATURES):
        for lag in lags:
            context[:] = combine(context, lagged[lag])
    return contexts


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_tokenize_batch, slice_batches(batches)):
            yield pa.record_batch(
                {"key": tokens.keys.view(np.int64), "count": tokens.counts()}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_tree(
    counts: DataFrame, settings: Settings
) -> tuple[_HierarchicalSoftmax, int, int]:
    """Build the class tree and return it with the total and distinct token counts."""
    is_frequent = col("count") >= settings.min_count
    # Frequent words are grouped by count, and rare words by a negative key for their shape.
    run_key = when(is_frequent, col("count")).otherwise(
        col("key").bitwiseAND(SHAPES - 1) - SHAPES
    )
    runs = counts.groupBy(run_key).agg(F.sum("count"), F.count("*")).collect()
    runs = np.array(sorted(runs), np.int64).reshape(-1, 3)
    rare = runs[runs[:, 0] < 0]
    frequent = runs[runs[:, 0] > 0]
    shape_tokens, shape_words = np.zeros((2, SHAPES), np.int64)
    shape_tokens[rare[:, 0]], shape_words[rare[:, 0]] = rare[:, 1], rare[:, 2]

    # Each shape reserves mass for one out-of-vocabulary word.
    slot_mass = np.append(shape_tokens + 0.5, frequent[:, 0])
    run_sizes = np.append(np.ones(SHAPES, np.int64), frequent[:, 2])
    by_frequency = np.argsort(-slot_mass, kind="stable")
    bounds = sizes_to_offsets(run_sizes[by_frequency])
    masses = np.append(0.0, np.cumsum((slot_mass * run_sizes)[by_frequency]))
    starts = bounds[np.argsort(by_frequency)]
    shape_totals = shape_tokens + 0.5 * (shape_words + 1)
    tree = _HierarchicalSoftmax(
        settings, frequent[:, 0], starts, bounds, masses, shape_totals
    )
    return tree, int(runs[:, 1].sum()), int(runs[:, 2].sum())


def _index_words(counts: DataFrame, min_count: int, num_shards: int) -> ShardedTable:
    """Build a sharded table of each word's count and offset within its run.

    Frequent words with the same count are numbered from 0. Rare words all have offset 0.
    """
    is_frequent = col("count") >= min_count
    words = counts.filter(is_frequent).withColumn(
        "part", pmod(xxhash64("key"), lit(KEY_PARTS))
    )
    bucket_sizes = words.groupBy("count", "part").agg(F.count("*").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("count").orderBy("part")
    ) - col("size")
    buckets = bucket_sizes.select("count", "part", bucket_offset.alias("before"))
    index_in_bucket = (
        row_number().over(Window.partitionBy("count", "part").orderBy("key")) - 1
    )
    indexed = words.join(buckets, ["count", "part"]).select(
        "key", "count", col("before") + index_in_bucket
    )
    indexed = (
        counts.filter(~is_frequent)
        .select("key", "count", lit(0).alias("place"))
        .union(indexed)
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch["count"], batch["place"]])
            yield from to_shard_rows(
                num_shards, to_unsigned(batch["key"]), values=values
            ).to_batches()

    value_dtype = np.dtype((np.int64, (2,)))
    shard_rows = merge_shards(
        indexed.mapInArrow(shard_batches, SHARD_SCHEMA), num_shards, value_dtype
    )
    return ShardedTable(
        materialize_and_clean_up(shard_rows, "words"), num_shards, value_dtype
    )


def _train(
    docs: DataFrame,
    softmaxes: _HierarchicalSoftmax,
    words: ShardedTable,
    train_tokens: int,
) -> ShardedTable:
    """Fit the weights by gradient ascent on the log-likelihood.

    A weight's gradient is its observed count minus its expected count.
    """
    settings = softmaxes.settings
    spark = docs.sparkSession
    weight_dtype, counts_dtype = (
        np.dtype((np.float32, (*dims, settings.width))) for dims in ((), (2,))
    )
    # Every block shuffles its own gradient, so use as few blocks as possible.
    num_blocks = max(
        1, math.ceil(train_tokens / settings.updates / softmaxes.block_tokens)
    )
    num_shards = max(get_shuffle_partitions(spark), 2 * num_blocks)
    key_bits = softmaxes.key_bits

    def update_shard(partial_counts: pa.Table, shard: pa.Table) -> pa.Table:
        counts = Excerpt.of(partial_counts, counts_dtype)
        weights = Excerpt.of(shard, weight_dtype)
        keys = sorted_distinct([counts.keys, weights.keys])

        def align_to_keys(excerpt: Excerpt) -> np.ndarray:
            return excerpt.values.take(find_sorted(excerpt.keys, keys), axis=0)

        observed, expected = align_to_keys(counts).swapaxes(0, 1)
        evidence = align_to_keys(Excerpt.of(shard, weight_dtype, "evidence"))
        evidence = 0.5 * evidence + 0.5 * (observed + expected)
        delta = settings.rate * (observed - expected) / (evidence + settings.damping)
        return to_shard_rows(
            num_shards,
            keys,
            key_bits,
            values=align_to_keys(weights) + delta,
            evidence=evidence,
        )

    def count_features(
        block: pa.Table, block_words: Excerpt, weights: Excerpt
    ) -> pa.Table:
        counts = _feature_counts(block, softmaxes, block_words, weights)
        return to_shard_rows(num_shards, weights.keys, key_bits, values=counts)

    schema = f"{SHARD_SCHEMA}, evidence binary"
    checkpoint = LoopCheckpoint("weights")
    state = spark.createDataFrame([], schema).limit(0)
    minibatch_id = pmod(xxhash64("doc_id"), lit(settings.updates))
    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    )
    for step in range(settings.epochs * settings.updates):
        texts = docs.filter(minibatch_id == step % settings.updates)
        texts = texts.select(lit(0).cast("long").alias("doc_id"), "text", block_id)
        blocks = _tokenize(texts.repartition(get_shuffle_partitions(spark), "block"))
        lookups = _lookup_words_and_weights(
            blocks,
            softmaxes,
            words,
            ShardedTable(state.drop("evidence"), num_shards, weight_dtype, key_bits),
        )
        partial_counts = map_blocks(blocks, count_features, SHARD_SCHEMA, *lookups)
        cogrouped = partial_counts.groupBy("shard").cogroup(
            realias_columns(state).groupBy("shard")
        )
        with use_small_batches(spark):
            state = checkpoint.store(cogrouped.applyInArrow(update_shard, schema))
    return ShardedTable(state.drop("evidence"), num_shards, weight_dtype, key_bits)


def _feature_counts(
    block: pa.Table, softmaxes: _HierarchicalSoftmax, words: Excerpt, weights: Excerpt
) -> np.ndarray:
    """Compute the observed and expected feature counts for each weight over a block.

    Rows align with ``weights.keys``. The result is the task's largest array, so it reuses the
    buffer of the float64 sums it is rounded from. During accumulation, observed counts are stored
    as uint8, and the few cells that overflow are recorded once per carry.
    """
    num_rows = len(weights.keys)
    width = softmaxes.settings.width
    observed = np.zeros((num_rows, width), np.uint8)
    expected = aligned_zeros(num_rows, np.dtype((np.float64, (width,))))
    carries = [np.zeros(0, np.intp)]
    pending_cells = []
    cell_dtype = np.min_scalar_type(-observed.size)

    def flush_pending() -> None:
        active_cells, cell_counts = np.unique(
            np.concatenate(pending_cells, axis=None), return_counts=True
        )
        active_cells = active_cells.astype(np.intp)
        cell_counts += observed.take(active_cells)
        observed.ravel()[active_cells] = cell_counts.astype(np.uint8)
        overflowed = np.flatnonzero(cell_counts > 255)
        carries.append(
            np.repeat(active_cells[overflowed], cell_counts[overflowed] >> 8)
        )
        pending_cells.clear()

    for tokens in _iter_token_slices(block):
        for _, indices, probs, normalizer, targets in softmaxes.choices(
            tokens, words, weights
        ):
            probs /= normalizer[:, None]
            _scatter_add_rows(expected, indices, probs.astype(np.float64))
            pending_cells.append((indices * width + targets).astype(cell_dtype))
            if len(pending_cells) == _BATCHES_PER_ACCUMULATION:
                flush_pending()
    if pending_cells:
        flush_pending()
    counts = expected.view(np.float32).reshape(num_rows, 2, width)
    for start in range(0, num_rows, _ROUNDING_BATCH_SIZE):
        rows = slice(start, start + _ROUNDING_BATCH_SIZE)
        counts[rows] = np.stack([observed[rows], expected[rows]], axis=1)
    cells, carry_counts = np.unique(np.concatenate(carries), return_counts=True)
    counts[cells // width, 0, cells % width] += carry_counts << 8
    return counts


def _scatter_add_rows(
    sums: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Add each row ``values[i]`` in place to the rows of ``sums`` listed in ``indices[:, i]``."""
    if sums.shape[1] % 2 == 0:
        # Indexing dominates the cost, so use a complex view to update two adjacent cells at once.
        sums = sums.view(np.complex128)
        values = values.view(np.complex128)
    columns = np.arange(sums.shape[1])[:, None]
    values = values.T.ravel()
    for row_offsets in indices * len(columns):
        np.add.at(sums.ravel(), (row_offsets + columns).ravel(), values)


def _score_texts(
    tokens: TokenArrays,
    words: Excerpt,
    unigram_total: float,
    softmaxes: _HierarchicalSoftmax,
    weights: Excerpt,
) -> dict[str, np.ndarray]:
    """Compute per-text token counts and scores from the looked-up words and weights."""
    word_counts = words.get(tokens.keys)[:, 0]
    prob_in_slot = (word_counts + 0.5) / softmaxes.shape_totals[
        tokens.keys & SHAPE_MASK
    ]
    prob_in_slot[word_counts >= softmaxes.settings.min_count] = 1
    log_probs = np.log10(prob_in_slot)[tokens.index]
    for batch, _, exp_logits, normalizer, targets in softmaxes.choices(
        tokens, words, weights
    ):
        log_probs[batch] += np.log10(
            exp_logits.take(
                np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets
            )
            / normalizer
        )
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": tokens.text_sums(np.sign(word_counts)[tokens.index]),
        "base_score": tokens.text_sums(
            np.log10((word_counts + 0.5) / unigram_total)[tokens.index]
        ),
        "score": tokens.text_sums(log_probs),
    }
