"""Per-language interpolated, modified Kneser-Ney n-gram models, trained with Spark.

Estimation follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998): three discounts per order, and continuation counts below the highest order.

Every n-gram of every text is counted. N-grams below a fixed minimum count are pruned, and their
probability mass goes to the next lower order, so each language's model depends only on its own
texts. The model grows with the corpus and stays sharded; each block of texts queries it by key.

Texts are modelled in two views. The ``word`` view keeps every word that reaches the minimum count.
The ``build`` (structural) view keeps only function words and replaces the rest with word shapes.
The word view separates real words from gibberish, but is too sensitive to repeated passages to
separate prose from lists.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    raise_error,
    row_number,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.batches import (
    BLOCK_BYTES,
    Results,
    partition_into_waves,
    finalize_group_result,
    release_memory,
    slice_batches,
    use_small_batches,
    estimate_text_bytes,
    wave_count,
)
from shelfwise.llm.gram_counts import (
    CONTEXT,
    GRAM,
    ID_DTYPE,
    distinct_block_ids,
    iter_block_sums,
    count_ngrams,
    ngram_keys,
    counts_of_counts,
)
from shelfwise.llm.shards import (
    KEY_DTYPE,
    SHARD_SCHEMA,
    Excerpt,
    ShardedTable,
    map_blocks,
    merge_shards,
    to_shard_rows,
    sorted_distinct,
)
from shelfwise.llm.tokens import (
    END,
    PACKED_TOKENS_SCHEMA,
    SHAPE_MASK,
    SHAPES,
    TokenArrays,
    Tokens,
)
from shelfwise.llm.words import Words, combine, to_unsigned
from shelfwise.operators.joins import lookup, get_shuffle_partitions
from shelfwise.sources.storage import (
    Folder,
    BatchedScratchTable,
    materialize_and_clean_up,
    releasing_shuffles,
    scratch_folder,
    scratch_scope,
)

# Maximum number of encoding and scoring waves, and the number of counting passes per encoding
# wave. These trade extra Spark jobs for lower disk usage, and never affect the model.
ENCODING_WAVES = 6
PASSES_PER_WAVE = 1
SCORING_WAVES = 12

# The model is far smaller than the corpus, so one model shard serves this many text blocks.
BLOCKS_PER_SHARD = 8

# Model entry for a symbol sequence: its discounted count as an n-gram, its total count as a
# context, and the part of that total reserved for the lower order (the backoff mass).
_ENTRY_DTYPE = np.dtype((np.float64, (3,)))

# Components aggregated into an entry: its first two fields, the sum of the discounted counts of
# the stored n-grams that have the sequence as their context, and the number of those n-grams.
_ENTRY_COMPONENTS = ("own", "total", "used", "followers")

# Each view is modelled as a separate language, identified by the real language XOR this mask.
VIEWS = {"build": 0, "word": 0x5851F42D4C957F2D}

# An out-of-vocabulary word is treated as a uniform draw from all keys with its shape.
_RARE_WORD_SURPRISAL = math.log(2**64 / SHAPES)


@dataclass(frozen=True)
class ModelSettings:
    """The model order and the frequency thresholds for words and n-grams.

    Both need ``min_count`` occurrences in their language; rarer words are replaced by their shape.
    The function words of the ``build`` view each make up at least ``word_share`` of a language's
    tokens.
    """

    order: int = 3
    word_share: float = 1 / 2000
    min_count: int = 5

    def __post_init__(self):
        if not 1 <= self.order <= 4:
            raise ValueError("order must be from 1 to 4")


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: vocabulary and n-gram entry tables, both keyed by :func:`ngram_keys`.

    A word's value for a view is positive if the word is in that view's vocabulary.
    The entry for the empty n-gram stores the language's vocabulary size as its discounted count.
    """

    order: int
    vocabulary: ShardedTable
    entries: ShardedTable

    def score(
        self,
        texts: DataFrame,
        measure: Callable[[pa.Array, Words], Results] = lambda texts, words: {},
        measures: Sequence[str] = (),
    ) -> DataFrame:
        """Replace ``text`` with its log perplexities, ``build_surprise`` and ``word_surprise``.

        Log perplexity is the mean negative natural log probability of a text's tokens. The input
        requires ``doc_id``, ``language`` and ``text``. As each batch is tokenized, ``measure`` can
        compute additional long columns, whose names are listed in ``measures``.
        """
        order = self.order
        score_cols = [f"{view}_surprise" for view in VIEWS]
        base_df = texts.withColumns(
            dict.fromkeys(measures, lit(None).cast("long"))
        ).drop("text")
        schema = base_df.withColumns(
            dict.fromkeys(score_cols, lit(None).cast("double"))
        ).schema
        passthrough_cols = base_df.columns

        def get_entry_keys(rows: pa.Table, vocabulary: Excerpt) -> np.ndarray:
            keys = []
            for language, tokens in _unpack_runs(rows):
                for view, symbols in _iter_views(language, tokens, vocabulary):
                    # A context is either a suffix of the previous n-gram or the start of a text.
                    unigram_keys = ngram_keys(view, [symbols.keys])
                    key_arrays = [unigram_keys]
                    for chunk in symbols.pieces():
                        key_arrays += _higher_order_keys(
                            unigram_keys, _start_context_keys(view, order), chunk
                        )
                    keys.append(sorted_distinct(key_arrays))
                    keys += [ngram_keys(view, []), _start_context_keys(view, order)]
            return sorted_distinct(keys)

        def score_block(
            rows: pa.Table, vocabulary: Excerpt, entries: Excerpt
        ) -> pa.Table:
            rows = rows.sort_by("position")
            scores = [
                _log_perplexities(*run, vocabulary, entries, order)
                for run in _unpack_runs(rows)
            ]
            rows = rows.select(passthrough_cols)
            for name, view_scores in zip(score_cols, np.hstack(scores)):
                rows = rows.append_column(name, pa.array(view_scores))
            return rows

        def score_wave(wave_df: DataFrame) -> DataFrame:
            wave_df = _tokenize(wave_df, base_df.schema, measure)
            vocabulary = self.vocabulary.ask(wave_df, _word_keys)
            entries = self.entries.ask(wave_df, get_entry_keys, vocabulary)
            scored_df = map_blocks(wave_df, score_block, schema, vocabulary, entries)
            with use_small_batches(scored_df.sparkSession):
                return materialize_and_clean_up(scored_df, "scores")

        waves, _ = partition_into_waves(texts, SCORING_WAVES)
        return reduce(DataFrame.union, map(score_wave, waves))


def fit(texts: DataFrame, settings: ModelSettings = ModelSettings()) -> KneserNey:
    """Fit a model on a DataFrame with ``text`` and ``language`` (a non-null long) columns."""
    folder = scratch_folder(texts.sparkSession, "model")
    texts = texts.select("language", "text")
    n_bytes = estimate_text_bytes(texts)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_waves = wave_count(n_bytes, ENCODING_WAVES)
    n_blocks = max(n_cores, math.ceil(n_bytes / BLOCK_BYTES))
    n_shards = max(n_cores, n_blocks // BLOCKS_PER_SHARD)
    n_passes = 1 + PASSES_PER_WAVE * (n_waves - 1)
    with scratch_scope():
        tokens = BatchedScratchTable(
            _split(texts, n_blocks, n_waves), n_waves, "tokens"
        )
        words = _build_vocabulary(tokens.rows, settings, n_shards)
        vocabulary, id_to_key = _assign_word_ids(words, n_shards, folder / "vocabulary")
        ngram_dir = scratch_folder(texts.sparkSession, "grams")
        with scratch_scope():
            encoded = reduce(
                DataFrame.union, (_encode(wave, vocabulary) for wave in tokens.use_up())
            )
            counts = count_ngrams(
                encoded,
                _decode,
                settings.order,
                settings.min_count,
                n_blocks,
                n_passes,
                n_shards,
                ngram_dir,
            )
        entries = _estimate_entries(
            counts, words, id_to_key, settings, folder / "entries"
        )
    return KneserNey(settings.order, vocabulary, entries)


def probabilities(
    entries: Excerpt, language: int, ngrams: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the probability of each n-gram's last symbol, given the preceding symbols.

    ``ngrams`` has one array per position. A symbol is a word key or a word shape.
    """
    probs = 1 / (SHAPES + entries.get(ngram_keys(language, []))[:, 0])
    for start in reversed(range(len(ngrams))):
        discounted = entries.get(ngram_keys(language, ngrams[start:]))[:, 0]
        _, total, backoff_mass = entries.get(ngram_keys(language, ngrams[start:-1])).T
        probs = _interpolate(discounted, total, backoff_mass, probs)
    return probs


def _interpolate(
    own: np.ndarray, total: np.ndarray, backoff_mass: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Interpolate the discounted count ``own`` with the lower-order probability ``lower``."""
    return np.where(
        total > 0, (own + backoff_mass * lower) / np.maximum(total, 1), lower
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct ``language`` in the batch with its rows."""
    languages = batch["language"].to_numpy()
    for language in np.unique(languages).tolist():
        yield language, batch.filter(languages == language)


def _tokenize(
    wave_df: DataFrame,
    base_schema: StructType,
    measure: Callable[[pa.Array, Words], Results],
) -> DataFrame:
    """Replace each block's text with packed tokens, so later steps need not tokenize it again.

    Ordered by ``position``, the first row of each run holds the tokens for the whole run. The
    token columns of the remaining rows are null.
    """
    token_schema = StructType.fromDDL(
        f"block int, position long, {PACKED_TOKENS_SCHEMA}"
    )
    schema = StructType(base_schema.fields + token_schema.fields)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_block(rows: pa.Table) -> pa.Table:
        batches, offset = [], 0
        for batch in slice_batches(rows.sort_by("language").to_batches()):
            for _, group in _group_by_language(batch):
                words, padding = Words(group["text"]), [None] * (len(group) - 1)
                columns = dict(zip(group.column_names, group.columns)) | measure(
                    group["text"], words
                )
                columns |= {
                    name: [value, *padding]
                    for name, value in Tokens(words).pack().items()
                }
                columns["position"] = offset + np.arange(len(group))
                batches.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
                offset += len(group)
        return pa.Table.from_batches(batches)

    n_partitions = get_shuffle_partitions(wave_df.sparkSession)
    return map_blocks(wave_df, tokenize_block, schema).repartition(
        n_partitions, "block"
    )


def _unpack_runs(rows: pa.Table) -> Iterator[tuple[int, TokenArrays]]:
    """Yield the language and tokens of each run of texts in a block from :func:`_tokenize`."""
    for row in (
        rows.select(["language", "keys", "index", "bounds"]).drop_null().to_pylist()
    ):
        yield row["language"], TokenArrays.unpack(row)


def _word_keys(rows: pa.Table) -> np.ndarray:
    """Return the vocabulary lookup keys for a block's words and for its languages in each view."""
    keys = []
    for row in rows.select(["language", "keys"]).drop_null().to_pylist():
        language = row["language"]
        keys += [
            ngram_keys(language, [np.frombuffer(row["keys"], KEY_DTYPE)]),
            _view_keys(language),
        ]
    return sorted_distinct(keys)


def _view_keys(language: int) -> np.ndarray:
    return ngram_keys(np.array([language ^ mask for mask in VIEWS.values()]), [END])


def _split(texts: DataFrame, n_blocks: int, n_waves: int) -> DataFrame:
    """Tokenize texts into runs with ``language``, ``size``, tokens, ``block`` and ``wave``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, group in _group_by_language(batch):
                for run in slice_batches([group], limit=BLOCK_BYTES):
                    tokens = Tokens(Words(run["text"]))
                    row = {
                        "language": language,
                        "size": len(tokens.index),
                        **tokens.pack(),
                    }
                    yield pa.RecordBatch.from_pylist([row])
        release_memory()

    runs = texts.mapInArrow(
        tokenize_batches, f"language long, size long, {PACKED_TOKENS_SCHEMA}"
    )
    block = pmod(xxhash64("language", "bounds", "keys"), lit(n_blocks)).cast("int")
    return runs.withColumn("block", block).withColumn("wave", col("block") % n_waves)


def _encode(runs: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Materialize the runs with each token key replaced by its symbol IDs in both views."""

    def encode_block(rows: pa.Table, block_vocab: Excerpt) -> pa.Table:
        records = []
        for language, tokens in _unpack_runs(rows):
            values = block_vocab.get(ngram_keys(language, [tokens.keys]))
            values[tokens.keys == END] = 0
            shapes = (tokens.keys & SHAPE_MASK).astype(ID_DTYPE)
            symbols = (
                np.where(values > 0, values[:, -1:], shapes[:, None])
                .view(KEY_DTYPE)
                .ravel()
            )
            keys, inverse = np.unique(symbols, return_inverse=True)
            # Give frequent keys the lowest indices to keep the packed index small.
            by_frequency = np.argsort(-np.bincount(inverse, tokens.counts()))
            index = (
                np.argsort(by_frequency)
                .astype(ID_DTYPE)
                .take(inverse)
                .take(tokens.index)
            )
            packed = TokenArrays(keys[by_frequency], index, tokens.bounds).pack()
            records.append(
                {
                    "views": block_vocab.get(_view_keys(language))[:, -1].tolist(),
                    **packed,
                }
            )
        return pa.Table.from_pylist(records)

    blocks_df = runs.repartition(get_shuffle_partitions(runs.sparkSession), "block")
    block_vocab = vocabulary.ask(blocks_df, _word_keys)
    encoded = map_blocks(
        blocks_df,
        encode_block,
        f"views array<long>, {PACKED_TOKENS_SCHEMA}",
        block_vocab,
    )
    return materialize_and_clean_up(encoded, "tokens")


def _decode(row: dict) -> Iterator[tuple[int, TokenArrays]]:
    """Yield each view's language ID and ID-encoded tokens for a row from :func:`_encode`."""
    tokens = TokenArrays.unpack(row)
    for language, symbols in zip(
        row["views"], tokens.keys.view(ID_DTYPE).reshape(-1, len(VIEWS)).T
    ):
        yield language, TokenArrays(symbols.copy(), tokens.index, tokens.bounds)


def _iter_views(
    language: int, tokens: TokenArrays, vocabulary: Excerpt
) -> Iterator[tuple[int, TokenArrays]]:
    """Yield each view's language and tokens, replacing out-of-vocabulary words with their shapes."""
    for mask, values in zip(
        VIEWS.values(), vocabulary.get(ngram_keys(language, [tokens.keys])).T
    ):
        symbols = np.where(values > 0, tokens.keys, tokens.keys & SHAPE_MASK)
        yield language ^ mask, TokenArrays(symbols, tokens.index, tokens.bounds)


@lru_cache
def _start_context_keys(language: int, order: int) -> np.ndarray:
    """Return the context key of a text's first token for each n-gram length from 2 to ``order``."""
    return np.array(
        [ngram_keys(language, [END] * length)[0] for length in range(1, order)],
        KEY_DTYPE,
    )


def _higher_order_keys(
    unigram_keys: np.ndarray, starts: np.ndarray, tokens: TokenArrays
) -> Iterator[np.ndarray]:
    """Yield the :func:`ngram_keys` of the n-grams ending at each token, for orders 2 and above.

    ``unigram_keys`` is aligned with ``tokens.keys``; ``starts`` is from :func:`_start_context_keys`.
    """
    symbols = tokens.keys.take(tokens.index)
    keys = unigram_keys.take(tokens.index)
    for start_key in starts:
        keys = combine(tokens.previous(keys, start_key), symbols)
        yield keys


def _token_probabilities(
    entries: Excerpt, language: int, tokens: TokenArrays, order: int
) -> Iterator[tuple[TokenArrays, np.ndarray]]:
    """Yield each chunk of a token sequence with its per-token :func:`probabilities`.

    A token's context is the n-gram ending at the previous token, so that entry is reused.
    Unigrams are looked up once per distinct word.
    """
    vocab_size, total, backoff_mass = entries.get(ngram_keys(language, [])).T
    unigram_keys = ngram_keys(language, [tokens.keys])
    start_keys = _start_context_keys(language, order)
    unigram_entries = entries.get(unigram_keys)
    start_entries = entries.get(start_keys)
    unigram_probs = _interpolate(
        unigram_entries[:, 0], total, backoff_mass, 1 / (SHAPES + vocab_size)
    )
    for chunk in tokens.pieces():
        probs, token_entries = unigram_probs.take(chunk.index), unigram_entries.take(
            chunk.index, axis=0
        )
        for start_entry, keys in zip(
            start_entries, _higher_order_keys(unigram_keys, start_keys, chunk)
        ):
            total, backoff_mass = (
                chunk.previous(token_entries[:, i], start_entry[i]) for i in (1, 2)
            )
            token_entries = entries.get(keys)
            probs = _interpolate(token_entries[:, 0], total, backoff_mass, probs)
        yield chunk, probs


def _log_perplexities(
    language: int,
    tokens: TokenArrays,
    vocabulary: Excerpt,
    entries: Excerpt,
    order: int,
) -> list[np.ndarray]:
    """Return the log perplexity of each text, as one array per view."""
    scores = []
    for name, (view, symbols) in zip(VIEWS, _iter_views(language, tokens, vocabulary)):
        sums, is_oov = [], symbols.keys != tokens.keys
        for chunk, probs in _token_probabilities(entries, view, symbols, order):
            surprisal = -np.log(probs)
            if name == "word":
                surprisal += _RARE_WORD_SURPRISAL * is_oov.take(chunk.index)
            sums.append(chunk.text_sums(surprisal))
        scores.append(np.concatenate(sums) / np.diff(tokens.bounds))
    return scores


def _count_words(runs: DataFrame, min_count: int, n_shards: int) -> DataFrame:
    """Count tokens per ``language``, keeping the end token and words that reach ``min_count``."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, tokens in _unpack_runs(pa.table(batch)):
                by_key = np.argsort(tokens.keys)
                shard_rows = to_shard_rows(
                    n_shards, tokens.keys[by_key], values=tokens.counts()[by_key]
                )
                shard_rows = shard_rows.append_column(
                    "language", pa.repeat(language, len(shard_rows))
                )
                yield from shard_rows.to_batches()

    def merge_counts(partials: pa.Table) -> pa.Table:
        words = Excerpt.of(partials, np.dtype(np.int64))
        indices = np.flatnonzero((words.values[:-1] >= min_count) | (words.keys == END))
        language = pa.repeat(partials["language"][0], len(indices))
        keys = words.keys[indices].view(np.int64)
        return pa.table(
            {"language": language, "key": keys, "count": words.values[indices]}
        )

    grouped = runs.mapInArrow(
        emit_partial_counts, f"{SHARD_SCHEMA}, language long"
    ).groupBy("language", "shard")
    return grouped.applyInArrow(merge_counts, "language long, key long, count long")


def _build_vocabulary(
    runs: DataFrame, settings: ModelSettings, n_shards: int
) -> DataFrame:
    """Return each language's end token and frequent words, with a 0/1 membership flag per view."""
    token_totals = runs.groupBy("language").agg(F.sum("size").alias("tokens"))
    words = _count_words(runs, settings.min_count, n_shards)
    words = lookup(words, materialize_and_clean_up(token_totals, "sizes"), ["language"])
    is_frequent = col("count") >= settings.min_count
    is_function_word = is_frequent & (
        col("count") >= settings.word_share * col("tokens")
    )
    flags = is_function_word.cast("int").alias("build"), is_frequent.cast("int").alias(
        "word"
    )
    return materialize_and_clean_up(words.select("language", "key", *flags), "words")


def _assign_word_ids(
    words: DataFrame, n_shards: int, folder: Folder
) -> tuple[ShardedTable, ShardedTable]:
    """Assign an ID to each word and to each view's language, which is stored under its end token.

    Returns the vocabulary, with the ID as each word's value in the ``word`` view, and a reverse
    lookup table from ID to word key or language.
    """
    is_end = col("key") == 0
    ids_df = words.where(~is_end).select(
        "language", "key", "build", col("key").alias("name")
    )
    for mask in VIEWS.values():
        view = col("language").bitwiseXOR(mask)
        ids_df = ids_df.union(words.where(is_end).select(view, "key", "build", view))
    bucket = pmod(xxhash64("language", "key"), lit(n_shards))
    rank = row_number().over(Window.partitionBy(bucket).orderBy("key", "language"))
    word_id = SHAPES + bucket + n_shards * rank.cast("long")
    overflow_error = raise_error(
        "the vocabulary has more words than 32 bits can number"
    )
    word_id = when(word_id <= int(np.iinfo(ID_DTYPE).max), word_id).otherwise(
        overflow_error
    )
    ids_df = materialize_and_clean_up(ids_df.withColumn("word", word_id), "numbers")
    by_word = ids_df.select("language", array("key").alias("symbols"), *VIEWS)
    by_id = ids_df.selectExpr("0L AS language", "array(word) AS symbols", "name")
    reverse_lookup_dir = scratch_folder(folder.spark, "names") / "rows"
    return (
        _write_shards(by_word, list(VIEWS), ID_DTYPE, n_shards, folder),
        _write_shards(by_id, ["name"], np.int64, n_shards, reverse_lookup_dir),
    )


def _discount(count: int) -> Column:
    """Build the aggregate for an adjusted count's discount, or ``count / 2`` if no valid estimate."""
    n1, n2, n_current, n_next = (
        F.sum(when(col("adjusted") == n, col("count")).otherwise(0))
        for n in (1, 2, count, count + 1)
    )
    estimate = count - (count + 1) * try_divide(n1, n1 + 2 * n2) * try_divide(
        n_next, n_current
    )
    return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def _estimate_discounts(counts: DataFrame, order: int, folder: Folder) -> ShardedTable:
    """Estimate the three discounts for each language ID and n-gram length."""
    columns = {f"discount_{count}": _discount(count) for count in (1, 2, 3)}
    grouped = counts_of_counts(counts, order).groupBy(
        "language", array("length").alias("symbols")
    )
    discounts_df = grouped.agg(*(value.alias(name) for name, value in columns.items()))
    n_shards = counts.sparkSession.sparkContext.defaultParallelism
    return _write_shards(discounts_df, list(columns), np.float64, n_shards, folder)


def _vocabulary_sizes(words: DataFrame, n_shards: int, folder: Folder) -> ShardedTable:
    """Write the ``_ENTRY_COMPONENTS`` that store each vocabulary size as the empty n-gram's count."""
    sizes = []
    for view, mask in VIEWS.items():
        language = col("language").bitwiseXOR(mask).alias("language")
        sizes.append(words.groupBy(language).agg(F.sum(view).alias("own")))
    defaults = {
        "symbols": array().cast("array<long>"),
        **dict.fromkeys(_ENTRY_COMPONENTS[1:], lit(0)),
    }
    sizes = reduce(DataFrame.union, sizes).withColumns(defaults)
    return _write_shards(sizes, _ENTRY_COMPONENTS, np.float64, n_shards, folder)


def _estimate_entries(
    counts: DataFrame,
    words: DataFrame,
    names: ShardedTable,
    settings: ModelSettings,
    folder: Folder,
) -> ShardedTable:
    """Compute and write the model entries for the retained n-grams and their contexts."""
    order = settings.order
    n_shards = names.count
    scratch = scratch_folder(folder.spark, "estimates")
    vocab_sizes = _vocabulary_sizes(words, n_shards, scratch / "sizes")
    value_dtype = vocab_sizes.layout

    def get_id_keys(block: pa.Table) -> np.ndarray:
        return sorted_distinct(
            [ngram_keys(0, [ids]) for ids in distinct_block_ids(block)]
        )

    def get_discount_keys(block: pa.Table) -> np.ndarray:
        languages = distinct_block_ids(block)[0]
        lengths = np.arange(1, order + 1, dtype=KEY_DTYPE)
        return sorted_distinct([ngram_keys(languages, [length]) for length in lengths])

    def sum_and_shard(keys: np.ndarray, **components: np.ndarray) -> pa.Table:
        keys, inverse = np.unique(keys, return_inverse=True)
        values = np.zeros(len(keys), value_dtype)
        for name, weights in components.items():
            values[:, _ENTRY_COMPONENTS.index(name)] = np.bincount(inverse, weights)
        return to_shard_rows(n_shards, keys, values=values)

    def compute_partials(
        block: pa.Table, id_to_key: Excerpt, discounts: Excerpt
    ) -> pa.Table:
        def resolve_ids(ids: np.ndarray) -> np.ndarray:
            resolved = id_to_key.get(ngram_keys(0, [ids]))[:, 0].view(KEY_DTYPE)
            return np.where(ids < SHAPES, ids, resolved)

        partials = []
        for sums in iter_block_sums(block, order):
            language = resolve_ids(sums.language.view(KEY_DTYPE))
            symbols = list(map(resolve_ids, sums.symbols))
            keys = ngram_keys(language, symbols)
            if sums.role == CONTEXT:
                partials.append(sum_and_shard(keys, total=sums.adjusted))
            elif sums.role == GRAM:
                is_frequent = sums.count >= settings.min_count
                adjusted = sums.adjusted[is_frequent]
                amounts = discounts.get(
                    ngram_keys(
                        sums.language[is_frequent], [KEY_DTYPE.type(sums.length)]
                    )
                )
                discounted = (
                    adjusted
                    - amounts[np.arange(len(amounts)), np.minimum(adjusted, 3) - 1]
                )
                contexts = ngram_keys(language, symbols[:-1])[is_frequent]
                partials.append(sum_and_shard(keys[is_frequent], own=discounted))
                partials.append(
                    sum_and_shard(
                        contexts, used=discounted, followers=np.ones_like(discounted)
                    )
                )
        return pa.concat_tables(partials)

    def finalize_shard(partials: pa.Table) -> pa.Table:
        shard = Excerpt.of(partials, value_dtype)
        discounted, total, used_mass, n_successors = shard.values[:-1].T
        is_context = n_successors > 0
        entries = np.column_stack(
            [discounted, total * is_context, (total - used_mass) * is_context]
        )
        keep_mask = is_context | (discounted > 0)
        return finalize_group_result(
            to_shard_rows(n_shards, shard.keys[keep_mask], values=entries[keep_mask])
        )

    discounts = _estimate_discounts(counts, order, scratch / "discounts").ask(
        counts, get_discount_keys
    )
    partials = map_blocks(
        counts,
        compute_partials,
        SHARD_SCHEMA,
        names.ask(counts, get_id_keys),
        discounts,
    )
    entries = (
        partials.union(vocab_sizes.rows)
        .groupBy("shard")
        .applyInArrow(finalize_shard, SHARD_SCHEMA)
    )
    with releasing_shuffles(folder.spark), use_small_batches(folder.spark):
        return ShardedTable(folder.write(entries), n_shards, _ENTRY_DTYPE)


def _write_shards(
    rows: DataFrame,
    columns: Sequence[str],
    kind: DTypeLike,
    n_shards: int,
    folder: Folder,
) -> ShardedTable:
    """Write ``columns`` to a sharded table keyed by ``language`` and ``symbols``."""
    value_dtype = np.dtype((kind, (len(columns),)))

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["symbols"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                group = batch.filter(lengths == length)
                symbols = (
                    to_unsigned(group["symbols"].flatten())
                    .reshape(len(group), length)
                    .T
                )
                keys = ngram_keys(group["language"].to_numpy(), symbols)
                keys, inverse = np.unique(keys, return_inverse=True)
                values = np.zeros(len(keys), value_dtype)
                for sums, name in zip(values.T, columns):
                    np.add.at(sums, inverse, group[name].to_numpy().astype(kind))
                yield from to_shard_rows(n_shards, keys, values=values).to_batches()

    merged = merge_shards(
        rows.mapInArrow(shard_batches, SHARD_SCHEMA), n_shards, value_dtype
    )
    with releasing_shuffles(folder.spark):
        return ShardedTable(folder.write(merged), n_shards, value_dtype)
