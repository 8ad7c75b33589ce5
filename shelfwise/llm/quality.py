"""Quality filters: reject documents that are short, repetitive, or perplexity outliers.

Each text has a structural perplexity (the ``build`` view) and a word perplexity. Either one above
its language's band indicates garbled text or the wrong language. Structural perplexity below the
band indicates lists, templates or text without function words. Low word perplexity only indicates
a frequently quoted passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    median,
    percentile,
    pmod,
    sqrt,
    xxhash64,
)

from shelfwise.llm.batches import Results, split_ranges_by_size, segment_sums
from shelfwise.llm.columns import pack, row_key, unpack
from shelfwise.llm.kneser_ney import VIEWS, ModelSettings, fit
from shelfwise.llm.tokens import PIECE_TOKENS
from shelfwise.llm.words import Words, combine, span_mask, duplicate_mask, window_hashes
from shelfwise.operators.joins import lookup
from shelfwise.sources.storage import materialize_and_clean_up, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Number of hash buckets used to find candidate duplicates. This caps the size of the broadcast
# bucket list; it affects shuffle volume, never the result.
DUPLICATE_BUCKETS = 1 << 22

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the perplexity bands.

    A band extends ``deviations`` robust standard deviations of log perplexity on either side of
    its language's median. It widens for documents shorter than the median, whose perplexity varies
    more. It spans at least a factor of ``min_factor`` each way, so a uniform corpus loses no rows.
    A language with fewer than ``min_documents`` distinct texts has no band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 4.0
    min_factor: float = 2.0
    min_documents: int = 10
    model: ModelSettings = ModelSettings()


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each ``text`` and check them against its ``lang``'s thresholds.

    Returns ``doc_id``, ``lang``, ``row_key`` and

    - ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in ``SYMBOLS``;
    - ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, words
      covered by 5-grams that occur more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``perplexity``, the structural perplexity, and its bounds ``band_low`` and ``band_high``;
    - ``word_perplexity``, from n-grams over all words, and its upper bound ``word_band_high``;
    - ``kept``: the base rules pass, and both perplexities are within their bounds.

    The model and bands are fitted on the deduplicated input, so duplicates do not bias them and
    all get the same result. Returns one row per input row, including null ids, and ignores other
    columns. A null text has no words and fails the base rules; a null ``lang`` is treated as a
    separate language. Long texts are not truncated. Band bounds are inclusive, and empty input
    returns no rows.
    """
    language = xxhash64("lang").alias("language")
    model = fit(_distinct_texts(docs.select(language, "text")), rules.model)
    texts = docs.select("doc_id", "lang", row_key("lang", "text"), language, "text")
    metrics = model.score(texts, _compute_text_metrics, COUNT_COLUMNS)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    metrics = materialize(metrics.withColumn("base_failed", base_failed), "quality")
    bands = materialize(_perplexity_bands(metrics, rules), "bands")

    length_scale = sqrt(greatest(col("usual_words") / (n_words + 1), lit(1.0)))
    min_margin = log(lit(rules.min_factor))

    def get_band_bounds(view: str) -> tuple[Column, Column]:
        margin = greatest(
            rules.deviations * col(f"{view}_spread") * length_scale, min_margin
        )
        return col(f"{view}_middle") - margin, col(f"{view}_middle") + margin

    (low, high), (_, word_high) = get_band_bounds("build"), get_band_bounds("word")
    in_band = col("build_surprise").between(low, high) & (
        col("word_surprise") <= word_high
    )
    passes_perplexity = coalesce(in_band, lit(True))
    return lookup(metrics, bands, ["language"], "left").select(
        "doc_id",
        "lang",
        "row_key",
        *COUNT_COLUMNS,
        "base_failed",
        exp("build_surprise").alias("perplexity"),
        exp(low).alias("band_low"),
        exp(high).alias("band_high"),
        exp("word_surprise").alias("word_perplexity"),
        exp(word_high).alias("word_band_high"),
        (~col("base_failed") & passes_perplexity).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    rejected = assess_quality(docs, rules).filter(~col("kept")).select("row_key")
    return unpack(
        pack(docs, row_key("lang", "text")).join(rejected, "row_key", "left_anti")
    )


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate like ``texts.distinct()``, but shuffle only candidate duplicates."""
    digest = xxhash64(*texts.columns)
    duplicates = texts.groupBy(digest.alias("digest")).count().filter("count > 1")
    buckets = duplicates.select(
        pmod("digest", lit(DUPLICATE_BUCKETS)).alias("bucket")
    ).distinct()
    buckets = broadcast(materialize_and_clean_up(buckets, "copies"))
    in_bucket = pmod(digest, lit(DUPLICATE_BUCKETS)) == col("bucket")
    deduped = materialize_and_clean_up(
        texts.join(buckets, in_bucket, "left_semi").distinct(), "copies"
    )
    return texts.join(buckets, in_bucket, "left_anti").union(deduped)


def _compute_text_metrics(texts: pa.Array, words: Words) -> Results:
    metrics = {name: np.zeros(len(texts), np.int64) for name in COUNT_COLUMNS}
    metrics["n_words"] = words.counts
    metrics["word_chars"] = segment_sums(
        pc.utf8_length(words.flat).to_numpy(), words.bounds
    )
    metrics["n_repeat_words"] = _repeated_words(words)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        metrics["n_dup_lines"][row] = len(lines) - len(set(lines))
        metrics["n_symbols"][row] = len(text) - len(text.translate(None, SYMBOLS))
    return metrics


def _repeated_words(words: Words) -> np.ndarray:
    _, word_ids = words.distinct()
    repeat_counts = np.zeros(len(words.counts), np.int64)
    for start, stop in split_ranges_by_size(words.counts, PIECE_TOKENS):
        bounds = words.bounds[start : stop + 1]
        text_ids = np.repeat(np.arange(stop - start, dtype=np.uint64), np.diff(bounds))
        # Word hashes include the text id, so a window that crosses a text boundary never matches.
        hashes = combine(text_ids, word_ids[bounds[0] : bounds[-1]].astype(np.uint64))
        windows = window_hashes(hashes, REPEAT_WINDOW)
        sorted_windows = np.sort(windows)
        if (sorted_windows[:-1] == sorted_windows[1:]).any():
            repeat_starts = np.flatnonzero(duplicate_mask(windows))
            is_repeated = span_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(text_ids)
            )
            repeat_counts[start:stop] = segment_sums(is_repeated, bounds - bounds[0])
    return repeat_counts


def _perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's median length and per-view median and spread of log perplexity."""
    # Exact quantiles keep a count per distinct value, so rounding bounds their memory use.
    aggregations = []
    for view in VIEWS:
        quartiles = percentile(F.round(f"{view}_surprise", 3), [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        aggregations += [
            quartiles[1].alias(f"{view}_middle"),
            spread.alias(f"{view}_spread"),
        ]
    return (
        metrics.filter(~col("base_failed"))
        .select("language", "n_words", *(f"{view}_surprise" for view in VIEWS))
        .distinct()
        .groupBy("language")
        .agg(
            *aggregations,
            exp(median(F.round(log1p("n_words"), 2))).alias("usual_words"),
            count("*").alias("documents"),
        )
        .filter(col("documents") >= rules.min_documents)
    )
