"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from shelfwise.llm import (
    bpe,
    html_text,
    lines,
    mixing,
    quality,
    simhash,
    substrings,
    warc,
)
from shelfwise.llm.maxent import MaxEnt
from shelfwise.sources.storage import scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``pages``: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract_pages(read_pages(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines and return each document's line counts and cleaned text digest."""
    cleaned = lines.drop_common_lines(read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and perplexity, and whether it passes the quality rules."""
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    result_cols = ["base_failed", "kept", "perplexity", "band_low", "band_high"]
    return assessed.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        *result_cols,
        "word_perplexity",
        "word_band_high",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and cleaned text digest."""
    cleaned = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(VOCABULARY_FILE)
    return bpe.encode(read_documents(spark, data_dir), ranks, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mixture the size of the corpus."""
    docs = read_documents(spark, data_dir)
    allocated = mixing.allocate_copies(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata."""
    folder = scratch_folder(spark, "warc")
    warc.write_archives(read_pages(spark, data_dir), folder / "archives")
    records = warc.read_archives(
        folder / "archives", folder / "quarantine", payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents, hold out the rest, and score every one by log probability."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = MaxEnt.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
