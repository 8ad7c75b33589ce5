"""Training data pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
result is written as Parquet and read by the next stage, so losing an executor only recomputes part
of one stage. All stages but the last preserve their input columns, including extra ones. Stages
accept nulls in any column, duplicate rows and texts of any length; empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from shelfwise.llm import bpe, lines, mixing, quality, simhash
from shelfwise.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, read_documents
from shelfwise.sources.storage import output_folder, releasing_shuffles, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Drops null and empty texts but keeps duplicates."""
    return quality.filter_by_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from each text, and update ``n_chars``.

    All rows are kept, even if their text ends up empty. Null text becomes an empty string.
    """
    cleaned = lines.drop_common_lines(docs, counts=False)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates. All texts without words form one group."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Drops texts without words."""
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, with digests of the ids and the decoded text. Null text has no ids."""
    encoded = bpe.encode(docs, bpe.read_ranks(VOCABULARY_FILE), round_trip=True)
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Stage outputs are written under ``output`` if given, otherwise to scratch space.
    """
    folder = output_folder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                docs = (folder / name).write(result)
    return docs
