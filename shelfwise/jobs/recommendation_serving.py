"""Serving job: precompute similarities for one age range and serve requests from that store.

The store contains the ``pairs`` table and the ``settings`` used to build it. Responses are written
to the ``answers`` table in the output folder.
"""

from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from shelfwise.operators import catalog, requests, similarity
from shelfwise.operators.ratings import DEFAULTS, Settings
from shelfwise.sources.storage import Folder, output_folder
from shelfwise.sources.tables import read_tables


def build_store(
    store: Folder,
    ratings: DataFrame,
    users: DataFrame | None,
    settings: Settings = DEFAULTS,
) -> None:
    """Atomically write the similarity of every pair of books rated by a common user."""

    def write_tables(staging: Folder) -> None:
        (staging / "pairs").write(similarity.score_all_pairs(ratings, users, settings))
        settings_df = store.spark.createDataFrame(
            pa.Table.from_pylist([asdict(settings)])
        )
        (staging / "settings").write(settings_df)

    store.make_once(write_tables)


def serve_from_store(
    store: Folder, requests_df: DataFrame, books: DataFrame
) -> DataFrame:
    """Return ranked matches with book details for each request, using only the store and catalog.

    A request without matches gets one row with a ``status`` of ``bad_arguments``, ``no_match`` or
    ``other_age_range`` (the store was built for a different range). All other rows are ``answered``.
    """
    stored_range = requests.normalize_age_range(lit(_read_settings(store).age_range))
    requests_df = requests.parse_requests(requests_df).withColumn(
        "age_range", requests.normalize_age_range("age_range")
    )
    status = when(isnotnull("reason"), "bad_arguments")
    requests_df = requests_df.withColumn(
        "status", status.when(col("age_range") != stored_range, "other_age_range")
    )
    valid_df = requests_df.filter("status IS NULL")
    pairs = similarity.symmetrize_pairs((store / "pairs").read()).withColumn(
        "age_range", stored_range
    )
    ranked = requests.rank_per_call(
        valid_df, requests.filter_requested(pairs, valid_df)
    )
    matches = requests.expand_to_requests(
        valid_df, catalog.with_book_details(ranked, books)
    )

    unmatched = requests_df.join(
        ranked.filter("place = 1"), requests.CALL_KEYS, "left_anti"
    )
    reason = coalesce("status", lit("no_match")).alias("status")
    result = matches.withColumn("status", lit("answered")).unionByName(
        unmatched.select("request_id", "seed_isbn", reason), allowMissingColumns=True
    )
    metric_cols = ["place", "similarity", "pairs_num"]
    return result.select(
        "request_id",
        "isbn",
        "seed_isbn",
        "status",
        *metric_cols,
        *catalog.DETAIL_COLUMNS,
    )


def recommendation_serving_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    age_range: int = DEFAULTS.age_range,
) -> DataFrame:
    """Serve ``book_requests`` from the similarity store, building it first if it does not exist."""
    store = output_folder(spark, store_dir) / f"age_range_{age_range}"
    if not store.exists():
        tables = read_tables(spark, data_dir, "book_ratings", "book_users")
        build_store(store, *tables, replace(DEFAULTS, age_range=age_range))
    answers = serve_from_store(
        store, *read_tables(spark, data_dir, "book_requests", "books")
    )
    return (output_folder(spark, output_dir) / "answers").write(answers)


def _read_settings(store: Folder) -> Settings:
    if not (store / "settings").exists():
        raise FileNotFoundError(
            f"no store of similarities at {store.path}; build it first"
        )
    return Settings(**(store / "settings").read().first().asDict())
