"""Recommendation job: load semicolon-separated files and find books similar to a seed book.

Outputs:

* ``load/ratings``, ``load/books`` and ``load/users``: typed rows, rejected lines and the missing
  columns per file;
* ``recommendations``: ranked books with their catalog details;
* ``report``: a heading, then one line of text per book in rank order.

To resume an interrupted run, rerun the job with the same output folder.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.errors import MissingDatasetError
from shelfwise.operators import catalog, recommend, wording
from shelfwise.operators.ratings import DEFAULTS, Settings
from shelfwise.operators.requests import parse_arguments
from shelfwise.session import run_concurrently
from shelfwise.sources import delivery
from shelfwise.sources.storage import Folder, output_folder

log = logging.getLogger(__name__)


def book_recommendation_job(
    spark: SparkSession,
    input_dir: str,
    isbn: str | None = None,
    min_similarity: float | str | None = None,
    min_pairs: int | str | None = None,
    age_range: int | str | None = None,
    *,
    output_dir: str | None = None,
    defaults: Settings = DEFAULTS,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the delivered ratings, books and users, and recommend books similar to ``isbn``.

    The thresholds and age range may be strings; non-numeric values are rejected before any
    processing starts. ``paths`` overrides the location of datasets stored outside ``input_dir``.
    Raises an error if a dataset has no files.
    """
    isbn, settings = parse_arguments(
        [isbn, min_similarity, min_pairs, age_range], defaults
    )
    output, paths = output_folder(spark, output_dir), paths or {}
    layouts = [delivery.RATINGS, delivery.BOOKS, delivery.USERS]
    expected_datasets = [
        layout.dataset for layout in layouts if layout.dataset not in paths
    ]
    if expected_datasets and not delivery.is_delivery_folder(Folder(spark, input_dir)):
        raise MissingDatasetError(input_dir, expected_datasets)

    def load_dataset(layout: delivery.FileLayout) -> DataFrame:
        lines = delivery.read_dataset_lines(
            spark, paths.get(layout.dataset, input_dir), layout
        )
        df = delivery.load(lines, layout, output / "load" / layout.dataset)
        return df.select(*layout.schema.names)

    ratings, books, users = run_concurrently(spark, load_dataset, layouts)
    versions = [
        delivery.get_journal_version(output / "load" / layout.dataset)
        for layout in layouts
    ]
    output.claim(isbn, settings, versions)
    seed_book = catalog.get_book_details(books, isbn)
    if not seed_book.first().in_catalog:
        log.warning("book %s is not in the catalog", isbn)
    recommendations = recommend.for_book(ratings, users, books, isbn, settings)
    recommendations = (output / "recommendations").publish(recommendations)
    (output / "report").publish_text(
        wording.format_recommendation_lines(seed_book, recommendations)
    )
    return recommendations.orderBy("place")
