"""Sales analysis job: load CSV files, build reports and train models.

Outputs:

* ``load``: typed rows, rejected lines and the missing columns per file;
* ``summary``: a text summary of the best year, its top title and the group counts;
* ``best_year``, ``genres``, ``genre_platforms`` and ``platforms``: the report tables;
* ``model_errors`` and ``predictions``, if any test row can be scored.

To resume an interrupted run, rerun the job with the same output folder.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.errors import NothingToScoreError
from shelfwise.jobs.sales_prediction import predict_sales
from shelfwise.operators import sales as reports
from shelfwise.operators import wording
from shelfwise.session import run_concurrently
from shelfwise.sources import delivery
from shelfwise.sources.storage import Folder, output_folder

log = logging.getLogger(__name__)

_OVERVIEW_COLUMNS = (
    "genre",
    "platform",
    "release_year",
    "game_name",
    "publisher",
    "units",
    "best_region",
)


def sales_analysis_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered sales files, write all reports and models, and return an overview."""
    output = output_folder(spark, output_dir)
    lines = delivery.read_dataset_lines(spark, input_dir, delivery.SALES)
    sales = delivery.load(lines, delivery.SALES, output / "load")
    output.claim(delivery.get_journal_version(output / "load"))
    steps = [_write_reports, _write_predictions]
    sections, _ = run_concurrently(spark, lambda step: step(sales, output), steps)
    return _build_overview(sections)


def _write_predictions(sales: DataFrame, output: Folder) -> None:
    try:
        predict_sales(sales, output)
    except NothingToScoreError as error:
        log.warning("there will be reports, but no model: %s", error)


def _write_reports(sales: DataFrame, output: Folder) -> dict[str, DataFrame]:
    top_title = reports.best_year_top_title(
        sales, ties=("sales_rank", "file_name", "line_no")
    )
    top_title = (output / "best_year").publish(top_title)
    genres = (output / "genres").publish(reports.find_best_regions(sales, "genre"))
    genre_platforms = reports.find_best_regions(sales, "genre", "platform").orderBy(
        "genre", "platform"
    )
    genre_platforms = (output / "genre_platforms").publish(genre_platforms)
    top_genres = reports.find_top_genres_per_platform(genre_platforms).orderBy(
        "platform", "genre"
    )
    top_genres = (output / "platforms").publish(top_genres)
    (output / "summary").publish_text(
        wording.format_sales_lines(top_title, reports.count_groups(genre_platforms))
    )
    return {
        "best_year": top_title,
        "genre": genres,
        "genre_platform": genre_platforms,
        "platform": top_genres,
    }


def _build_overview(sections: dict[str, DataFrame]) -> DataFrame:
    """Union all reports, tagging rows by ``section`` and filling missing columns with null."""
    renames = {"year_sales": "units", "best_sales": "units"}
    section_dfs = [
        report.withColumnsRenamed(renames).withColumn("section", lit(section))
        for section, report in sections.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    return combined.select("section", *_OVERVIEW_COLUMNS)
