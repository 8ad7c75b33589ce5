"""Command-line interface. See ``python -m shelfwise --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.errors import BadRequestError, MissingColumnsError, NothingToScoreError
from shelfwise.functions.ratings import MAX_SCORE, MIN_SCORE, random_score
from shelfwise.jobs.book_recommendation import book_recommendation_job
from shelfwise.jobs.delivery_check import check_delivery
from shelfwise.jobs.recommendation_serving import recommendation_serving_job
from shelfwise.jobs.sales_analysis import sales_analysis_job
from shelfwise.jobs.sales_prediction import sales_prediction_job
from shelfwise.operators.ratings import DEFAULTS
from shelfwise.plans import (
    feeds,
    loading,
    network,
    prediction,
    quality,
    recommendation,
    sales,
    similarity,
)
from shelfwise.session import session_builder
from shelfwise.sources.delivery import LAYOUTS
from shelfwise.sources.storage import Folder
from shelfwise.sources.tables import SCHEMAS, read_table
from shelfwise.streaming.feeds import FeedJob, read_stream
from shelfwise.streaming.merges import ListingMerge, RatingMerge
from shelfwise.streaming.ratings import CohortRouting, DailyRatings
from shelfwise.streaming.sales import GenreRegions, SalesScoring, YearLeaders
from shelfwise.streaming.similarity import SimilarityRefresh, SimilarityStream

PREVIEW_ROWS = 25

# User errors, reported as a message instead of a traceback. Spark raises AnalysisException when
# an input is missing or an output already exists.
_USAGE_ERRORS = (
    AnalysisException,
    BadRequestError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    NothingToScoreError,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        quality,
        sales,
        prediction,
        similarity,
        recommendation,
        network,
        feeds,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Job name -> (job factory, table that defines the feed's schema, tables that initialize the job).
FEED_JOBS: dict[str, tuple[Callable[..., FeedJob], str, list[str]]] = {
    "rating-merge": (RatingMerge, "rating_feed", ["book_ratings"]),
    "listing-merge": (ListingMerge, "game_sales_feed", ["game_sales"]),
    "year-leaders": (YearLeaders, "game_sales", []),
    "genre-regions": (GenreRegions, "game_sales_feed", ["game_sales"]),
    "sales-scoring": (SalesScoring.trained_on, "game_sales_feed", ["game_sales"]),
    "daily-ratings": (DailyRatings, "rating_feed", []),
    "cohort-routing": (CohortRouting, "rating_feed", ["book_users"]),
    "similarity-stream": (SimilarityStream, "book_ratings", []),
    "similarity-refresh": (
        SimilarityRefresh.built_from,
        "rating_feed",
        ["book_ratings"],
    ),
}


def _sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return sales_analysis_job(spark, args.input, args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return sales_prediction_job(spark, args.input, args.output)


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    fill_value = (
        args.fill_value if args.fill_seed is None else random_score(args.fill_seed)
    )
    paths = {"ratings": args.ratings, "books": args.books, "users": args.users}
    return book_recommendation_job(
        spark,
        args.input,
        args.isbn,
        args.min_similarity,
        args.min_pairs,
        args.age_range,
        output_dir=args.output,
        defaults=replace(DEFAULTS, fill_value=fill_value, min_rating=args.min_rating),
        paths={dataset: path for dataset, path in paths.items() if path},
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return check_delivery(spark, args.input, args.output, args.require)


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return recommendation_serving_job(
        spark, args.input, args.output, args.store, args.age_range
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.input, output_dir=args.output)
    result = query(spark, args.input)
    return result if args.output is None else Folder(spark, args.output).write(result)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    factory, feed, tables = FEED_JOBS[args.job]
    job = factory(
        Folder(spark, args.output), *(read_table(spark, args.tables, t) for t in tables)
    )
    stream = read_stream(spark, args.input, SCHEMAS[feed], args.max_batch_bytes)
    job.start(stream, args.every).awaitTermination()
    return job.publish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description=sys.modules["shelfwise"].__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, **options
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(run=run)
        return subparser

    cmd = add_command(
        "sales", _sales, "reports and models from comma-separated sales files"
    )
    cmd.add_argument("input", help="a sales file, or a folder of them")
    cmd.add_argument("output", help="a new folder for the results")

    cmd = add_command(
        "predict", _predict, "compare two sales models on the game_sales table"
    )
    cmd.add_argument("input", help="the folder of tables")
    cmd.add_argument("output", help="a new folder for the results")

    cmd = add_command(
        "recommend", _recommend, "books like one book, from semicolon-separated files"
    )
    cmd.add_argument(
        "input", help="a folder with the subfolders ratings, books and users"
    )
    cmd.add_argument("output", help="a new folder for the results")
    cmd.add_argument("isbn", nargs="?", help="the book to start from")
    cmd.add_argument(
        "min_similarity", nargs="?", help=f"default {DEFAULTS.min_similarity}"
    )
    cmd.add_argument("min_pairs", nargs="?", help=f"default {DEFAULTS.min_pairs}")
    cmd.add_argument(
        "age_range",
        nargs="?",
        help="1: up to 20, 2: 21 to 40 (default), 3: older, else all ages",
    )
    cmd.add_argument("--min-rating", type=int, default=DEFAULTS.min_rating)
    fill_group = cmd.add_mutually_exclusive_group()
    fill_group.add_argument(
        "--fill-value",
        type=int,
        choices=range(MIN_SCORE, MAX_SCORE + 1),
        default=DEFAULTS.fill_value,
        help="the score that replaces zero ratings",
    )
    fill_group.add_argument(
        "--fill-seed", type=int, help="draw that score from this seed instead"
    )
    for dataset in ("ratings", "books", "users"):
        cmd.add_argument(
            f"--{dataset}", metavar="PATH", help=f"{dataset} files that lie elsewhere"
        )

    cmd = add_command(
        "check", _check, "check a folder of delimited files before loading it"
    )
    cmd.add_argument("input", help="a folder with a subfolder for each dataset")
    cmd.add_argument("output", help="a new folder for the report")
    cmd.add_argument(
        "--require",
        nargs="+",
        choices=LAYOUTS,
        default=(),
        help="fail if these have no files",
    )

    cmd = add_command(
        "serve", _serve, "answer the table of requests from stored similarities"
    )
    cmd.add_argument("input", help="the folder of tables")
    cmd.add_argument("output", help="a new folder for the answers")
    cmd.add_argument(
        "--store", required=True, help="the folder of stores; built on first use"
    )
    cmd.add_argument("--age-range", type=int, default=DEFAULTS.age_range)

    summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    cmd = add_command(
        "query",
        _query,
        "run one of the ready-made queries",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    cmd.add_argument("input", help="the folder of tables")
    cmd.add_argument("output", nargs="?", help="where to keep the result")

    cmd = add_command(
        "follow", _follow, "keep a result current while Parquet files arrive"
    )
    cmd.add_argument("job", choices=FEED_JOBS)
    cmd.add_argument("input", help="the folder in which the feed's files appear")
    cmd.add_argument("output", help="the job's folder; give the same one to resume")
    cmd.add_argument(
        "--tables", default=".", help="the folder of tables that the job starts from"
    )
    cmd.add_argument("--every", help='keep running at an interval such as "5 minutes"')
    cmd.add_argument("--max-batch-bytes", type=int, help="limit the input of one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = session_builder("shelfwise").getOrCreate()
    try:
        args.run(spark, args).show(PREVIEW_ROWS, truncate=60)
    except _USAGE_ERRORS as error:
        print(f"shelfwise: {error}", file=sys.stderr)
        return 1
    return 0
