"""End-to-end tests for the jobs and the CLI, using files on disk."""

import shutil

import pytest

from shelfwise import cli
from shelfwise.errors import BadRequestError, MissingDatasetError
from shelfwise.jobs.book_recommendation import book_recommendation_job
from shelfwise.jobs.recommendation_serving import serve_from_store
from shelfwise.jobs.sales_analysis import sales_analysis_job
from shelfwise.jobs.sales_prediction import sales_prediction_job
from shelfwise.operators.catalog import DETAIL_COLUMNS
from shelfwise.plans import feeds_sql, loading, recommendation_sql, sales_sql
from shelfwise.sources.storage import Folder
from tests.support import (
    assert_matches_sql,
    create_df,
    read_report_lines,
    read_parquet_rows,
)

SALES_HEADER = (
    "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales"
)
BOOK_FILES = {
    "ratings": [
        "UserID;ISBN;BookRating",
        "1;01;10",
        "1;02;8",
        "1;03;4",
        "2;01;0",
        "2;02;9",
    ],
    "users": ['"UserID";"Location";"Age"', '"1";"a; b";"25"', '"2";"c";NULL'],
    "books": [
        "ISBN;BookTitle;BookAuthor;YearOfPublication;Publisher;ImageURLS;ImageURLM;ImageURLL",
        "01;First;Author A;1999;PubA;s;m;l",
        '02;"Second; Revised";Author B;2001;PubB;s;m;l',
    ],
}


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_sales_command_writes_reports_and_models(spark, tmp_path):
    listings = [
        f'{rank},"Game, Part {rank}",P{rank % 2},200{rank % 3},G{rank % 4},Pub,{rank},1,0,0,99'
        for rank in range(1, 61)
    ]
    sales_path = write_lines(
        tmp_path / "chart.csv", [f"{SALES_HEADER},Global_Sales", *listings]
    )
    output_dir = tmp_path / "output"
    assert cli.main(["sales", sales_path, str(output_dir)]) == 0
    assert read_report_lines(output_dir / "summary") == [
        "Sales peaked in 2000, at 650.00 million units worldwide.",
        'That year\'s best seller was "Game, Part 60" on P0, from Pub.',
        "The chart has 4 combinations of genre and platform.",
    ]
    genre_platforms = read_parquet_rows(output_dir / "genre_platforms")
    assert [row["genre"] for row in genre_platforms] == ["G0", "G1", "G2", "G3"]
    assert [row["platform"] for row in read_parquet_rows(output_dir / "platforms")] == [
        "P0",
        "P1",
    ]
    metrics = read_parquet_rows(output_dir / "model_errors")
    assert {row["model_name"] for row in metrics} == {"forest", "boosted"}
    assert (
        len(read_parquet_rows(output_dir / "predictions"))
        == metrics[0]["scored_rows"]
        > 0
    )


def test_sales_job_produces_reports_without_a_model(spark, tmp_path, caplog):
    write_lines(
        tmp_path / "sales" / "one.csv", [SALES_HEADER, "1,Alpha,P,2006,,Pub,1,2,0,0"]
    )
    overview_df = sales_analysis_job(spark, str(tmp_path)).select("section", "units")
    expected = {"best_year": 3, "genre": 2, "genre_platform": 2, "platform": 2}
    assert dict(overview_df.collect()) == expected
    assert "no row can be scored" in caplog.text


def test_recommend_command_writes_a_heading_and_ranked_lines(spark, tmp_path):
    options = [
        f"--{dataset}={write_lines(tmp_path / f'{dataset}.csv', lines)}"
        for dataset, lines in BOOK_FILES.items()
    ]
    output_dir = tmp_path / "output"
    assert (
        cli.main(
            ["recommend", str(tmp_path), str(output_dir), "01", "0.9", "1", *options]
        )
        == 0
    )
    assert read_report_lines(output_dir / "report") == [
        'Books like "First" by Author A (ISBN 01):',
        "1. Unknown title (ISBN 03): similarity 1.0000, pairs of ratings 1",
        '2. "Second; Revised" by Author B (ISBN 02), PubB, 2001:'
        " similarity 0.9729, pairs of ratings 2",
    ]


def test_book_missing_from_catalog_is_logged_and_gets_recommendations(
    spark, tmp_path, caplog
):
    for dataset, lines in BOOK_FILES.items():
        write_lines(tmp_path / dataset / "part.csv", lines)
    recommendations_df = book_recommendation_job(spark, str(tmp_path), "03", 0.9, 1, 0)
    assert [row.isbn for row in recommendations_df.collect()] == ["01", "02"]
    assert "book 03 is not in the catalog" in caplog.text


def test_missing_dataset_error_names_the_dataset(spark, tmp_path):
    write_lines(tmp_path / "loose.csv", BOOK_FILES["ratings"])
    with pytest.raises(MissingDatasetError, match="no files of ratings, books, users"):
        book_recommendation_job(spark, str(tmp_path))
    for dataset in ("ratings", "books"):
        write_lines(tmp_path / dataset / "part.csv", BOOK_FILES[dataset])
    with pytest.raises(MissingDatasetError, match="no files of users"):
        book_recommendation_job(spark, str(tmp_path))
    (tmp_path / "sales").mkdir()
    with pytest.raises(MissingDatasetError, match="no files of sales"):
        sales_analysis_job(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job, last",
    [
        (book_recommendation_job, "report"),
        (sales_analysis_job, "summary"),
        (sales_prediction_job, "predictions"),
    ],
)
def test_interrupted_job_completes_on_rerun(
    spark, awkward_dir, folder, monkeypatch, job, last
):
    original_rename = Folder.rename_to

    def fail_on_last_rename(staging_dir, target_dir):
        if target_dir.path.endswith(f"/{last}"):
            raise InterruptedError
        original_rename(staging_dir, target_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename_to", fail_on_last_rename)
        job(spark, awkward_dir, output_dir=folder.path)
    assert not (folder / last).exists()
    assert not job(spark, awkward_dir, output_dir=folder.path).isEmpty()
    assert (folder / last / "_SUCCESS").exists()
    with pytest.raises(FileExistsError, match="other input or settings"):
        folder.claim("another run")


def test_input_files_are_validated_before_loading(spark, tmp_path, capsys):
    input_dir = tmp_path / "files"
    for dataset in ("ratings", "books"):
        write_lines(input_dir / dataset / "part.csv", BOOK_FILES[dataset])
    # These invalid files are synthetic test data.
    write_lines(
        input_dir / "ratings" / "more.csv", ["isbn;bookrating;userid", "04;ten;3"]
    )
    (input_dir / "books" / "empty.csv").touch()

    assert (
        cli.main(
            ["check", str(input_dir), str(tmp_path), "--require", "users", "ratings"]
        )
        == 1
    )
    assert "has no files of users\n" in capsys.readouterr().err
    rows = [tuple(row.values()) for row in read_parquet_rows(tmp_path / "report")]
    assert len(rows) == 24
    assert ("ratings", "ISBN", 2, 0, 6, 0, "int", 6, "ok") in rows
    assert ("ratings", "BookRating", 2, 0, 6, 1, "string", 0, "wrong_type") in rows
    assert ("books", "BookTitle", 2, 1, 2, 0, "string", 0, "missing_column") in rows
    assert ("users", "UserID", 0, 0, 0, 0, "string", 0, "no_files") in rows

    report_df = loading.file_load_report(spark, str(input_dir)).select(
        "rejected_lines", "loaded_lines"
    )
    assert sorted(report_df.collect()) == [(0, 2), (0, 5), (1, 0)]
    assert loading.infer_file_schemas(spark, str(input_dir)).count() == 3 + 3 + 8


def test_requests_are_served_from_the_store_without_ratings(
    spark, awkward_dir, tmp_path
):
    store = Folder(spark, str(tmp_path / "stores"))
    no_ratings_dir = tmp_path / "later"
    requests_df = create_df(spark, "book_requests", [(1, [])])
    books_df = spark.read.parquet(f"{awkward_dir}/books.parquet")
    with pytest.raises(FileNotFoundError, match="no store of similarities"):
        serve_from_store(store, requests_df, books_df)
    shutil.copytree(
        awkward_dir,
        no_ratings_dir,
        ignore=shutil.ignore_patterns("*ratings*", "*users*"),
    )
    for input_dir, output_name in ((awkward_dir, "first"), (no_ratings_dir, "second")):
        assert (
            cli.main(
                [
                    "serve",
                    str(input_dir),
                    str(tmp_path / output_name),
                    "--store",
                    store.path,
                ]
            )
            == 0
        )
    served_df = serve_from_store(store / "age_range_2", requests_df, books_df)
    served_df = served_df.select(
        "isbn", "place", *DETAIL_COLUMNS, "similarity", "pairs_num"
    )
    assert_matches_sql(served_df, awkward_dir, recommendation_sql.BOOK_RECOMMENDATIONS)


def test_invalid_arguments_fail_fast(spark, tmp_path, capsys):
    with pytest.raises(BadRequestError, match="min_pairs is not an integer"):
        book_recommendation_job(spark, "nowhere", "01", 0.9, 2.5)
    assert (
        cli.main(["recommend", "nowhere", str(tmp_path / "output"), "01", "high"]) == 1
    )
    assert "min_similarity is not a number: 'high'" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_query_command_writes_the_result(spark, awkward_dir, folder):
    assert cli.main(["query", "sales_by_year", awkward_dir, folder.path]) == 0
    assert_matches_sql(folder.read(), awkward_dir, sales_sql.SALES_BY_YEAR)


def test_follow_command_processes_all_available_files(
    spark, awkward_dir, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/game_sales_feed.parquet", input_dir)
    command = [
        "follow",
        "listing-merge",
        str(input_dir),
        folder.path,
        "--tables",
        awkward_dir,
    ]
    assert cli.main(command) == 0
    (published_path,) = folder.glob("published/*")
    assert_matches_sql(
        spark.read.parquet(published_path), awkward_dir, feeds_sql.MERGE_SALES_FEED
    )
