"""Tests for the sales reports, using a dataset small enough to verify by hand."""

import pytest

from shelfwise.operators import market, sales, wording
from shelfwise.plans import sales as queries
from shelfwise.plans.sales_sql import TOP_TITLE_OF_BEST_YEAR
from tests.support import assert_matches_sql, to_multiset, create_df, read_parquet_rows

SALES_ROWS = [
    (8, "Theta", "P4", "2006", "Misc", "PubC", None, None, None, None),
    (7, "Eta", "P3", "2008", "Racing", "PubB", None, 0.0, 0.3, 0.1),
    (6, "Zeta", None, "2006", "Strategy", "PubC", 0.2, 0.0, 0.0, 0.0),
    (5, "Epsilon", "P3", "2006", "Strategy", "PubC", 0.1, 0.1, 0.1, 0.7),
    (4, "Delta", "P2", "N/A", "Sports", "N/A", 0.1, 1.5, 0.0, 0.2),
    (3, "Gamma", "P1", "2008", "Puzzle", "PubA", 0.5, 0.25, 4.0, 0.25),
    (2, "Beta, Part II", "P2", "2008", "Racing", "PubB", 2.0, 2.0, 1.0, 0.25),
    (1, "Alpha", "P1", "2006", "Sports", "PubA", 4.0, 3.0, 1.0, 0.5),
]


@pytest.fixture
def chart(spark):
    return create_df(spark, "game_sales", SALES_ROWS)


def make_listing(rank, year, total_sales):
    return (rank, f"Title {rank}", "P", year, "G", "Pub", total_sales, 0.0, 0.0, 0.0)


def test_global_sales_is_null_when_any_region_is_null(chart):
    totals = sales.with_global_sales(chart).orderBy("sales_rank").collect()
    assert [row.global_sales for row in totals] == [
        8.5,
        5.25,
        5.0,
        1.8,
        1.0,
        0.2,
        None,
        None,
    ]


def test_year_totals_skip_incomplete_listings(chart):
    yearly_sales_df = sales.sum_sales_by(chart, "release_year")
    assert dict(yearly_sales_df.collect()) == {"2008": 10.25, "2006": 9.7, "N/A": 1.8}


def test_top_title_does_not_depend_on_row_order(chart):
    assert to_multiset(sales.best_year_top_title(chart)) == to_multiset(
        [("2008", 10.25, "Beta, Part II", "P2", "PubB", 5.25)]
    )


@pytest.mark.parametrize(
    "listings, expected",
    [
        ([], []),
        ([(1, None, 2.0), (2, "2000", 1.0)], []),
        ([(1, None, 1.0), (2, "2001", 1.0), (3, "2000", 1.0)], [("2000", "Title 3")]),
        (
            [(9, "2000", 1.0), (4, "2000", 1.0), (1, "2000", None)],
            [("2000", "Title 4")],
        ),
        ([(2, "2000", None), (1, "2001", None)], [("2000", "Title 2")]),
    ],
    ids=["empty", "null year wins", "tied years", "tied titles", "no figures"],
)
def test_best_year_with_ties_and_nulls(spark, listings, expected):
    sales_df = create_df(
        spark, "game_sales", [make_listing(*values) for values in listings]
    )
    assert to_multiset(
        sales.best_year_top_title(sales_df).select("release_year", "game_name")
    ) == to_multiset(expected)


def test_best_region_is_the_first_on_ties_and_the_last_when_all_are_null(chart):
    genres_df = sales.find_best_regions(chart, "genre").select(
        "genre", "best_sales", "best_region"
    )
    assert to_multiset(genres_df) == to_multiset(
        [
            ("Misc", None, "Other"),
            ("Puzzle", 4.0, "JP"),
            ("Racing", 2.0, "Na"),
            ("Sports", 4.5, "EU"),
            ("Strategy", 0.7, "Other"),
        ]
    )


def test_top_genres_per_platform_keep_ties_and_drop_nulls(chart):
    genre_platforms_df = sales.find_best_regions(chart, "genre", "platform")
    assert sales.count_groups(genre_platforms_df).first().n_groups == 8
    assert to_multiset(
        sales.find_top_genres_per_platform(genre_platforms_df)
    ) == to_multiset(
        [
            ("P1", "Puzzle", 4.0, "JP"),
            ("P1", "Sports", 4.0, "Na"),
            ("P2", "Racing", 2.0, "Na"),
            ("P3", "Strategy", 0.7, "Other"),
        ]
    )


def test_top_platform_of_a_title_can_be_null(chart):
    zeta = market.get_top_titles(chart).filter("game_name = 'Zeta'").first()
    assert (zeta.place, zeta.n_platforms, zeta.top_platform) == (3, 0, None)


def test_summary_includes_the_best_year_and_title(spark, awkward_dir):
    result_df = queries.best_year_top_title(spark, awkward_dir)
    assert_matches_sql(result_df.drop("summary"), awkward_dir, TOP_TITLE_OF_BEST_YEAR)
    row = result_df.first()
    values = [
        row.release_year,
        f"{row.year_sales:.2f}",
        row.game_name,
        row.platform,
        row.publisher,
    ]
    assert all(value in row.summary for value in values if value is not None)


def test_summary_omits_null_fields(spark):
    sales_df = create_df(spark, "game_sales", [(1, None, None, "1999", *[None] * 6)])
    summary = wording.with_summary(sales.best_year_top_title(sales_df)).first().summary
    assert (
        summary == "Sales peaked in 1999. That year's best seller was an unnamed title."
    )


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.genre_platform_best_region, "genre"),
        (queries.platform_best_genre, "platform"),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, query, column):
    labels = [row[column] for row in query(spark, awkward_dir).collect()]
    assert labels == sorted(labels, key=lambda label: (label is not None, label or ""))


def test_chart_is_written_in_recomputed_rank_order(spark, awkward_dir, tmp_path):
    queries.sales_chart_order(spark, awkward_dir, str(tmp_path))
    assert [
        row["chart_place"] for row in read_parquet_rows(tmp_path / "chart")
    ] == list(range(1, 401))
