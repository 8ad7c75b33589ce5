"""Test similarity and recommendation operators against hand-computed and brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shelfwise.errors import BadRequestError
from shelfwise.operators import baskets, catalog, ratings, readers, requests, similarity
from shelfwise.operators.pairs import (
    PAIR_SUMS,
    PairAggregator,
    find_active_readers,
    scale_entries,
    to_entries,
)
from shelfwise.operators.ratings import DEFAULT_ISBN, DEFAULTS, Settings
from shelfwise.operators.sweep import count_shared_readers, threshold_sweep
from shelfwise.plans.recommendation_sql import BOOK_RECOMMENDATIONS
from shelfwise.sources.storage import materialize
from tests.support import to_multiset, create_df

A, B, C = "0000000001", "0000000002", "000000003X"
RATINGS_BY_USER = {
    "1": [(A, 10), (B, 8), (C, 4)],
    "2": [(A, 6), (B, 9), (C, 3)],
    "3": [(A, 0), (B, 5)],
    "4": [(A, 4), (B, 10)],
    "5": [(A, 9), (C, 9)],
    "6": [(B, 7), (C, 7), (C, 5)],
    "7": [(A, 8)],
    "8": [(A, 5), (B, 5)],
}
AGES = {"1": "25", "2": "40", "3": "NULL", "4": "20", "5": None, "6": "41", "7": "0"}
BOOKS = [
    (A, "First", "Author A", 1999, "PubA", "s/1", "m/1", "l/1"),
    (A, None, "Aardvark", 1999, "PubA", "s/1", "m/1", "l/1"),
    (B, "Second; Revised", "Author B", 2001, "PubB", "s/2", "m/2", "l/2"),
]


@pytest.fixture
def rated(spark):
    rows = [
        (user_id, *rating)
        for user_id, user_ratings in RATINGS_BY_USER.items()
        for rating in user_ratings
    ]
    return create_df(spark, "book_ratings", rows)


@pytest.fixture
def users(spark):
    return create_df(
        spark, "book_users", [(user_id, None, age) for user_id, age in AGES.items()]
    )


@pytest.fixture
def books(spark):
    return create_df(spark, "books", BOOKS)


@pytest.mark.parametrize(
    "age_range, fill_value, cohort_rows, expected",
    [
        (1, 7, 4, [(A, B, 0.8321, 2)]),
        (2, 7, 8, [(A, B, 0.953, 3), (A, C, 1.0, 1), (B, C, 1.0, 1)]),
        (2, 2, 8, [(A, B, 0.9542, 2), (A, C, 1.0, 1), (B, C, 1.0, 1)]),
        (3, 7, 5, [(A, B, 1.0, 1), (B, C, 0.9864, 2)]),
        (-1, 7, 18, [(A, B, 0.9063, 5), (A, C, 0.9132, 2), (B, C, 0.9607, 3)]),
    ],
)
def test_similarities_match_hand_computed_values(
    rated, users, age_range, fill_value, cohort_rows, expected
):
    settings = Settings(fill_value=fill_value, age_range=age_range)
    assert ratings.filter_by_cohort(rated, users, age_range).count() == cohort_rows
    assert to_multiset(
        similarity.score_all_pairs(rated, users, settings)
    ) == to_multiset(expected)


def test_similarity_rounds_half_up(spark):
    scores = [(4, 10)] * 9 + [(4, 7), (4, 6), (4, 5)]
    scores += [pair[::-1] for pair in scores] + [(10, 10)] * 3 + [(7, 7)] * 2
    rows = [
        (str(i), *rating)
        for i, pair in enumerate(scores)
        for rating in zip((A, B), pair)
    ]
    actual = similarity.score_all_pairs(
        create_df(spark, "book_ratings", rows), None, Settings(age_range=0)
    )
    assert to_multiset(actual) == to_multiset([(A, B, 0.7888, 29)])


def test_catalog_lookup_returns_first_row_sorted_nulls_last(books):
    assert to_multiset(catalog.find(books, A)) == to_multiset(BOOKS[:1])
    assert catalog.find(books, C).collect() == []


def test_similarity_is_null_for_zero_norm(spark):
    schema = "isbn string, pairs_num long, sum_xx double, sum_yy double, sum_xy double"
    assert (
        similarity.cosine_similarity(
            create_df(spark, schema, [(A, 1, 0.0, 4.0, 0.0)])
        ).first()[1]
        is None
    )


@pytest.mark.parametrize("value", [0, 11, 7.5, None])
def test_rejects_invalid_fill_value(rated, value):
    with pytest.raises(ValueError, match="fill value"):
        ratings.fill_zeros_constant(rated, value)


def compute_reference_pair_sums(rows):
    sums = defaultdict(lambda: [0] * len(PAIR_SUMS))
    for (user_a, isbn_a, x), (user_b, isbn_b, y) in combinations(sorted(rows), 2):
        if user_a == user_b and isbn_a != isbn_b:
            for i, term in enumerate([1, x, y, x * x, y * y, x * y]):
                sums[isbn_a, isbn_b][i] += term
    return [(*pair, *values) for pair, values in sums.items()]


@pytest.mark.parametrize("min_pairs", [2, 3, 6, 10, 17])
def test_deferring_heavy_readers_preserves_pair_sums(spark, min_pairs):
    rng = random.Random(min_pairs)
    rows = [
        (f"reader {i}", f"book {rng.randrange(60)}", rng.randint(1, 10))
        for i, n_ratings in enumerate([120, 80, 60, *[35] * 12, *[6] * 40])
        for _ in range(n_ratings)
    ]
    expected = [
        pair for pair in compute_reference_pair_sums(rows) if pair[2] >= min_pairs
    ]
    entries = materialize(to_entries(create_df(spark, "book_ratings", rows)), "entries")
    assert len(expected) > 50
    assert to_multiset(PairAggregator(min_pairs).sums(entries)) == to_multiset(expected)


def test_reader_of_all_books_does_not_cause_quadratic_work(spark):
    bot_ratings = spark.range(30_000).selectExpr(
        "'bot' AS user_id", "string(id) AS isbn", "8"
    )
    light_ratings = [(f"fan {i}", isbn, 8) for i in range(9) for isbn in "12"]
    entries = materialize(
        to_entries(create_df(spark, "book_ratings", light_ratings).union(bot_ratings)),
        "test",
    )
    aggregator = PairAggregator(min_pairs=10)
    deferred = aggregator.hold_back(
        entries.join(find_active_readers(entries), "user_id")
    )
    assert aggregator.mark_held(entries, deferred).where("NOT held").count() == len(
        light_ratings
    )
    assert to_multiset(
        similarity.cosine_similarity(aggregator.sums(entries))
    ) == to_multiset([("1", "2", 1.0, 10)])


def create_skewed_entries(spark, n_heavy_readers, multiplicity):
    """Build entries for heavy readers of 1,500 books and two light readers of books 1 and 2."""
    heavy = [
        (f"heavy {i}", str(book), 8)
        for i in range(n_heavy_readers)
        for book in range(1500)
    ]
    light = [(f"fan {i}", isbn, 8) for i in range(2) for isbn in "12"]
    heavy, light = (
        to_entries(create_df(spark, "book_ratings", rows)) for rows in (heavy, light)
    )
    return materialize(scale_entries(heavy, multiplicity).union(light), "entries")


@pytest.mark.parametrize(
    "count, listings, pairs_num", [(2, 2, 10), (1, 3, 11), (8, 1, 10)]
)
def test_heavy_reader_pairs_below_min_pairs_are_pruned(
    spark, monkeypatch, count, listings, pairs_num
):
    pair_counts = []
    original_candidates = PairAggregator.candidates
    monkeypatch.setattr(
        PairAggregator,
        "candidates",
        lambda *args: pair_counts.append(args[1].count()) or original_candidates(*args),
    )
    sums = PairAggregator(min_pairs=10).sums(
        create_skewed_entries(spark, count, listings)
    )
    assert to_multiset(similarity.cosine_similarity(sums)) == to_multiset(
        [("1", "2", 1.0, pairs_num)]
    )
    assert pair_counts == [1]


@pytest.mark.parametrize("listings", [2, 3])
def test_threshold_sweep_counts_heavy_reader_pairs_without_enumerating_them(
    spark, listings
):
    entries = create_skewed_entries(spark, 1, listings)
    assert count_shared_readers(entries).count() == 2
    heavy_support = listings**2
    actual = threshold_sweep(
        entries, [0.99], [heavy_support, heavy_support + 2, heavy_support + 3]
    ).collect()
    assert [(row.n_links, row.n_books) for row in actual] == [
        (1_124_250, 1500),
        (1, 2),
        (0, 0),
    ]


def test_two_book_join_key_reduces_candidate_reader_pairs(spark):
    rng = random.Random(3)
    books_by_user = {
        str(i): rng.sample("abcdefghijklmnopqrstuvwxyz", 5) for i in range(900)
    }
    prefix_index = readers.build_prefix_index(
        create_likes_df(spark, books_by_user), 0.5, 5
    ).toPandas()
    users_per_pair, users_per_book = (
        prefix_index.groupby(key).user_id.nunique()
        for key in (["isbn", "second"], "isbn")
    )
    assert (users_per_pair**2).sum() < 0.6 * (users_per_book**2).sum()


def generate_ratings_by_user(seed):
    rng = random.Random(seed)
    books_by_user = {}
    for i in range(90):
        series_books = {
            f"series {part}" for part in range(6) if i % 2 and rng.random() < 0.9
        }
        other_books = {
            f"book {int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 12))
        }
        books_by_user[str(i)] = series_books | other_books
    books_by_user["avid"] = {f"book {i}" for i in range(300)}
    books_by_user["avid twin"] = {f"book {i}" for i in range(100, 400)}
    return books_by_user


def create_likes_df(spark, books_by_user):
    rows = [
        (user_id, isbn)
        for user_id, user_books in books_by_user.items()
        for isbn in user_books
    ]
    return create_df(spark, "user_id string, isbn string", rows)


@pytest.mark.parametrize("min_overlap", [0.3, 0.5, 1.0])
def test_similar_readers_match_brute_force(spark, min_overlap):
    books_by_user = generate_ratings_by_user(1)
    expected = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in combinations(sorted(books_by_user.items()), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= min_overlap
    ]
    assert to_multiset(
        readers.find_similar_readers(create_likes_df(spark, books_by_user), min_overlap)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "min_readers, min_share, support", [(8, 0.0001, 8), (2, 0.25, 23)]
)
def test_finds_frequent_itemsets_of_all_sizes(spark, min_readers, min_share, support):
    books_by_user = generate_ratings_by_user(2)
    isbns = sorted(set().union(*books_by_user.values()))
    expected, candidates = [], [()]
    while candidates:
        itemset = candidates.pop()
        n_readers = sum(
            user_books.issuperset(itemset) for user_books in books_by_user.values()
        )
        if n_readers >= support:
            expected += [("|".join(itemset), len(itemset), n_readers)] * (
                len(itemset) > 1
            )
            candidates += [
                (*itemset, isbn) for isbn in isbns if isbn > max(itemset, default="")
            ]
    assert max(size for _, size, _ in expected) >= 5
    actual = baskets.mine_frequent_itemsets(
        create_likes_df(spark, books_by_user), min_readers, min_share
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "args, expected",
    [
        ([], (DEFAULT_ISBN, DEFAULTS)),
        ([A, None, "+3"], (A, Settings(min_pairs=3))),
        ([None, "9e-1", "5", "-1", "x"], (DEFAULT_ISBN, Settings(7, 4, -1, 0.9, 5))),
        ([A, "high"], "min_similarity is not a number"),
        ([A, "NaN"], "min_similarity is not a number"),
        ([A, "1", "7.5"], "min_pairs is not an integer"),
        ([A, "1", "7", ""], "age_range is not an integer"),
    ],
)
def test_single_and_batch_request_parsing_agree(spark, args, expected):
    row = requests.parse_requests(
        create_df(spark, "book_requests", [(1, args)])
    ).first()
    if isinstance(expected, str):
        assert row.reason == expected
        with pytest.raises(BadRequestError, match=expected):
            requests.parse_arguments(args)
    else:
        settings = Settings(7, 4, row.age_range, row.min_similarity, row.min_pairs)
        assert (row.seed_isbn, settings) == requests.parse_arguments(args) == expected
