"""Test the row-level functions."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from shelfwise.functions import delimited, hashing, isbn, numbers, ratings, sales
from tests.support import create_df


def evaluate(spark, column_fn, inputs, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in inputs])
    return dict(input_df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize(
    "type_name, expected",
    [
        (
            "int",
            {
                "+7": 7,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.0": None,
            },
        ),
        (
            "bigint",
            {"2147483648": 2**31, "9" * 19: None, " 1": None, "1\n": None, "٣": None},
        ),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0, "1e3": None, "NaN": None, ".5": None, "1d": None},
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, type_name, expected):
    assert (
        evaluate(spark, lambda text: numbers.parse_number(text, type_name), expected)
        == expected
    )


def test_ratios_round_half_away_from_zero(spark):
    expected = {0.125: 0.13, -0.125: -0.13, 0.1249: 0.12, -0.001: 0.0, None: None}
    rounded = evaluate(
        spark, lambda ratio: numbers.round_ratio(ratio, 2), expected, "double"
    )
    assert rounded == expected
    assert math.copysign(1, rounded[-0.001]) == 1


@pytest.mark.parametrize("places", [4, 6])
def test_round_ratio_matches_spark_round_on_ties(spark, places):
    ties_df = spark.range(-(10**places), 10**places).select(
        (col("id") + 0.5) / 10**places
    )
    ratio = col("ratio")
    is_mismatch = numbers.round_ratio(ratio, places) != F.round(ratio, places)
    assert ties_df.toDF("ratio").filter(is_mismatch).count() == 0


def test_sum_sales_uses_decimal_rounding(spark):
    sales_df = create_df(spark, "figure double", [(0.7,), (0.1,), (0.205,), (None,)])
    assert sales_df.agg(sales.sum_sales("figure")).first()[0] == 1.01


def test_age_ranges_include_upper_bound_and_unknown_age(spark):
    expected = {
        "1": [1],
        "20": [1],
        "20.5": [1],
        " 21 ": [2],
        "+40.9": [2],
        "41": [3],
        "200": [3],
        "NULL": [1, 2, 3],
        **dict.fromkeys(["0", "0.5", "-3", "201", "30s", "3e1", "null", "", None], []),
    }

    def get_matching_ranges(age):
        matches = [
            when(ratings.in_age_range(age, range_id), range_id)
            for range_id in (1, 2, 3)
        ]
        return array_compact(array(*matches))

    assert evaluate(spark, get_matching_ranges, expected) == expected


def test_isbns_are_repaired_only_when_safe(spark):
    expected = {
        "0-512-10750-x ": "051210750X",
        "704135266": "0704135266",
        "7X": "000000007X",
        **dict.fromkeys(["7", "X1", "01234567890", "NONE830", ""]),
    }
    assert evaluate(spark, isbn.repair, expected) == expected


def test_split_fields_handles_quoted_empty_and_long_fields(spark):
    long_title = 'ab;\\"' * 50_000
    expected = {
        "a; b ;;": ["a", " b ", "", ""],
        '"a;b";"";"say \\"hi\\""': ["a;b", "", 'say "hi"'],
        '5" disk;"c:\\d";\\': ['5" disk', "c:\\d", "\\"],
        f'"{long_title}";end': [long_title.replace("\\", ""), "end"],
    }
    assert (
        evaluate(spark, lambda line: delimited.split_fields(line, ";"), expected)
        == expected
    )


@pytest.mark.parametrize(
    "share, seed, limit", [(0.8, 42, "cccccccd"), (0.25, 7, "40000000")]
)
def test_training_split_uses_hash_of_seed_and_key(spark, share, seed, limit):
    split_df = spark.range(-5, 500).select(
        "id", hashing.in_training_split("id", share=share, seed=seed)
    )
    for key, is_train in split_df.collect():
        assert is_train == (hashlib.md5(f"{seed}|{key}".encode()).hexdigest() < limit)


@pytest.mark.parametrize("share", [0, 1, 1.5])
def test_training_split_rejects_out_of_range_share(share):
    with pytest.raises(ValueError, match="training share"):
        hashing.in_training_split("id", share=share)


def test_hashed_scores_are_uniform_within_one_book(spark):
    size = 20_000
    keys_df = spark.range(size).selectExpr(
        "string(id) AS user_id", "'0704135266' AS isbn"
    )
    scores_df = keys_df.select(ratings.hashed_score("user_id", "isbn", seed=42))
    counts = Counter(score for (score,) in scores_df.collect())
    assert sorted(counts) == list(range(1, 11))
    assert all(
        abs(count - size / 10) <= 2 * math.sqrt(size) for count in counts.values()
    )


def test_random_score_is_deterministic_and_covers_rating_scale():
    scores = [ratings.random_score(seed) for seed in range(200)]
    assert scores == [ratings.random_score(seed) for seed in range(200)]
    assert set(scores) == set(range(1, 11))
