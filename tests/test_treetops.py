"""Test that depth tuning fits one forest per fold and truncates it to evaluate shallower depths."""

import random
from functools import partial

import pytest

from shelfwise.ml import features, regression
from tests.support import create_df


def test_single_fit_per_fold_matches_rmse_of_per_depth_fits(spark, monkeypatch):
    rng = random.Random(8)
    listings = [
        (
            rank,
            None,
            *rng.choices("ABCDE", k=4),
            rng.randrange(500) / 100,
            0.0,
            0.0,
            0.0,
        )
        for rank in range(400)
    ]
    sales = create_df(spark, "game_sales", listings)
    complete_listings = features.filter_complete_listings(sales)
    original_forest = regression.forest
    fitted_depths = []
    learners = {
        str(depth): partial(original_forest, max_depth=depth) for depth in (3, 5, 8)
    }
    splits = (complete_listings.filter(f"sales_rank % 2 = {fold}") for fold in (1, 0))
    metrics = regression.fit_and_evaluate(*splits, learners).errors
    expected = dict(metrics.selectExpr("int(model_name)", "rmse").collect())

    def forest_spy(train_df, max_depth):
        fitted_depths.append(max_depth)
        return original_forest(train_df, max_depth)

    monkeypatch.setattr(regression, "forest", forest_spy)
    tuning_results = regression.tune_forest_depth(sales, folds=2).filter("fold = 0")
    assert dict(tuning_results.select("max_depth", "rmse").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    assert fitted_depths == [8, 8]
