"""Tests for categorical encoding and the sales models, using synthetic data with a known signal."""

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfwise.errors import NothingToScoreError
from shelfwise.functions.sales import ATTRIBUTES
from shelfwise.jobs.sales_prediction import sales_prediction_job
from shelfwise.ml import features, regression
from shelfwise.ml.features import LabelEncoding
from shelfwise.ml.regression import SalesModels
from shelfwise.plans import prediction
from shelfwise.sources.storage import materialize
from shelfwise.sources.tables import read_table
from tests.support import to_multiset, create_df, read_parquet_rows, write_tables


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic sales that depend only on genre (strongly) and platform (weakly)."""
    rng = random.Random(5)
    listings = []
    for rank in range(1500):
        platform = rng.choice("PQRS")
        genre = rng.choice(["Hit", "Hit", "Mid", "Low", None])
        total_sales = (
            {"Hit": 3, "Mid": 1}.get(genre, 0) + 0.6 * (platform == "P") + rng.random()
        )
        publisher = rng.choice([*"ABC" * 30, f"Rare {rank}"])
        categories = platform, rng.choice(["2001", "2002", "N/A"]), genre, publisher
        regional_sales = round(total_sales, 2), 0.0, 0.0, 0.0 if rank % 50 else None
        listings.append((rank, None, *categories, *regional_sales))
    return write_tables(tmp_path_factory.mktemp("planted"), game_sales=listings)


@pytest.fixture
def sides(spark, planted_dir):
    return features.split(read_table(spark, planted_dir, "game_sales"))


def test_feature_vectors_match_spark_ml_pipeline(spark, awkward_dir):
    # The Spark ML stages reject empty labels and sort by UTF-16 code unit instead of code point.
    sales_df = read_table(spark, awkward_dir, "game_sales").replace(
        {"": "empty", "～": "wide"}
    )
    train_df, test_df = features.split(sales_df)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in ATTRIBUTES] for suffix in ("index", "part")
    )
    stages = [
        StringIndexer(
            inputCols=list(ATTRIBUTES), outputCols=index_cols, handleInvalid="skip"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(test_df)
        .select("sales_rank", "features")
    )
    encoding = LabelEncoding.fit(train_df)
    scorable_df = encoding.index(test_df).where(features.is_scorable())
    encoded_rows = encoding.with_positions(
        encoding.with_features(scorable_df)
    ).collect()
    assert {row.sales_rank: row.features for row in encoded_rows} == dict(
        expected_df.collect()
    )
    for row in encoded_rows:
        positions = [row[name] for name in features.POSITION_COLUMNS.values()]
        assert row.vector_size == row.features.size
        assert [pos for pos in positions if pos is not None] == list(
            row.features.indices
        )


def test_job_selects_the_model_with_the_lowest_rmse(spark, planted_dir, tmp_path):
    predictions_df = sales_prediction_job(spark, planted_dir, str(tmp_path))
    metrics = {
        row["model_name"]: row for row in read_parquet_rows(tmp_path / "model_errors")
    }
    for name, row in metrics.items():
        evaluator = RegressionEvaluator(
            labelCol="global_sales", predictionCol=f"{name}_prediction"
        )
        assert row["rmse"] == pytest.approx(evaluator.evaluate(predictions_df))
        assert row["rmse"] < 0.5 * row["baseline_rmse"]
    best_model = min(metrics, key=lambda name: metrics[name]["rmse"])
    assert {name: row["is_best"] for name, row in metrics.items()} == {
        name: name == best_model for name in ("forest", "boosted")
    }
    for row in read_parquet_rows(tmp_path / "predictions"):
        assert (row["best_model"], row["prediction"]) == (
            best_model,
            row[f"{best_model}_prediction"],
        )


def test_model_comparison_reports_row_counts_and_baseline_rmse(
    spark, planted_dir, sides
):
    train_pdf, test_pdf = (df.toPandas() for df in sides)
    scored_pdf = test_pdf[test_pdf.publisher.isin(train_pdf.publisher)]
    baseline_rmse = np.sqrt(
        np.mean((scored_pdf.global_sales - train_pdf.global_sales.mean()) ** 2)
    )
    assert len(scored_pdf) < len(test_pdf)
    for row in prediction.sales_model_comparison(spark, planted_dir).collect():
        assert (row.train_rows, row.scored_rows) == (len(train_pdf), len(scored_pdf))
        assert row.unseen_rows == len(test_pdf) - len(scored_pdf)
        assert row.baseline_rmse == pytest.approx(baseline_rmse)


def test_first_model_is_selected_on_a_tie(sides):
    fit_stumps = partial(regression.forest, max_depth=1)
    assert (
        regression.fit_and_evaluate(*sides, {"z": fit_stumps, "a": fit_stumps}).winner()
        == "z"
    )


def test_forest_is_deterministic_and_has_no_test_set_leakage(spark, planted_dir, sides):
    train_df, test_df = sides
    predictions_df = prediction.sales_forest_predictions(spark, planted_dir)
    min_sales, max_sales = train_df.agg(
        F.min("global_sales"), F.max("global_sales")
    ).first()
    assert all(
        min_sales <= row.prediction <= max_sales for row in predictions_df.collect()
    )
    models = SalesModels.fit(train_df.repartition(7), {"forest": regression.forest})
    refit_predictions_df = models.predict(test_df.withColumn("global_sales", lit(99.0)))
    assert to_multiset(
        refit_predictions_df.select("sales_rank", "forest_prediction")
    ) == to_multiset(predictions_df.drop("global_sales"))


def test_aggregating_training_rows_does_not_change_boosted_predictions(
    spark, planted_dir, sides
):
    train_df, test_df = sides
    encoding = LabelEncoding.fit(train_df)
    unaggregated_df = encoding.with_features(encoding.index(train_df)).withColumn(
        "weight", lit(1.0)
    )
    expected_df = SalesModels(
        encoding, {"plain": regression.boosted(unaggregated_df)}
    ).predict(test_df)
    actual_df = prediction.sales_boosted_predictions(spark, planted_dir)
    assert dict(
        actual_df.select("sales_rank", "prediction").collect()
    ) == pytest.approx(
        dict(expected_df.select("sales_rank", "plain_prediction").collect())
    )


@pytest.mark.parametrize(
    "limit", [regression.NORMAL_EQUATIONS_LIMIT, 0], ids=["normal", "l-bfgs"]
)
def test_ridge_matches_the_closed_form_solution(
    spark, planted_dir, sides, monkeypatch, limit
):
    monkeypatch.setattr(regression, "NORMAL_EQUATIONS_LIMIT", limit)
    train_pdf, test_pdf = (df.toPandas().set_index("sales_rank") for df in sides)
    x_train = pd.get_dummies(train_pdf[list(ATTRIBUTES)], dtype=float)
    x_centred = x_train - x_train.mean()
    mean_sales = train_pdf.global_sales.mean()
    gram = x_centred.T @ x_centred + 0.001 * len(train_pdf) * np.eye(x_train.shape[1])
    weights = np.linalg.solve(gram, x_centred.T @ (train_pdf.global_sales - mean_sales))
    x_test = test_pdf[test_pdf.publisher.isin(train_pdf.publisher)][list(ATTRIBUTES)]
    x_test = pd.get_dummies(x_test, dtype=float).reindex(
        columns=x_train.columns, fill_value=0
    )
    expected = mean_sales + (x_test - x_train.mean()) @ weights
    predictions_df = prediction.sales_ridge_predictions(spark, planted_dir).drop(
        "global_sales"
    )
    assert dict(predictions_df.collect()) == pytest.approx(expected.to_dict(), abs=1e-4)


def test_tuning_selects_the_depth_with_the_lowest_mean_rmse(spark, planted_dir):
    cv_pdf = prediction.sales_forest_tuning(spark, planted_dir).toPandas()
    valid_pdf = features.filter_complete_listings(
        read_table(spark, planted_dir, "game_sales")
    ).toPandas()
    assert sorted(zip(cv_pdf.max_depth, cv_pdf.fold)) == [
        (d, f) for d in (3, 5, 8) for f in range(3)
    ]
    best_depth = cv_pdf.groupby("max_depth").rmse.mean().idxmin()
    assert (cv_pdf.is_best == (cv_pdf.max_depth == best_depth)).all()
    for row in cv_pdf.itertuples():
        in_fold = valid_pdf.sales_rank % 3 == row.fold
        assert row.train_rows == (~in_fold).sum()
        assert (
            row.scored_rows
            == valid_pdf[in_fold].publisher.isin(valid_pdf[~in_fold].publisher).sum()
        )
        assert row.rmse < row.baseline_rmse


def test_feature_importance_identifies_the_informative_attributes(
    spark, planted_dir, sides
):
    importance_df = prediction.sales_feature_importance(spark, planted_dir)
    by_attribute = {row.attribute: row for row in importance_df.collect()}
    train_pdf = sides[0].toPandas()
    assert all(
        by_attribute[name].n_labels == train_pdf[name].nunique() for name in ATTRIBUTES
    )
    assert sum(row.importance for row in by_attribute.values()) == pytest.approx(1)
    assert by_attribute["genre"].importance > 0.8
    assert by_attribute["platform"].importance > by_attribute["release_year"].importance


def test_feature_importances_approximate_the_mean_of_spark_ml_forests(
    spark, planted_dir, sides
):
    encoding = LabelEncoding.fit(sides[0])
    train_df = materialize(encoding.with_features(encoding.index(sides[0])), "rows")
    make_forest = partial(RandomForestRegressor, labelCol="global_sales")
    mean_importances = np.mean(
        [make_forest(seed=seed).fit(train_df).featureImportances for seed in range(4)],
        axis=0,
    )
    expected = {
        name: mean_importances[list(indices)].sum()
        for name, indices in encoding.blocks().items()
    }
    actual_df = prediction.sales_feature_importance(spark, planted_dir).drop("n_labels")
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=0.15)


def test_only_boosting_and_ridge_train_on_aggregated_rows(sides):
    def check_weights_and_fit_forest(train_df):
        assert to_multiset(train_df.select("weight")) == {(1,): sides[0].count()}
        return regression.forest(train_df, max_depth=1)

    SalesModels.fit(sides[0], {"forest": check_weights_and_fit_forest})
    assert not regression._supports_aggregated_rows(
        partial(regression.forest, max_depth=3)
    )


def test_dropped_listings_are_counted_by_reason(spark, planted_dir, sides, tmp_path):
    encoded_df = prediction.sales_feature_vectors(spark, planted_dir, str(tmp_path))
    sales_pdf = read_table(spark, planted_dir, "game_sales").toPandas()
    train_pdf, test_pdf = (df.toPandas() for df in sides)
    (drop_counts,) = read_parquet_rows(tmp_path / "dropped")
    assert drop_counts == {
        "null_label_rows": sales_pdf.genre.isna().sum(),
        "null_sales_rows": (
            sales_pdf.genre.notna() & sales_pdf.other_sales.isna()
        ).sum(),
        "unseen_label_rows": (~test_pdf.publisher.isin(train_pdf.publisher)).sum(),
    }
    assert min(drop_counts.values()) > 0 and encoded_df.count() + sum(
        drop_counts.values()
    ) == len(sales_pdf)


@pytest.mark.parametrize("genres", [["G"], ["G", "H"]])
def test_models_handle_constant_features(spark, genres):
    rows = [
        (rank, None, "P", "2000", genres[rank % len(genres)], "Pub", 2.0, 0.0, 0.0, 0.0)
        for rank in range(40)
    ]
    trainers = {"forest": regression.forest, "ridge": regression.ridge}
    evaluation = regression.fit_and_evaluate(
        *features.split(create_df(spark, "game_sales", rows)), trainers
    )
    assert [row.rmse for row in evaluation.errors.collect()] == pytest.approx(
        [0, 0], abs=1e-9
    )


@pytest.mark.parametrize("size", [0, 30])
def test_raises_insufficient_data_when_no_row_can_be_scored(spark, size):
    rows = [
        (rank, None, "P", "2000", "G", f"Pub {rank}", *[0.5] * 4)
        for rank in range(size)
    ]
    splits = features.split(create_df(spark, "game_sales", rows))
    with pytest.raises(NothingToScoreError, match="no row can be scored"):
        regression.fit_and_evaluate(*splits, {"forest": regression.forest}).winner()


def test_save_and_load_preserves_predictions(sides, folder):
    train_df, test_df = sides
    models = SalesModels.fit(train_df, {"ridge": regression.ridge}, drop_last=False)
    models.save(folder)
    assert to_multiset(SalesModels.load(folder).predict(test_df)) == to_multiset(
        models.predict(test_df)
    )
