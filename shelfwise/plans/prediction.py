"""Features, baselines and models for predicting a listing's global sales."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.hashing import DEFAULT_SEED, TRAIN_FRACTION
from shelfwise.ml import features, regression
from shelfwise.sources.storage import output_folder
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return features.split(read_table(spark, data_dir, "game_sales"))


def sales_train_test_split(
    spark: SparkSession,
    data_dir: str,
    share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each listing to the training or test set, reproducibly across runs and clusters."""
    split_df = features.with_train_test_split(
        read_table(spark, data_dir, "game_sales"), share, seed
    )
    return split_df.select("sales_rank", "side")


def sales_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each attribute's labels by their frequency in the training set."""
    train_df, _ = _split(spark, data_dir)
    labels_df = features.LabelEncoding.fit(train_df).labels
    return labels_df.select("attribute", "label", "n_rows", "label_index")


def sales_feature_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to its index in the feature vector."""
    train_df, _ = _split(spark, data_dir)
    return features.label_positions(features.LabelEncoding.fit(train_df))


def sales_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each listing's labels as feature vector indices and report dropped row counts."""
    encoded_df, dropped_counts_df = features.encode_splits(
        read_table(spark, data_dir, "game_sales")
    )
    dropped_counts_df = (output_folder(spark, output_dir) / "dropped").write(
        dropped_counts_df
    )
    log.info("listings left out: %s", dropped_counts_df.first().asDict())
    return encoded_df


def sales_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of mean predictors as a baseline for the models."""
    return features.baseline_errors(*_split(spark, data_dir))


def sales_attribute_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sales variance explained by each attribute."""
    return features.attribute_effects(read_table(spark, data_dir, "game_sales"))


def _predict_test_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: regression.Learner,
    drop_last: bool = True,
) -> DataFrame:
    model_name = learner.__name__
    evaluation = regression.fit_and_evaluate(
        *_split(spark, data_dir), {model_name: learner}, drop_last
    )
    metrics_df = (output_folder(spark, output_dir) / "model_errors").write(
        evaluation.errors
    )
    log.info("%s: test RMSE %s", model_name, metrics_df.first().rmse)
    return evaluation.predictions.withColumnRenamed(
        f"{model_name}_prediction", "prediction"
    )


def sales_forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set sales with a random forest and report the RMSE."""
    return _predict_test_set(spark, data_dir, output_dir, regression.forest)


def sales_boosted_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set sales with gradient-boosted trees and report the RMSE."""
    return _predict_test_set(spark, data_dir, output_dir, regression.boosted)


def sales_ridge_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set sales with ridge regression (one weight per label) and report the RMSE."""
    return _predict_test_set(
        spark, data_dir, output_dir, regression.ridge, drop_last=False
    )


def sales_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both tree models' test RMSE with the baseline and flag the better model."""
    evaluation = regression.fit_and_evaluate(
        *_split(spark, data_dir), regression.TREE_LEARNERS
    )
    log.info("the better model is: %s", evaluation.winner())
    return evaluation.errors


def sales_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth with three-fold cross-validation."""
    return regression.tune_forest_depth(read_table(spark, data_dir, "game_sales"))


def sales_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importance for each attribute."""
    train_df, _ = _split(spark, data_dir)
    return regression.attribute_importance(train_df)
