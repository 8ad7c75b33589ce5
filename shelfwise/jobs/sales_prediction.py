"""Prediction job: fit a random forest and boosted trees, and publish the best model's output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.ml.features import split
from shelfwise.ml.regression import TREE_LEARNERS, fit_and_evaluate
from shelfwise.sources.storage import Folder, output_folder
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def predict_sales(sales: DataFrame, output: Folder) -> DataFrame:
    """Write both models' test errors to ``model_errors`` and scored test rows to ``predictions``.

    ``prediction`` comes from ``best_model``, the model with the lower error (the random forest on
    a tie). Training is deterministic, so an interrupted run can be resumed by rerunning it.
    """
    evaluation = fit_and_evaluate(*split(sales), TREE_LEARNERS)
    best_model = evaluation.winner()
    log.info("the better model is: %s", best_model)
    (output / "model_errors").publish(evaluation.errors)
    model_cols = {
        "best_model": lit(best_model),
        "prediction": col(f"{best_model}_prediction"),
    }
    return (output / "predictions").publish(
        evaluation.predictions.withColumns(model_cols)
    )


def sales_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict global sales for the test set with two tree models and select the better one."""
    sales = read_table(spark, data_dir, "game_sales")
    output = output_folder(spark, output_dir)
    output.claim(sorted(sales.inputFiles()))
    return predict_sales(sales, output)
