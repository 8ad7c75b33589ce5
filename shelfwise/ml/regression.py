"""Predict global sales from platform, year, genre and publisher.

With squared loss, gradient boosting and ridge regression depend only on the row count and mean
sales of each label combination, so training on one weighted example per combination is equivalent.
Random forests bootstrap individual listings, so they are trained on unaggregated rows.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
)

from shelfwise.errors import NothingToScoreError
from shelfwise.functions.hashing import DEFAULT_SEED
from shelfwise.functions.sales import ATTRIBUTES, MILLION
from shelfwise.ml.features import (
    LabelEncoding,
    is_scorable,
    aggregate_listings,
    rmse,
    to_singleton_groups,
    filter_complete_listings,
)
from shelfwise.ml.treetops import truncate_forest
from shelfwise.session import run_concurrently
from shelfwise.sources.storage import Folder, materialize

log = logging.getLogger(__name__)

EXAMPLES_PER_TASK = 20_000
MIN_TRAINING_TASKS = 4

# Maximum feature count for Spark's normal equation solver; larger models need an iterative solver.
NORMAL_EQUATIONS_LIMIT = 4_096

_COLUMN_PARAMS = {"labelCol": "global_sales", "weightCol": "weight"}

# Fits a regressor to examples with ``features``, ``global_sales`` and ``weight``.
Learner = Callable[[DataFrame], Transformer]


def forest(
    examples: DataFrame, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> Transformer:
    """Fit a random forest of 20 trees, considering a third of the features at each split."""
    return RandomForestRegressor(
        numTrees=20,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
        **_COLUMN_PARAMS,
    ).fit(examples)


def boosted(
    examples: DataFrame, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> Transformer:
    """Fit 10 gradient-boosted trees with squared loss and a learning rate of 0.1."""
    return GBTRegressor(
        maxIter=10,
        maxDepth=max_depth,
        stepSize=0.1,
        lossType="squared",
        seed=seed,
        **_COLUMN_PARAMS,
    ).fit(examples)


def ridge(examples: DataFrame, penalty: float = 0.001) -> Transformer:
    """Fit a linear model minimizing MSE plus ``penalty`` times the sum of squared coefficients.

    Spark divides the penalty by the target's standard deviation, so it is scaled up to compensate,
    using the population variance for the normal solver and the unbiased variance for L-BFGS.
    """
    mean_expr = "sum(weight * global_sales) / sum(weight)"
    variance, weight_concentration = examples.selectExpr(
        f"sum(weight * pow(global_sales, 2)) / sum(weight) - pow({mean_expr}, 2)",
        "sum(pow(weight, 2)) / pow(sum(weight), 2)",
    ).first()
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    solver = "normal" if num_features <= NORMAL_EQUATIONS_LIMIT else "l-bfgs"
    if solver == "l-bfgs":
        variance /= 1 - weight_concentration
    return LinearRegression(
        regParam=penalty * math.sqrt(max(variance, 0)),
        standardization=False,
        solver=solver,
        maxIter=1000,
        tol=1e-12,
        **_COLUMN_PARAMS,
    ).fit(examples)


# Candidates for model selection, in tie-breaking order.
TREE_LEARNERS: Mapping[str, Learner] = {"forest": forest, "boosted": boosted}


def _supports_aggregated_rows(learner: Learner) -> bool:
    """Return whether the learner is known to produce the same model from aggregated listings."""
    return getattr(learner, "func", learner) in (boosted, ridge)


def _build_training_examples(
    groups: DataFrame, size: int, encoding: LabelEncoding, drop_last: bool
) -> DataFrame:
    """Encode groups, partitioned and sorted by value so seeded fits reproduce on any cluster."""
    key_cols = groups.columns
    num_partitions = MIN_TRAINING_TASKS + size // EXAMPLES_PER_TASK
    partitioned = (
        encoding.index(groups)
        .repartition(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    return encoding.with_features(partitioned, drop_last).select(
        "features",
        (col("units") / MILLION / col("n_rows")).alias("global_sales"),
        col("n_rows").cast("double").alias("weight"),
    )


@dataclass(frozen=True)
class SalesModels:
    """Fitted regressors keyed by name, with their shared label encoding."""

    encoding: LabelEncoding
    regressors: Mapping[str, Transformer]
    drop_last: bool = True

    @classmethod
    def fit(
        cls, train: DataFrame, learners: Mapping[str, Learner], drop_last: bool = True
    ) -> "SalesModels":
        """Fit all learners concurrently using a shared label encoding."""
        groups = materialize(aggregate_listings(train), "pools")
        encoding = LabelEncoding.fit_pooled(groups)
        if not encoding.train_rows:
            # Without training data every label is unseen, so this placeholder never scores a row.
            placeholder = SQLTransformer(
                statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
            )
            return cls(encoding, dict.fromkeys(learners, placeholder), drop_last)

        def fit_learner(learner: Learner) -> Transformer:
            use_aggregated = _supports_aggregated_rows(learner)
            df, size = (
                (groups, groups.count())
                if use_aggregated
                else (to_singleton_groups(train), encoding.train_rows)
            )
            examples = _build_training_examples(df, size, encoding, drop_last).persist()
            cached.append(examples)
            return learner(examples)

        cached: list[DataFrame] = []
        try:
            regressors = run_concurrently(
                train.sparkSession, fit_learner, learners.values()
            )
        finally:
            for examples in cached:
                examples.unpersist()
        return cls(encoding, dict(zip(learners, regressors)), drop_last)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a ``<name>_prediction`` column per model, dropping listings with unseen labels."""
        scorable = self.encoding.index(listings).filter(is_scorable())
        scored = self.encoding.with_features(scorable, self.drop_last)
        prediction_cols = [f"{name}_prediction" for name in self.regressors]
        for prediction_col, regressor in zip(prediction_cols, self.regressors.values()):
            scored = regressor.transform(scored).withColumnRenamed(
                "prediction", prediction_col
            )
        return scored.select(*listings.columns, *prediction_cols)

    def unscorable(self, listings: DataFrame) -> DataFrame:
        """Return the listings that :meth:`predict` drops."""
        return (
            self.encoding.index(listings)
            .filter(~is_scorable())
            .select(*listings.columns)
        )

    def save(self, folder: Folder) -> None:
        """Write the regressors and their label encoding to a new folder."""
        (folder / "labels").write(self.encoding.labels)
        PipelineModel(list(self.regressors.values())).save((folder / "regressors").path)
        metadata = pa.table(
            {"names": [list(self.regressors)], "drop_last": [self.drop_last]}
        )
        (folder / "contents").write(folder.spark.createDataFrame(metadata))

    @classmethod
    def load(cls, folder: Folder) -> "SalesModels":
        """Load the regressors and label encoding written by :meth:`save`."""
        names, drop_last = (folder / "contents").read().first()
        regressors = PipelineModel.load((folder / "regressors").path).stages
        encoding = LabelEncoding.from_table((folder / "labels").read())
        return cls(encoding, dict(zip(names, regressors)), drop_last)


@dataclass(frozen=True)
class EvaluationResult:
    """Test set ``predictions`` and ``errors``, with one row of error metrics per model."""

    predictions: DataFrame
    errors: DataFrame

    def winner(self) -> str:
        """Log each model's test RMSE and return the name of the model with the lowest."""
        results = self.errors.collect()
        if not results[0].scored_rows:
            raise NothingToScoreError(
                "no row can be scored: no usable test row has only labels that occur in training"
            )
        for result in results:
            log.info(
                "%(model_name)s: test RMSE %(rmse).4f on %(scored_rows)d rows, "
                "against %(baseline_rmse).4f for the training mean",
                result.asDict(),
            )
        return next(result.model_name for result in results if result.is_best)


def fit_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    learners: Mapping[str, Learner],
    drop_last: bool = True,
) -> EvaluationResult:
    """Fit the learners and evaluate them on the same test set. Ties go to the first learner."""
    return _evaluate_models(SalesModels.fit(train, learners, drop_last), test)


def _evaluate_models(models: SalesModels, test: DataFrame) -> EvaluationResult:
    names = list(models.regressors)
    scored = models.predict(test.select("sales_rank", "global_sales", *ATTRIBUTES))
    predictions = materialize(scored.drop(*ATTRIBUTES), "predictions")
    summary = predictions.agg(
        lit(models.encoding.train_rows).cast("long").alias("train_rows"),
        count("*").alias("scored_rows"),
        rmse(lit(models.encoding.mean_sales)).alias("baseline_rmse"),
        array(*(rmse(col(f"{name}_prediction")) for name in names)).alias("all_errors"),
    )
    best_index = coalesce(
        array_position("all_errors", array_min("all_errors")) - 1, lit(0)
    )
    errors = summary.select(
        "*", posexplode("all_errors").alias("position", "rmse")
    ).select(
        lit(names)[col("position")].alias("model_name"),
        "train_rows",
        "scored_rows",
        (test.agg(count("*")).scalar() - col("scored_rows")).alias("unseen_rows"),
        "baseline_rmse",
        "rmse",
        (col("position") == best_index).alias("is_best"),
    )
    return EvaluationResult(predictions, materialize(errors, "errors"))


def tune_forest_depth(
    sales: DataFrame, depths: Sequence[int] = (3, 5, 8), folds: int = 3
) -> DataFrame:
    """Cross-validate the random forest at each depth and flag the depth with the lowest mean RMSE.

    Each fit caches one value per listing and feature. To limit memory use, each fold fits only the
    deepest forest and truncates it to the other depths, and folds run sequentially when a single
    fold is large enough to saturate all cores.
    """
    spark = sales.sparkSession
    listings = filter_complete_listings(sales)
    fold = pmod("sales_rank", lit(folds))
    learners = {"deepest": partial(forest, max_depth=max(depths))}

    def evaluate_fold(fold_index: int) -> DataFrame:
        models = SalesModels.fit(listings.filter(fold != fold_index), learners)
        deepest = models.regressors["deepest"]
        is_trained = models.encoding.train_rows > 0
        forests = (
            truncate_forest(spark, deepest, depths)
            if is_trained
            else [deepest] * len(depths)
        )
        models = replace(models, regressors=dict(zip(map(str, depths), forests)))
        evaluation = _evaluate_models(models, listings.filter(fold == fold_index))
        return evaluation.errors.select(
            col("model_name").cast("int").alias("max_depth"),
            lit(fold_index).alias("fold"),
            "train_rows",
            "scored_rows",
            "baseline_rmse",
            "rmse",
        )

    is_small = (
        listings.count() < EXAMPLES_PER_TASK * spark.sparkContext.defaultParallelism
    )
    results = (
        run_concurrently(spark, evaluate_fold, range(folds))
        if is_small
        else map(evaluate_fold, range(folds))
    )
    errors = reduce(DataFrame.unionByName, results)
    mean_errors = errors.groupBy("max_depth").agg(avg("rmse").alias("rmse"))
    best_depth = (
        mean_errors.orderBy(asc_nulls_last("rmse"), "max_depth")
        .limit(1)
        .select("max_depth")
    )
    return errors.withColumn("is_best", col("max_depth") == best_depth.scalar())


def attribute_importance(train: DataFrame) -> DataFrame:
    """Fit a random forest and sum its feature importances (variance reduction) by attribute."""
    models = SalesModels.fit(train, {"forest": forest})
    is_trained = models.encoding.train_rows > 0
    importances = (
        models.regressors["forest"].featureImportances.toArray() if is_trained else []
    )
    rows = [
        {
            "attribute": attribute,
            "n_labels": models.encoding.sizes[attribute],
            "importance": math.fsum(importances[block.start : block.stop]),
        }
        for attribute, block in models.encoding.blocks().items()
    ]
    return train.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
