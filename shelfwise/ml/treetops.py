"""Derive shallower random forests by truncating a fitted one.

Trees are grown level by level, and splits do not depend on the maximum depth. For a fixed seed, a
shallower forest therefore matches the top levels of a deeper one and needs no separate training.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from shelfwise.sources.storage import scratch_folder, scratch_scope


class TruncatedForest(Transformer):
    """Predicts by averaging ``values[tree][leaf]`` over the leaf a row reaches in each tree."""

    def __init__(
        self, forest: RandomForestRegressionModel, values: Sequence[Sequence[float]]
    ):
        super().__init__()
        self._forest = forest.copy(
            {forest.leafCol: "_leaves", forest.predictionCol: ""}
        )
        self._values = values

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_exprs = [
            f"array({', '.join(f'{value!r}D' for value in leaf_values)})[int(_leaves[{tree_id}])]"
            for tree_id, leaf_values in enumerate(self._values)
        ]
        with_leaves = self._forest.transform(dataset).withColumn(
            "_leaves", vector_to_array("_leaves")
        )
        mean_prediction = expr(" + ".join(prediction_exprs)) / len(prediction_exprs)
        return with_leaves.withColumn("prediction", mean_prediction).drop("_leaves")


def truncate_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, depths: Sequence[int]
) -> list[TruncatedForest]:
    """Return one truncated forest for each maximum depth in ``depths``."""
    with scratch_scope():
        model_folder = scratch_folder(spark, "forest") / "model"
        forest.save(model_folder.path)
        rows = (model_folder / "data").read().select("treeID", "nodeData").collect()
    trees: list[dict[int, Row]] = [{} for _ in forest.treeWeights]
    for tree_id, node in rows:
        trees[tree_id][node.id] = node
    return [
        TruncatedForest(
            forest, [list(_leaf_values(nodes, [nodes[0]], depth)) for nodes in trees]
        )
        for depth in depths
    ]


def _leaf_values(
    nodes: Mapping[int, Row], path: list[Row], depth: int
) -> Iterator[float]:
    """Yield the prediction truncated at ``depth`` for each leaf under ``path``, left to right."""
    if path[-1].leftChild < 0:
        yield path[: depth + 1][-1].prediction
        return
    for child in (path[-1].leftChild, path[-1].rightChild):
        yield from _leaf_values(nodes, [*path, nodes[child]], depth)
