"""Conversion of trained trees to a Spark ML model for scoring and persistence."""

import json
import time
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from demandcast.models.growing import Node
from demandcast.session import create_summary_df
from demandcast.sources import files
from demandcast.sources.scratch import make_scratch_folder, scratch_scope

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount long, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def _to_node_data(
    node_id: int, node: Node, scale: float, edges: Sequence[np.ndarray]
) -> dict[str, Any]:
    is_split = node.left >= 0
    num_rows = max(node.rows, 1)
    threshold = [float(edges[node.feature][node.last_bin])] if is_split else []
    return {
        "id": node_id,
        "prediction": scale * node.mean,
        "impurity": scale**2 * max(node.squares / num_rows - node.mean**2, 0.0),
        "impurityStats": [node.rows, scale * node.total, scale**2 * node.squares],
        "rawCount": int(node.rows),
        "gain": scale**2 * node.error_drop / num_rows if is_split else -1.0,
        "leftChild": node.left,
        "rightChild": node.left + is_split,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        },
    }


@scratch_scope()
def as_spark_model(
    spark: SparkSession,
    trees: Sequence[Sequence[Node]],
    edges: Sequence[np.ndarray],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Build a model with the params of ``regressor`` by writing the trees in Spark ML's format and loading them back.

    In that format, every tree after the first predicts twice the residual and is weighted by the step size.
    """

    def build_metadata(
        class_name: str, uid: str, params: dict[str, Any], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "uid": uid,
        }
        payload = {
            "timestamp": int(time.time() * 1000),
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | payload | extra)

    tree_records = [
        {
            "treeID": tree_id,
            "metadata": build_metadata(
                "DecisionTreeRegressionModel", f"{regressor.uid}_{tree_id}", {}
            ),
            "weights": regressor.getStepSize() if tree_id else 1.0,
        }
        for tree_id in range(len(trees))
    ]
    node_records = [
        {
            "treeID": tree_id,
            "nodeData": _to_node_data(node_id, node, 2.0 if tree_id else 1.0, edges),
        }
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel",
        regressor.uid,
        params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    path = make_scratch_folder(spark)
    files.write_text(spark, files.child(path, "metadata", "part-00000"), model_metadata)
    create_summary_df(spark, tree_records, _TREES_SCHEMA).coalesce(1).write.parquet(
        files.child(path, "treesMetadata")
    )
    create_summary_df(spark, node_records, _NODES_SCHEMA).coalesce(1).write.parquet(
        files.child(path, "data")
    )
    return GBTRegressionModel.read().session(spark).load(path)
