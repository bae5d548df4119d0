"""Compilation of a fitted forecaster to a SQL expression that scores large tables without per-row feature vectors."""

from dataclasses import replace

from pyspark.sql import SparkSession

from demandcast.models.boosting import Forecaster, formula_input_name
from demandcast.models.explain import tree_nodes

# Above this ensemble size, query planning and code generation cost more than the formula saves.
MAX_FORMULA_NODES = 4000

# Whole-stage codegen would put the formula in a single method that is too large for the JVM to JIT-compile.
FORMULA_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


def with_formula(spark: SparkSession, model: Forecaster) -> Forecaster:
    """Return the model with ``formula`` set, or unchanged if it is too large. Score it under ``FORMULA_SETTINGS``."""
    if model.trees.totalNumNodes > MAX_FORMULA_NODES:
        return model
    nodes = {
        (node.tree, node.node): node for node in tree_nodes(spark, model).collect()
    }

    def subtree_to_sql(tree_id: int, node_id: int) -> str:
        node, branches = nodes[tree_id, node_id], []
        while node.left >= 0:
            left_condition = (
                f"{formula_input_name(node.feature_no)} <= double('{node.threshold!r}')"
            )
            branches.append(
                f"WHEN {left_condition} THEN {subtree_to_sql(tree_id, node.left)}"
            )
            node = nodes[tree_id, node.right]
        leaf_sql = f"double('{node.weight * node.value!r}')"
        return (
            f"CASE {' '.join(branches)} ELSE {leaf_sql} END" if branches else leaf_sql
        )

    return replace(
        model,
        formula=" + ".join(
            subtree_to_sql(tree_id, 0) for tree_id in range(model.trees.getNumTrees)
        ),
    )
